"""Join and partitioning helpers for skewed data.

Each helper checks the size or key distribution of its input and uses the cheaper plan only when it
is safe. Both plans return the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from mealgrid.sources.storage import materialize

# A key with more rows than this is a hot key and is split across several tasks.
ROWS_PER_TASK_SETTING = "spark.mealgrid.rowsPerTask"
ROWS_PER_TASK = 2_000_000

# Number of wide rows that fit in a task's sort buffers and hash tables without spilling.
MAX_HELD_ROWS_SETTING = "spark.mealgrid.heldRows"
MAX_HELD_ROWS = 200_000

# Size limits for the broadcasts that this library requests explicitly.
MAX_BROADCAST_ROWS_SETTING = "spark.mealgrid.broadcastRows"
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class HotKeys:
    """The hot keys found in ``columns``. Falsy if there are none.

    ``splits`` has one row per hot key: its hash (``_key``) and the number of tasks to split it across (``_tasks``).
    """

    columns: Sequence[str]
    splits: DataFrame | None

    def __bool__(self) -> bool:
        return self.splits is not None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema is within the broadcast limits for rows and string bytes."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_count, text_bytes = df.agg(
        count("*"), F.sum(octet_length(concat_ws("", *string_cols)))
    ).first()
    return (
        row_count <= _get_broadcast_row_limit(df)
        and (text_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def collect_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small` for fixed-width columns, but a small DataFrame is computed only once."""
    local_df = materialize_if_small(df)
    return df if local_df is None else broadcast(local_df)


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local relation, or return None if it exceeds the broadcast row limit.

    Expects fixed-width columns. A single job checks the size and collects the data, stopping one row past the limit.
    """
    limit = _get_broadcast_row_limit(df)
    arrow_table = df.limit(limit + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if len(arrow_table) <= limit
        else None
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    at_most: int | None = None,
) -> HotKeys:
    """Find keys whose row count, or sum of the ``weight`` column, exceeds the per-task limit.

    This triggers a job, so ``df`` should be cheap to compute. The job is skipped if ``at_most``,
    a known upper bound on the rows per key, is within the limit.
    """
    limit = int(df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    if at_most is not None and at_most <= limit:
        return HotKeys(keys, None)
    num_tasks = F.ceil((F.sum(weight) if weight else count("*")) / limit).cast("int")
    splits = (
        df.groupBy(xxhash64(*keys).alias("_key"))
        .agg(num_tasks.alias("_tasks"))
        .filter(col("_tasks") > 1)
    )
    return HotKeys(keys, None if splits.isEmpty() else materialize(splits))


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Repartition by ``keys`` so that downstream steps grouped by these keys, or a superset, need no shuffle.

    If there are hot keys, ``df`` is returned unchanged and each downstream step shuffles on its own finer-grained key.
    """
    return (
        df
        if (find_hot_keys(df, keys) if hot is None else hot)
        else df.repartition(*keys)
    )


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether a table scan has fewer partitions than the default parallelism."""
    return (
        scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions, before a step with high fan-out.

    Adaptive query execution (AQE) coalesces partitions by input size and would run such a step in too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into ``ceil(row_count / rows_per_task)`` partitions, with at least one per core.

    Larger inputs get more tasks rather than larger tasks, regardless of the session's shuffle partition count.
    ``rows_per_task`` defaults to the number of rows that a task can hold in memory.
    """
    spark = df.sparkSession
    rows_per_task = rows_per_task or int(
        spark.conf.get(MAX_HELD_ROWS_SETTING, str(MAX_HELD_ROWS))
    )
    return df.repartition(
        max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism),
        *keys,
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) equi-join, salting the hot keys of ``facts``.

    AQE cannot split a skewed join whose other side comes directly from an aggregation, as lookup
    tables usually do. Only the lookup rows for hot keys are replicated. The salt is derived from the
    input partition ID, which is stable across task retries and can separate even identical rows.

    Pass ``hot`` if the join keys, or a subset of their columns, are cheaper to count on another table.
    """
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(lookup, list(keys), how)

    splits = broadcast_if_small(hot.splits)

    def add_task_count(df: DataFrame) -> DataFrame:
        return df.join(splits, xxhash64(*hot.columns) == col("_key"), "left").fillna(
            {"_tasks": 1}
        )

    with_partition_id = facts.withColumn("_salt", spark_partition_id())
    all_salts = explode(sequence(lit(0), col("_tasks") - 1))
    salted_facts = add_task_count(with_partition_id).select(
        *facts.columns, pmod("_salt", "_tasks").alias("_salt")
    )
    replicated_lookup = add_task_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], hot: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add the named aggregates of each group as columns on every row of that group.

    Uses a single window if every group fits in one task. Otherwise, aggregates and joins back with a salted join.
    Pass ``hot`` if counting coarser groups is a cheaper way to rule out skew.
    """
    if not (find_hot_keys(df, keys) if hot is None else hot):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    # Wrap the keys in a struct to make the join null-safe, matching how a window groups nulls.
    keyed = df.withColumn("_group", struct(*keys))
    aggregated = keyed.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(keyed, aggregated, ["_group"]).drop("_group")


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )
