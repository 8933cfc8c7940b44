"""Salted joins for skewed keys, and other DataFrame helpers.

Each row is salted using a column that varies within its join key, such as its ID. The other side is
replicated once per salt observed for that key. A rare key therefore needs one copy, a hot key is spread
across all partitions, and no key counts are needed up front. Salts are hashes, so they are stable across retries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    transform,
)

from mealgrid.operators.skew import fits_broadcast


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def join_group_summary(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Join per-key ``aggregates`` onto each row, dropping null keys and groups that fail ``having``."""
    salted_df, salt_col = _add_salt(df, salt_by)
    summary_df = salted_df.groupBy(key).agg(
        *aggregates, collect_set(salt_col).alias(salt_col)
    )
    if having is not None:
        summary_df = summary_df.filter(having)
    return salted_df.join(
        summary_df.withColumn(salt_col, explode(salt_col)), [key, salt_col]
    ).drop(salt_col)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join ``lookup_df`` on a salted key. It must have one row per key and may be of any size."""
    salted_df, salt_col = _add_salt(df, salt_by)
    replicated_df = lookup_df.join(salted_df.select(key, salt_col).distinct(), key)
    return salted_df.join(replicated_df, [key, salt_col], "left").drop(salt_col)


def adaptive_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Like :func:`salted_lookup`, but broadcast ``lookup_df`` to avoid a shuffle if its measured size allows."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    return salted_lookup(df, lookup_df, key, salt_by)


def copartition_with_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Co-partition ``df`` by salted key with a lookup too large to broadcast, sorting each key's lookup row first."""
    salted_df, salt_col = _add_salt(df, salt_by)
    is_lookup_col = get_unused_column_name(df, "is_head")
    replicated_df = (
        lookup_df.hint("merge")
        .join(salted_df.select(key, salt_col).distinct(), key)
        .withColumn(is_lookup_col, lit(True))
    )
    combined_df = salted_df.unionByName(
        replicated_df, allowMissingColumns=True
    ).repartition(key, salt_col)
    return combined_df.sortWithinPartitions(key, desc_nulls_last(is_lookup_col)).drop(
        salt_col, is_lookup_col
    )


def _add_salt(df: DataFrame, salt_by: Column | str) -> tuple[DataFrame, str]:
    salt_col = get_unused_column_name(df, "salt")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(salt_col, pmod(F.hash(salt_by), lit(num_partitions))), salt_col
