"""Top-N rows, row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from mealgrid.operators.skew import HotKeys, find_hot_keys
from mealgrid.sources.storage import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the row number limit both before and after the shuffle, so each input
    partition shuffles at most ``n`` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1).drop("position")


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str = "position",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not produce ties."""
    return add_running_total(df, keys, order, lit(1), output_col, hot)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amount: Column,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    A plain window sorts an entire group in one task. If any key is hot, the rows are instead range-partitioned
    into evenly sized slices. Each slice is summed independently and offset by the total of the
    preceding slices. Pass ``hot`` if ``df`` is expensive to compute and group sizes can be bounded more cheaply.
    """

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not (find_hot_keys(df, keys) if hot is None else hot):
        return df.withColumn(output_col, running_sum(*keys))

    sliced = _add_range_slices(df, keys, order)
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            "_group",
            "_slice",
            F.sum("_amount").over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per slice.
    joined = sliced.join(broadcast(slice_offsets), ["_group", "_slice"], "left")
    total = coalesce("_carried", lit(0)) + running_sum("_group", "_slice")
    return joined.select(*df.columns, total.alias(output_col))


def add_previous_non_null(
    df: DataFrame, keys: Sequence[str], order: str, hot: HotKeys, **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values`` with its last non-null value among the group's preceding rows.

    ``hot`` groups are range-partitioned as in :func:`add_running_total`, with values carried forward across slices.
    """

    def previous_non_null(
        value: Column | str, order_col: str, *partition_cols: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value, ignorenulls=True).over(preceding_window)

    if not hot:
        return df.withColumns(
            {
                name: previous_non_null(value, order, *keys)
                for name, value in values.items()
            }
        )

    sliced = _add_range_slices(df, keys, [order])
    slice_keys = ["_group", "_slice"]
    last_value_aggs = (
        max_by(value, when(value.isNotNull(), col(order))).alias(name)
        for name, value in values.items()
    )
    carryover_struct = struct(
        *(
            previous_non_null(name, "_slice", "_group").alias(name)
            for name in ("_slice", *values)
        )
    )
    slice_carryovers = (
        sliced.groupBy(*slice_keys)
        .agg(*last_value_aggs)
        .select(*slice_keys, carryover_struct.alias("_carried"))
    )
    joined = sliced.join(
        broadcast(slice_carryovers.filter(isnotnull("_carried._slice"))),
        slice_keys,
        "left",
    )
    previous_values = {
        name: coalesce(previous_non_null(value, order, *slice_keys), f"_carried.{name}")
        for name, value in values.items()
    }
    return joined.withColumns(previous_values).drop(*slice_keys, "_carried")


def _add_range_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition into evenly sized slices, adding the partition ID as ``_slice`` and a key struct as ``_group``."""
    # Range boundaries are sampled, so materialize the result to give every consumer the same slices.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    return sliced.withColumn("_group", struct(*keys))
