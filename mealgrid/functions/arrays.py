"""Column expressions for building and aggregating small arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bit_xor,
    coalesce,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Dropping nulls with array_compact would disable codegen for the conditions.
    return array_remove(
        array(*(when(cond, label).otherwise("") for label, cond in conditions.items())),
        "",
    )


def drop_trailing_blanks(cells: Column | str) -> Column:
    """Remove trailing null or empty cells from an array."""
    non_empty_positions = transform(
        cells, lambda cell, index: when(cell != "", index + 1)
    )
    return F.slice(cells, 1, coalesce(array_max(non_empty_positions), lit(0)))


def collect_in_order(
    value: Column, order_by: Sequence[Column | str], condition: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted ascending by ``order_by``, optionally filtered by ``condition``.

    The entire group is collected into a single row, so use this only when the array is the required output.
    """
    entry = struct(*order_by, value.alias("_value"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["_value"]


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a set of *distinct* rows into a row count and a 128-bit digest.

    XOR is order-independent and supports partial aggregation before the shuffle, so sets of any size can be
    compared for equality without collecting them.
    """
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), *columns)).alias("high"),
        bit_xor(xxhash64(lit(2), *columns)).alias("low"),
    )
