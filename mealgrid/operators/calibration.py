"""Align a shifted scan to a layout by maximising the number of numeric words inside price boxes.

Positions are quantized to integer thousandths of the page, so that comparisons with box edges are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
)

from mealgrid.functions.cells import is_digits
from mealgrid.operators.layout import join_words_to_boxes
from mealgrid.operators.skew import (
    broadcast_if_small,
    repartition_unless_skewed,
    lookup_join,
)

UNITS_PER_PAGE = 1000

# Candidate values for dx and dy.
SHIFT_OFFSETS = (-12, -8, -4, 0, 4, 8, 12)


def find_best_shifts(words: DataFrame, price_boxes: DataFrame) -> DataFrame:
    """Return each document's best ``dx`` and ``dy``, with its ``score_before`` and ``score_after``.

    The score is the number of all-digit words inside exactly one price box. Ties go to the smallest shift.
    To avoid duplicating words per shift, each word gets a mask with one bit per shift, and bits are summed per document.
    """
    numeric_words = repartition_unless_skewed(words, ["file_id"]).filter(
        is_digits(col("text"))
    )
    scores = (
        _compute_shift_masks(numeric_words, price_boxes)
        .groupBy("file_id", "mask")
        .count()
        .select("*", posexplode(lit(list(SHIFT_OFFSETS))).alias("dx_index", "dx"))
        .select("*", posexplode(lit(list(SHIFT_OFFSETS))).alias("dy_index", "dy"))
        .filter(
            bit_get("mask", col("dx_index") * len(SHIFT_OFFSETS) + col("dy_index")) == 1
        )
        .groupBy("file_id", "dx", "dy")
        .agg(F.sum("count").alias("score"))
    )
    shift_distance = F.abs("dx") + F.abs("dy")
    best_shift = F.min(struct(-col("score"), shift_distance, "dx", "dy"))
    shifts = scores.groupBy("file_id").agg(
        best_shift["dx"].alias("dx"),
        best_shift["dy"].alias("dy"),
        F.max(when(shift_distance == 0, col("score"))).alias("score_before"),
        F.max("score").alias("score_after"),
    )
    return words.select("file_id").distinct().join(shifts, "file_id", "left").fillna(0)


def shift_words(words: DataFrame, shifts: DataFrame) -> DataFrame:
    """Round anchors to integer units and apply their document's ``dx`` and ``dy``, exactly as in scoring."""
    nonzero_shifts = shifts.filter((col("dx") != 0) | (col("dy") != 0)).select(
        "file_id", "dx", "dy"
    )
    joined = lookup_join(
        words, broadcast_if_small(nonzero_shifts), ["file_id"], "left"
    ).fillna({"dx": 0, "dy": 0})
    shifted_anchors = {
        f"left_bottom_{axis}": to_page_units(f"left_bottom_{axis}")
        + col(f"d{axis}") * 1.0
        for axis in "xy"
    }
    return joined.withColumns(
        {name: value / UNITS_PER_PAGE for name, value in shifted_anchors.items()}
    ).select(*words.columns)


def quantize_boxes(boxes: DataFrame) -> DataFrame:
    """Round box edges to the nearest page unit, to match :func:`shift_words`."""
    return boxes.withColumns(
        {
            edge: to_page_units(edge) / UNITS_PER_PAGE
            for edge in ("x0", "y0", "x1", "y1")
        }
    )


def to_page_units(coordinate: str) -> Column:
    """Convert a fraction of the page to integer units, rounding half up."""
    return floor(col(coordinate) * UNITS_PER_PAGE + 0.5)


def _compute_shift_masks(numeric_words: DataFrame, boxes: DataFrame) -> DataFrame:
    """For each word near a box, compute the ``mask`` of shifts that place it inside exactly one box."""
    padding = (max(SHIFT_OFFSETS) + 2) / UNITS_PER_PAGE
    padded_boxes = boxes.select(
        "page",
        *(
            to_page_units(edge).alias(f"unit_{edge}")
            for edge in ("x0", "y0", "x1", "y1")
        ),
        *((col(edge) - padding).alias(edge) for edge in ("x0", "y0")),
        *((col(edge) + padding).alias(edge) for edge in ("x1", "y1")),
    )
    anchors = numeric_words.withColumns(
        {f"unit_{axis}": to_page_units(f"left_bottom_{axis}") for axis in "xy"}
    )
    # The dy bits have a stride of 1 and the dx bits a stride of one grid row, so their product is the full 2D mask.
    matches = join_words_to_boxes(anchors, padded_boxes).withColumn(
        "fit", _axis_shift_mask("x", len(SHIFT_OFFSETS)) * _axis_shift_mask("y", 1)
    )
    box_masks = collect_list(when(col("fit") != 0, col("fit")))
    return matches.groupBy("file_id", "word_seq").agg(
        _bits_set_exactly_once(box_masks).alias("mask")
    )


def _axis_shift_mask(axis: str, stride: int) -> Column:
    """Build a bitmask of the offsets that place the word inside the box on one axis, with bits ``stride`` apart."""
    position = col(f"unit_{axis}")
    low = col(f"unit_{axis}0")
    high = col(f"unit_{axis}1")
    bits = (
        shiftleft((position + offset).between(low, high).cast("bigint"), index * stride)
        for index, offset in enumerate(SHIFT_OFFSETS)
    )
    return sum(bits)


def _bits_set_exactly_once(masks: Column) -> Column:
    def merge_mask(acc: Column, mask: Column) -> Column:
        repeated_bits = acc["again"].bitwiseOR(acc["ever"].bitwiseAND(mask))
        return struct(
            acc["ever"].bitwiseOR(mask).alias("ever"), repeated_bits.alias("again")
        )

    empty_mask = lit(0).cast("bigint")
    initial_state = struct(empty_mask.alias("ever"), empty_mask.alias("again"))
    return aggregate(
        masks,
        initial_state,
        merge_mask,
        lambda acc: acc["ever"].bitwiseXOR(acc["again"]),
    )
