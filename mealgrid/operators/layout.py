"""Spatial joins between OCR words and the bounding boxes of a page layout.

Coordinates are normalized to the page size, with y increasing downwards. A word's anchor is its bottom-left
corner. A box contains a word if the anchor is within its bounds (inclusive). Boxes may overlap.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from mealgrid.functions.arrays import collect_in_order, get_matching_labels
from mealgrid.operators.skew import (
    broadcast_if_small,
    repartition_unless_skewed,
    find_hot_keys,
)

# Standard: all five weeks on page 1, with weeks 4-5 reusing the boxes of weeks 1-2. Two-page: weeks 4-5 on page 2.
STANDARD_LAYOUT = "standard"
TWO_PAGE_LAYOUT = "two_page"

BOX_KEYS = ["field", "week_no", "day_no", "slot"]

# A tile is about half a text line high, so only a few boxes overlap each tile.
TILES_PER_SIDE = 64


class Region(NamedTuple):
    """A rectangle on a page."""

    x0: float
    y0: float
    x1: float
    y1: float


PAGE_REGIONS: Mapping[str, Region] = {
    "title": Region(0.4, 0.04, 0.6, 0.1),
    "first_day": Region(0.02, 0.16, 0.21, 0.286),
    "footer": Region(0.0, 0.9, 1.0, 1.0),
}


def is_anchor_within(
    x0: Column | float, y0: Column | float, x1: Column | float, y1: Column | float
) -> Column:
    """Return whether a word's anchor is within the rectangle, with no floating-point tolerance."""
    return col("left_bottom_x").between(x0, x1) & col("left_bottom_y").between(y0, y1)


def join_words_to_regions(words: DataFrame, regions: Mapping[str, Region]) -> DataFrame:
    """Return one row per word and named ``region`` that contains it, regardless of page."""
    region_conditions = {
        name: is_anchor_within(*bounds) for name, bounds in regions.items()
    }
    in_any_region = reduce(or_, region_conditions.values(), lit(False))
    return words.filter(in_any_region).withColumn(
        "region", explode(get_matching_labels(region_conditions))
    )


def get_layout_boxes(layout_boxes: DataFrame, layout: str, *fields: str) -> DataFrame:
    """Return the boxes of one layout, optionally filtered to ``fields``."""
    boxes = layout_boxes.filter(col("layout") == layout).drop("layout")
    return boxes.filter(col("field").isin(*fields)) if fields else boxes


def index_boxes_by_tile(boxes: DataFrame) -> DataFrame:
    """Index each box by the tiles it overlaps. Pass the result in place of ``boxes`` to skip repeated size checks."""
    if "_tile" in boxes.columns:
        return boxes
    return broadcast_if_small(
        boxes.withColumn(
            "_across", explode(sequence(_tile_index("x0"), _tile_index("x1")))
        )
        .withColumn("_down", explode(sequence(_tile_index("y0"), _tile_index("y1"))))
        .withColumn("_tile", _tile(col("_across"), col("_down")))
        .drop("page", "_across", "_down")
    )


def join_words_to_boxes(
    words: DataFrame, boxes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each word to the boxes on its page that contain it. Use ``how="left"`` to keep unmatched words.

    A plain range join would compare every word with every box. Instead, the page is split into tiles,
    and a hash join on the word's tile leaves only a few candidate boxes. The words are not shuffled.
    """
    bounds = [col(bound) for bound in Region._fields]
    tile_matches = _tile(
        _tile_index("left_bottom_x"), _tile_index("left_bottom_y")
    ) == col("_tile")
    return words.join(
        index_boxes_by_tile(boxes), tile_matches & is_anchor_within(*bounds), how
    ).drop("_tile", *Region._fields)


def text_in_reading_order(condition: Column | None = None) -> Column:
    """Return an aggregate that concatenates words in OCR reading order, without a separator."""
    return array_join(collect_in_order(col("text"), ["word_seq"], condition), "")


def extract_box_texts(
    words: DataFrame, boxes: DataFrame, *document_keys: str
) -> DataFrame:
    """Return the ``text`` of each non-empty box, grouped by ``file_id`` and any additional ``document_keys``."""
    matched_words = repartition_unless_skewed(
        join_words_to_boxes(words, boxes),
        ["file_id"],
        find_hot_keys(words, ["file_id"]),
    )
    return matched_words.groupBy(*document_keys, "file_id", *BOX_KEYS).agg(
        text_in_reading_order().alias("text")
    )


def extract_headings(words: DataFrame, header_boxes: DataFrame) -> DataFrame:
    """Return the ``heading`` for each ``file_id``, or an empty string if its header box has no words."""
    joined = join_words_to_boxes(words, header_boxes, "left")
    return joined.groupBy("file_id").agg(
        text_in_reading_order(col("field").isNotNull()).alias("heading")
    )


def _tile_index(coordinate: str) -> Column:
    # Clamp off-page coordinates to the nearest edge tile.
    return floor(least(greatest(coordinate, lit(0.0)), lit(1.0)) * (TILES_PER_SIDE - 1))


def _tile(tile_x: Column, tile_y: Column) -> Column:
    return (
        col("page").cast("bigint") * TILES_PER_SIDE + tile_y
    ) * TILES_PER_SIDE + tile_x
