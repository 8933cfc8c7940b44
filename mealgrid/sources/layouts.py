"""The two built-in page layouts, used to seed the ``layout_boxes`` table of a new installation."""

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.tables import SCHEMAS

# Printed menu geometry, as fractions of the page: the grid origin (the first day's corner), the day,
# week and dish row offsets from it, the heading's origin, and the width of each box type.
ORIGIN_X, ORIGIN_Y = 0.02, 0.16
DAY_OFFSETS = (0.0, 0.19, 0.38, 0.57, 0.76)
WEEK_OFFSETS = (0.0, 0.28, 0.56, 0.28, 0.56)
SLOT_OFFSETS = (0.0, 0.024, 0.048, 0.072, 0.096)
PRICE_OFFSET = 0.17
HEADER_X, HEADER_Y = 0.07, 0.14
BOX_WIDTHS = {"header": 0.07, "probe": 0.15, "name": 0.14, "price": 0.02}
BOX_HEIGHT = 0.03

# Page number of each week, by layout.
WEEK_PAGES = {"standard": (1, 1, 1, 1, 1), "two_page": (1, 1, 1, 2, 2)}


def build_layout_rows() -> list[tuple]:
    """Return the boxes of both layouts as tuples matching the ``layout_boxes`` schema."""
    return [
        (layout, field, *position, x, y, x + BOX_WIDTHS[field], y + BOX_HEIGHT)
        for layout, week_pages in WEEK_PAGES.items()
        for field, position, x, y in _iter_box_corners(week_pages)
    ]


def builtin_layouts(spark: SparkSession) -> DataFrame:
    """Return the rows from :func:`build_layout_rows` as a DataFrame."""
    return create_literal_df(spark, build_layout_rows(), SCHEMAS["layout_boxes"])


def _iter_box_corners(week_pages: Sequence[int]) -> Iterator[tuple]:
    yield "header", (1, 0, 0, 0), HEADER_X, HEADER_Y
    for week, day, slot in product(
        range(len(week_pages)), range(len(DAY_OFFSETS)), range(len(SLOT_OFFSETS))
    ):
        position = (week_pages[week], week, day, slot)
        x = ORIGIN_X + DAY_OFFSETS[day]
        y = ORIGIN_Y + WEEK_OFFSETS[week] + SLOT_OFFSETS[slot]
        if slot == 0:
            yield "probe", position, x, y
        yield "name", position, x, y
        yield "price", position, x + PRICE_OFFSET, y
