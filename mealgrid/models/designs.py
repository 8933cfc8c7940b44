"""Sorting scans by the design of their menu, without knowing any design beforehand.

A dish shows itself in any design: it is a number that follows a name on the same line. The steps from one
dish to the next give a document's column pitch and row pitch, which a shifted scan keeps. Documents with the
same pitches, and their columns in the same places, share a design.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    max_by,
    percentile,
    struct,
    when,
)

from mealgrid.functions.cells import is_digits
from mealgrid.functions.dates import parse_heading_with_year
from mealgrid.operators.ranking import add_previous_non_null
from mealgrid.operators.skew import find_hot_keys
from mealgrid.sources.storage import materialize

# Positions are whole thousandths of the page here.
UNITS_PER_PAGE = 1000
SAME_LINE, SAME_COLUMN = 11, 30
# How far the measures of one design's scans differ, through noise, tilt and shift.
TOLERANCES = {"column_pitch": 4, "row_pitch": 2, "first_column": 20}
# One document cannot show what is design and what is chance.
MIN_DOCUMENTS = 2

LETTERS_PATTERN = r"\A[\p{L}\p{M}]+\z"
# Printed dates have no year, and only their differences matter.
PLACEHOLDER_YEAR = 2001


def extract_dish_positions(words: DataFrame) -> DataFrame:
    """One row per price that follows a name on its line.

    It has the price's ``x`` and ``y``, the step ``dx`` and ``dy`` from the price before, where its first and last
    name words begin, and the ``printed`` date last read before it, with that date's own place.
    """
    on_page = words.filter(
        col("left_bottom_x").between(0, 1) & col("left_bottom_y").between(0, 1)
    )
    units = {
        axis: floor(col(f"left_bottom_{axis}") * UNITS_PER_PAGE + 0.5) for axis in "xy"
    }
    x = col("x")
    y = col("y")
    text = col("text")
    before = col("before")
    page = ["file_id", "page"]
    hot = find_hot_keys(words, page)

    def date_from(spelling: Column, left: Column) -> Column:
        day = when(
            text.endswith("日"),
            parse_heading_with_year(spelling, lit(PLACEHOLDER_YEAR)),
        )
        return when(
            day.isNotNull(),
            struct(day.alias("day"), left.alias("left"), x.alias("right"), y),
        )

    goes_on = (F.abs(y - before.y) < SAME_LINE) & ~is_digits(before.text)
    marked = add_previous_non_null(
        on_page.withColumns(units), page, "word_seq", hot, before=struct(x, y, text)
    ).withColumns(
        {
            "goes_on": coalesce(goes_on, lit(False)),
            "date": coalesce(
                date_from(text, x), date_from(concat(before.text, text), before.x)
            ),
        }
    )
    context = {
        "name_left": when(~col("goes_on"), x),
        "name_right": when(text.rlike(LETTERS_PATTERN) | ~col("goes_on"), x),
        "printed": col("date"),
    }
    is_price = is_digits(text) & col("goes_on") & (col("name_left") < x)
    prices = add_previous_non_null(
        marked.drop("before"), page, "word_seq", hot, **context
    ).filter(is_price)
    prices = add_previous_non_null(prices, page, "word_seq", hot, before=struct(x, y))
    return prices.select(
        *page,
        "word_seq",
        x,
        y,
        (x - before.x).alias("dx"),
        (y - before.y).alias("dy"),
        *context,
    )


def assign_designs(dishes: DataFrame) -> DataFrame:
    """Each document's ``design``, numbered from 1 by falling size, with that design's pitches.

    Documents that follow no grid, or whose grid no other shares, are left out. Each design takes one small job,
    which picks the densest spot among the measures that are not yet explained.
    """
    measured = materialize(_measure_grid_geometry(dishes))
    kinds = materialize(measured.groupBy(*TOLERANCES).count())
    found: list[Row] = []
    while leader := _find_densest_bin(kinds.filter(_match_design(found).isNull())):
        found.append(leader)
    return (
        measured.select("file_id", _match_design(found).alias("of"))
        .dropna()
        .select("file_id", "of.*")
    )


def _measure_grid_geometry(dishes: DataFrame) -> DataFrame:
    """The pitches and first price column of the documents in which a good share of the steps repeat."""
    across = when(col("dx") > SAME_COLUMN, col("dx"))
    down = when(col("dy") > SAME_LINE, col("dy"))
    # A closed day makes a step longer, so the pitch is among the shorter steps.
    shorter = [percentile(step, 0.25) for step in (across, down)]
    measured = dishes.groupBy("file_id").agg(
        coalesce(shorter[0], lit(0.0)).alias("column_pitch"),
        shorter[1].alias("row_pitch"),
        percentile("x", 0.05).alias("first_column"),
        (
            (count(down) > 2) & (percentile(down, 0.45) - percentile(down, 0.1) <= 3)
        ).alias("is_regular"),
    )
    return measured.filter("is_regular").select(
        "file_id", *(F.round(name).alias(name) for name in TOLERANCES)
    )


def _find_densest_bin(kinds: DataFrame) -> Row | None:
    """The typical measures in the fullest bin. Bins overlap by half, so no cluster is cut by an edge."""
    for name, tolerance in TOLERANCES.items():
        own = floor(col(name) / tolerance)
        kinds = kinds.withColumn(f"{name}_bin", explode(array(own - 1, own)))
    typical = [
        max_by(name, struct("count", *TOLERANCES)).alias(name) for name in TOLERANCES
    ]
    bins = kinds.groupBy(*(f"{name}_bin" for name in TOLERANCES)).agg(
        F.sum("count").alias("documents"), *typical
    )
    return (
        bins.filter(col("documents") >= MIN_DOCUMENTS)
        .orderBy(desc("documents"), *TOLERANCES)
        .first()
    )


def _match_design(leaders: list[Row]) -> Column:
    """The first design that a document's measures fit; null if there is none."""

    def fits(leader: Row) -> Column:
        def off_columns(distance: Column) -> Column:
            # A document may lack whole columns, where a weekday is always closed.
            pitch = leader.column_pitch or 2 * UNITS_PER_PAGE
            return F.abs(distance - pitch * F.round(distance / pitch))

        return (
            (F.abs(col("row_pitch") - leader.row_pitch) <= TOLERANCES["row_pitch"])
            & (off_columns(col("column_pitch")) <= TOLERANCES["column_pitch"])
            & (
                off_columns(col("first_column") - leader.first_column)
                <= TOLERANCES["first_column"]
            )
        )

    choices = (
        when(
            fits(leader),
            struct(lit(number), lit(leader.column_pitch), lit(leader.row_pitch)),
        )
        for number, leader in enumerate(leaders, 1)
    )
    return coalesce(*choices, lit(None)).cast(
        "struct<design: int, column_pitch: double, row_pitch: double>"
    )
