"""Calendar arithmetic. Weeks start on Monday, and timestamps are site-local with no time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_min,
    concat,
    date_add,
    datediff,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    regexp_replace,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = WORKING_WEEKDAYS = (1, 2, 3, 4, 5)

# Date heading on a printed menu: month and day, but no year.
HEADING_PATTERN = r"\A([0-9]{1,2})月([0-9]{1,2})日\z"


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def get_week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def get_weekday_date(week_start: Column | str, weekday: Column) -> Column:
    """Return the date of ``weekday`` in the week beginning on ``week_start``."""
    return date_add(week_start, weekday - 1)


def month_key(day: Column | str) -> Column:
    """Format a date's month as ``yyyyMM``."""
    return lpad((F.year(day) * 100 + month(day)).cast("string"), 6, "0")


def get_menu_period(start_date: Column | str) -> Column:
    """Return a menu's month key based on its second week, since the first may start in the previous month."""
    return month_key(date_add(start_date, 7))


def grid_date(
    start_date: Column | str, week_index: Column, day_index: Column
) -> Column:
    """Return the date of a cell in the printed grid from its zero-based week and day indices."""
    return date_add(start_date, 7 * week_index + day_index)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a ``timestamp_ntz`` literal, ignoring the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def parse_heading_with_year(heading: Column, year: Column) -> Column:
    """Parse a heading as a date in ``year``, returning null if it is malformed or the date does not exist."""
    month_and_day = regexp_replace(heading, HEADING_PATTERN, "-$1-$2")
    date_text = concat(lpad(year.cast("string"), 4, "0"), month_and_day)
    return when(heading.rlike(HEADING_PATTERN), date_text.try_cast("date"))


def heading_by_next_month(heading: Column, seen_on: Column) -> Column:
    """Parse a heading using the year of the date one month after ``seen_on``.

    Menus arrive about a month ahead, so this is correct for a January menu read in December. The result is
    one year too late if that menu's first week starts in December.
    """
    return parse_heading_with_year(heading, F.year(add_months(seen_on, 1)))


def heading_by_nearest_year(heading: Column, seen_on: Column) -> Column:
    """Parse a heading as the date closest to ``seen_on`` in the same or an adjacent year, the earlier on a tie."""
    candidates = [
        parse_heading_with_year(heading, F.year(seen_on) + offset)
        for offset in (-1, 0, 1)
    ]
    candidates_with_distance = transform(
        array_compact(array(*candidates)),
        lambda day: struct(
            F.abs(datediff(day, seen_on)).alias("distance"), day.alias("day")
        ),
    )
    return array_min(candidates_with_distance)["day"]


YEAR_RULES = {"next_month": heading_by_next_month, "nearest": heading_by_nearest_year}


def parse_heading_date(
    heading: Column, seen_on: Column, year_rule: str = "next_month"
) -> Column:
    """Parse a heading as a date, inferring the year with one of the :data:`YEAR_RULES`."""
    if year_rule not in YEAR_RULES:
        raise ValueError(
            f"unknown year rule {year_rule!r}; choose from {', '.join(YEAR_RULES)}"
        )
    return YEAR_RULES[year_rule](heading, seen_on)
