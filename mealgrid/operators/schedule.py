"""Build the operation calendar: the menu dates on which each operation is due."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from mealgrid.functions.arrays import get_matching_labels
from mealgrid.functions.dates import (
    MONDAY,
    THURSDAY,
    WEDNESDAY,
    iso_weekday,
    get_week_start,
    get_menu_period,
)
from mealgrid.operators.skew import collect_and_broadcast_if_small

# Target weekday for each operation. The monthly operation runs in a menu's last week.
MONTHLY_OPERATIONS = {"create": WEDNESDAY}
WEEKLY_OPERATIONS = {
    "update_this_week": MONDAY,
    "update_next_week": THURSDAY,
    "notice_check_lunch": THURSDAY,
    "report_next_week": THURSDAY,
}
OPERATIONS = (*MONTHLY_OPERATIONS, *WEEKLY_OPERATIONS)

# Maps each sheet flag to its boolean column. ``create`` is a reserved word in SQL.
FLAG_COLUMNS = {
    flag: "create_due" if flag == "create" else flag
    for flag in ("is_holiday", *OPERATIONS)
}


def get_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the distinct holiday dates as ``menu_date``."""
    return holidays.select(col("holiday_date").alias("menu_date")).distinct()


def flag_holidays(menu_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``weekday`` and ``is_holiday`` for ``menu_date``."""
    holiday_lookup = collect_and_broadcast_if_small(
        get_holiday_dates(holidays).withColumn("is_holiday", lit(True))
    )
    return menu_dates.join(holiday_lookup, "menu_date", "left").select(
        *menu_dates.columns,
        iso_weekday("menu_date").alias("weekday"),
        col("is_holiday").isNotNull().alias("is_holiday"),
    )


def weekly_due_date(target_weekday: Column | int) -> Column:
    """Return an aggregate for a week's latest non-holiday date on or before the target weekday.

    An operation that falls on a holiday or closed day moves earlier, but never into another week.
    """
    return F.max(
        when(~col("is_holiday") & (col("weekday") <= target_weekday), col("menu_date"))
    )


def add_calendar(menu_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``period``, ``weekday`` and all :data:`FLAG_COLUMNS` to the dates of each ``file_id``.

    A file's rows share one window partition, so pass its distinct dates or a menu whose size is bounded by a layout.
    """
    menu_date = col("menu_date")
    week_start = get_week_start("menu_date")
    menu_window = Window.partitionBy("file_id")
    in_last_week = week_start == get_week_start(F.max(menu_date).over(menu_window))
    monthly_flags = {
        FLAG_COLUMNS[operation]: in_last_week & (col("weekday") == target_weekday)
        for operation, target_weekday in MONTHLY_OPERATIONS.items()
    }
    week_window = Window.partitionBy("file_id", "_monday")
    weekly_flags = {
        operation: menu_date.eqNullSafe(
            weekly_due_date(target_weekday).over(week_window)
        )
        for operation, target_weekday in WEEKLY_OPERATIONS.items()
    }
    # Apply the per-file window first so that the weekly window reuses its partitioning.
    return (
        flag_holidays(menu_dates, holidays)
        .withColumns(
            {
                "period": get_menu_period(F.min(menu_date).over(menu_window)),
                "_monday": week_start,
                **monthly_flags,
            }
        )
        .withColumns(weekly_flags)
        .drop("_monday")
    )


def unpivot_operation_flags(menu: DataFrame) -> DataFrame:
    """Return one row per ``site_id``, ``run_date`` and ``operation`` flagged on any of that day's dishes."""
    due_operations = get_matching_labels(
        {operation: bool_or(FLAG_COLUMNS[operation]) for operation in OPERATIONS}
    )
    daily_operations = menu.groupBy("site_id", col("menu_date").alias("run_date")).agg(
        due_operations.alias("due")
    )
    return daily_operations.select(
        "site_id", "run_date", explode("due").alias("operation")
    )
