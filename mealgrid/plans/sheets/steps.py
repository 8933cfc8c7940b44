"""Expose each intermediate step from sheet cells to next week's menu as a separate table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mealgrid import defaults
from mealgrid.functions import cells
from mealgrid.functions.dates import iso_weekday, get_week_start
from mealgrid.operators import menus, sheets
from mealgrid.operators.menus import DISH_KEYS
from mealgrid.operators.ranking import add_row_number
from mealgrid.operators.schedule import add_calendar, flag_holidays
from mealgrid.operators.skew import find_hot_keys, lookup_join
from mealgrid.plans.operations.publish import publish_tabs
from mealgrid.sources.outputs import CSV, OutputTable, prepare_output_dir
from mealgrid.sources.tables import Tables


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed value of each date cell."""
    text = sheets.cell("date")
    rows = Tables(spark, data_dir).menu_sheets.filter(sheets.is_data_row())
    return rows.select(
        "file_id",
        "row_no",
        text.alias("date_text"),
        cells.parse_date(text).alias("menu_date"),
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed value of each price cell."""
    text = sheets.cell("price")
    rows = Tables(spark, data_dir).menu_sheets.filter(sheets.is_data_row())
    return rows.select(
        "file_id",
        "row_no",
        text.alias("price_text"),
        cells.parse_price(text).alias("price"),
    )


def typed_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed sheet rows with a valid date, from which menus are built."""
    return sheets.parse_dated_rows(Tables(spark, data_dir).menu_sheets)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in each sheet."""
    return sheets.get_sheet_dates(Tables(spark, data_dir).menu_sheets)


def week_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekday and week start of each sheet date."""
    date_parts = {
        "weekday": iso_weekday("menu_date"),
        "week_start": get_week_start("menu_date"),
    }
    return distinct_dates(spark, data_dir).withColumns(date_parts)


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's first date and the monthly period derived from it."""
    return sheets.get_sheet_periods(Tables(spark, data_dir).menu_sheets)


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sheet dates that appear in the current holiday list."""
    return flag_holidays(
        distinct_dates(spark, data_dir), Tables(spark, data_dir).holidays
    )


def monthly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's due date for creating the next sheet, or null if it lists no eligible date."""
    calendar = add_calendar(
        distinct_dates(spark, data_dir), Tables(spark, data_dir).holidays
    )
    create_date = F.max(when(col("create_due"), col("menu_date")))
    return calendar.groupBy("file_id", "period").agg(create_date.alias("create_date"))


def menu_with_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every sheet's dishes to a recomputed calendar, ignoring the stored flags."""
    tables = Tables(spark, data_dir)
    calendar = add_calendar(sheets.get_sheet_dates(tables.menu_sheets), tables.holidays)
    dishes = sheets.parse_dated_rows(tables.menu_sheets).select(
        "file_id", "menu_date", "row_no", "name", "price"
    )
    return lookup_join(
        dishes,
        calendar,
        ["file_id", "menu_date"],
        hot=sheets.find_hot_sheets(tables.menu_sheets),
    )


def union_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dishes from all sheets for each site, retaining the source sheet and row number."""
    return _load_site_rows(spark, data_dir).select(
        *DISH_KEYS, "price", "file_id", "created_at", "row_no"
    )


def dedup_menu(
    spark: SparkSession, data_dir: str, *, prefer: str = "older"
) -> DataFrame:
    """Deduplicate all sheets to one row per site, date and dish, retaining its source sheet and row number."""
    return menus.merge_versions(_load_site_rows(spark, data_dir), prefer).select(
        *DISH_KEYS, "price", "file_id", "row_no"
    )


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated dishes that can be offered: those flagged as non-holiday."""
    offered_dishes = menus.exclude_holidays(
        menus.merge_versions(_load_site_rows(spark, data_dir))
    )
    return offered_dishes.select(*DISH_KEYS, "price", "weekday")


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each site's deduplicated dishes in display order: by date, then name."""
    menu = dedup_menu(spark, data_dir).select(*DISH_KEYS, "price")
    tables = Tables(spark, data_dir)
    # Sheet row counts give an upper bound on a site's dishes and can be computed without reading any cells.
    row_counts = (
        tables.menu_sheets.groupBy("file_id").count().join(tables.menu_files, "file_id")
    )
    return add_row_number(
        menu,
        ["site_id"],
        ["menu_date", "name"],
        hot=find_hot_keys(row_counts, ["site_id"], "count"),
    )


def next_week_menu(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Preview each site's menu for next week without publishing it, including rows with an invalid weekday cell."""
    tables = Tables(spark, data_dir)
    next_week = menus.select_next_week(
        menus.get_effective_menu(tables.menu_files, tables.menu_sheets, run_date)
    )
    return next_week.select(
        "site_id", "week_start", "weekday", "menu_date", "name", "price"
    )


def snapshot_overwrite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``menu_snapshot`` CSV table with the deduplicated menu of all sheets and read it back."""
    table = OutputTable(prepare_output_dir(spark, output_dir) / "menu_snapshot", CSV)
    return table.replace(dedup_menu(spark, data_dir).select(*DISH_KEYS, "price"))


def weekday_fanout(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the open days of all weeks to ``weekday_menus`` in the published tab format."""
    weeks = business_days(spark, data_dir).withColumn(
        "week_start", get_week_start("menu_date")
    )
    return publish_tabs(weeks, prepare_output_dir(spark, output_dir) / "weekday_menus")


def _load_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return sheets.site_rows(tables.menu_sheets, tables.menu_files)
