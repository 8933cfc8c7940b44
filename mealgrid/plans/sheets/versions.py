"""Track and compare the versions of each site's menu."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    explode,
    max_by,
    struct,
    trunc,
    when,
)

from mealgrid import defaults
from mealgrid.functions.cells import is_non_empty
from mealgrid.functions.dates import get_weekday_date, timestamp_ntz_literal
from mealgrid.operators.catalog import pair_with_previous_sheet
from mealgrid.operators.menus import DISH_KEYS
from mealgrid.operators.sheets import parse_dated_rows, get_sheet_dates, site_rows
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import TAB_KEYS
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.outputs import prepare_output_dir
from mealgrid.sources.storage import Location
from mealgrid.sources.tables import Tables


def menu_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: datetime = defaults.SHEET_CUTOVER,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert into ``menu_history``, keeping one row per site, date and dish with the latest sheet's price.

    Sheets created before ``cutover`` form the initial load, and the rest are merged incrementally. Dishes omitted
    from a newer sheet are not deleted. Running on a directory of new sheets updates an existing table.
    """
    tables = Tables(spark, data_dir)
    location = prepare_output_dir(spark, output_dir) / "menu_history"
    is_before_cutover = col("created_at") < timestamp_ntz_literal(cutover)
    merge_sheets(
        tables.menu_sheets, tables.menu_files.filter(is_before_cutover), location
    )
    history = merge_sheets(
        tables.menu_sheets, tables.menu_files.filter(~is_before_cutover), location
    )
    return history.read().select(*DISH_KEYS, "price", "file_id", "first_listed_at")


def merge_sheets(
    sheets: DataFrame, files: DataFrame, location: Location
) -> MergedTable:
    """Upsert the sheets in ``files`` into a menu history table. Loads are idempotent and order-independent."""
    listings = site_rows(sheets, files).filter(is_non_empty("name"))
    listings = listings.select(
        *DISH_KEYS,
        trunc("menu_date", "month").alias("month"),
        *_LATEST_LISTING_COLUMNS,
        col("created_at").alias("first_listed_at"),
    )
    table = MergedTable(location, listings.schema, _get_latest_listings, "month")
    table.merge(listings)
    return table


_LATEST_LISTING_COLUMNS = ("price", "file_id", "row_no", "created_at")


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order, so ties on created_at resolve to the lowest file_id.
    sort_key = struct("created_at", bitwise_not("file_id"), "row_no")
    latest_listing = max_by(struct(*_LATEST_LISTING_COLUMNS), sort_key)
    return listings.groupBy(*DISH_KEYS, "month").agg(
        *(latest_listing[column].alias(column) for column in _LATEST_LISTING_COLUMNS),
        F.min("first_listed_at").alias("first_listed_at"),
    )


def menu_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes added, removed or repriced in each sheet relative to the site's previous sheet.

    Only dates present in both sheets are compared, so a new month's dishes are not all reported as added.
    """
    tables = Tables(spark, data_dir)
    day_keys = ["site_id", "file_id", "previous_file_id", "menu_date"]
    sheet_dates = get_sheet_dates(tables.menu_sheets)
    shared_days = (
        pair_with_previous_sheet(tables.menu_files)
        .join(sheet_dates, "file_id")
        .join(
            sheet_dates.withColumnRenamed("file_id", "previous_file_id"),
            ["previous_file_id", "menu_date"],
        )
    )
    day_versions = shared_days.withColumn(
        "sheet_id", explode(array("previous_file_id", "file_id"))
    )
    rows = (
        parse_dated_rows(tables.menu_sheets)
        .filter(is_non_empty("name"))
        .withColumnRenamed("file_id", "sheet_id")
    )

    is_new = col("sheet_id") == col("file_id")
    dishes = rows.join(day_versions, ["sheet_id", "menu_date"]).groupBy(
        *day_keys, "name"
    )
    dishes = dishes.agg(
        bool_or(~is_new).alias("in_old"),
        bool_or(is_new).alias("in_new"),
        max_by("price", when(~is_new, col("row_no"))).alias("old_price"),
        max_by("price", when(is_new, col("row_no"))).alias("new_price"),
    )
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_price").eqNullSafe(col("new_price")), "repriced")
    )
    return dishes.filter(change_type.isNotNull()).select(
        *day_keys, "name", change_type.alias("change"), "old_price", "new_price"
    )


def tab_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published dishes that do not match any of their site's sheets.

    ``problem`` is the first failed check: the date does not match the tab (``wrong_date``), no sheet
    lists the dish on that date (``not_on_sheet``), or none lists it at that price (``price_differs``).
    """
    tables = Tables(spark, data_dir)
    # Prices are 16-bit, which bounds the set size. The struct wrapper lets an unparseable price match a null.
    price_struct = struct("price")
    sheet_prices = (
        site_rows(tables.menu_sheets, tables.menu_files)
        .groupBy(*DISH_KEYS)
        .agg(collect_set(price_struct).alias("prices"))
    )
    mismatch_reason = (
        when(
            col("menu_date") != get_weekday_date("week_start", col("weekday")),
            "wrong_date",
        )
        .when(col("prices").isNull(), "not_on_sheet")
        .when(~array_contains("prices", price_struct), "price_differs")
    )
    audited = lookup_join(tables.day_tabs, sheet_prices, DISH_KEYS, "left").withColumn(
        "problem", mismatch_reason
    )
    return audited.filter(col("problem").isNotNull()).select(
        *TAB_KEYS, "row_no", "menu_date", "name", "price", "problem"
    )
