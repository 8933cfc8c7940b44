"""Operators for day tabs, which hold the dates, dishes and prices shown to staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, when

from mealgrid.functions.cells import is_non_empty
from mealgrid.functions.dates import WORKING_WEEKDAYS

TAB_KEYS = ["site_id", "week_start", "weekday"]
OFFER_KEYS = [*TAB_KEYS, "dish"]


def filter_named_rows(tabs: DataFrame) -> DataFrame:
    """Return the tab rows that have a non-empty dish name."""
    return tabs.filter(is_non_empty("name"))


def filter_priced_rows(tabs: DataFrame) -> DataFrame:
    """Return the tab rows that have both a dish name and a price."""
    return filter_named_rows(tabs).filter(col("price").isNotNull())


def get_tab_dates(tabs: DataFrame) -> DataFrame:
    """Return the ``menu_date`` from each tab's first row, even if it is stale or mistyped."""
    return tabs.groupBy(*TAB_KEYS).agg(min_by("menu_date", "row_no").alias("menu_date"))


def get_week_dates(tabs: DataFrame) -> DataFrame:
    """Aggregate :func:`get_tab_dates` into one Monday-to-Friday ``menu_dates`` array per site and week."""
    dates = (
        F.max(when(col("weekday") == weekday, col("menu_date")))
        for weekday in WORKING_WEEKDAYS
    )
    return (
        get_tab_dates(tabs)
        .groupBy("site_id", "week_start")
        .agg(array(*dates).alias("menu_dates"))
    )


def get_offers(tabs: DataFrame) -> DataFrame:
    """Return one row per tab and ``dish``, with the lowest ``price`` listed for it on that tab."""
    return (
        filter_named_rows(tabs)
        .groupBy(*TAB_KEYS, col("name").alias("dish"))
        .agg(F.min("price").alias("price"))
    )


def get_dated_offers(tabs: DataFrame) -> DataFrame:
    """Return the offers that have a price, joined to their tab's date."""
    return get_offers(filter_priced_rows(tabs)).join(get_tab_dates(tabs), TAB_KEYS)


def get_distinct_dishes_by_date(tabs: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``site_id``, ``menu_date`` and non-empty ``name``."""
    return filter_named_rows(tabs).select("site_id", "menu_date", "name").distinct()
