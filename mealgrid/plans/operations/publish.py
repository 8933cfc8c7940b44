"""Build the effective menu, and publish its upcoming week to staff on Thursdays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mealgrid import defaults
from mealgrid.operators.menus import (
    DISH_KEYS,
    select_next_week,
    get_effective_menu,
    select_tab_rows,
)
from mealgrid.operators.schedule import FLAG_COLUMNS
from mealgrid.operators.tabs import TAB_KEYS
from mealgrid.sources.outputs import CSV, OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location
from mealgrid.sources.tables import Tables


def current_menu(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    prefer: str = "older"
) -> DataFrame:
    """Merge each site's two latest sheets from the past 45 days into the effective menu.

    Consecutive months overlap by a week. If both list a dish, the older sheet's row is kept unless
    ``prefer`` is ``"newer"``.
    """
    tables = Tables(spark, data_dir)
    menu = get_effective_menu(tables.menu_files, tables.menu_sheets, run_date, prefer)
    return menu.select(
        *DISH_KEYS, "file_id", "price", "weekday", *FLAG_COLUMNS.values()
    )


def publish_next_week(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Publish each site's upcoming week to ``published_tabs`` as CSV partitioned by weekday.

    The previous publication is fully overwritten, so no stale dishes remain for a weekday that is now closed.
    """
    tables = Tables(spark, data_dir)
    menu = get_effective_menu(tables.menu_files, tables.menu_sheets, run_date)
    return publish_tabs(
        select_next_week(menu), prepare_output_dir(spark, output_dir) / "published_tabs"
    )


def publish_tabs(week_menu: DataFrame, location: Location) -> DataFrame:
    """Overwrite the tabs at ``location`` with the given menu rows, and read them back."""
    table = OutputTable(location, CSV, "weekday", sort_by=DISH_KEYS)
    return table.replace(
        select_tab_rows(week_menu).select(*TAB_KEYS, "menu_date", "name", "price")
    )
