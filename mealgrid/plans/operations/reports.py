"""Order lists and portion count reports for the kitchen."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mealgrid import defaults
from mealgrid.operators import orders
from mealgrid.operators.menus import select_next_week, get_effective_menu
from mealgrid.operators.orders import SITE_WEEK_KEYS
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import TAB_KEYS, get_tab_dates
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.outputs import CSV, OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location, materialize
from mealgrid.sources.tables import Tables


def this_week_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """List each person's ordered dishes by date, for meal distribution.

    Orders for a day without a tab are kept with a null date. Writes ``order_lists`` as CSV partitioned
    by week, for all weeks or only ``week_start``. Other partitions are left unchanged.
    """
    tables = Tables(spark, data_dir)
    forms = filter_by_week(tables.order_forms, week_start)
    tabs = filter_by_week(tables.day_tabs, week_start)
    return write_order_lists(
        forms, tabs, prepare_output_dir(spark, output_dir), week_start
    )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Count portions per site, day and dish, and include the published price.

    Writes ``weekly_reports`` partitioned by week, with each site's rows sorted by date,
    for all weeks or only ``week_start``. Other partitions are left unchanged.
    """
    tables = Tables(spark, data_dir)
    forms = filter_by_week(tables.order_forms, week_start)
    tabs = filter_by_week(tables.day_tabs, week_start)
    location = prepare_output_dir(spark, output_dir) / "weekly_reports"
    table = OutputTable(
        location, partition_by="week_start", sort_by=["site_id", "menu_date", "dish"]
    )
    return table.replace_partitions(
        orders.build_report_from_tabs(forms, tabs), _weeks_covered(forms, week_start)
    )


def next_week_report(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Count and price the upcoming week's orders directly from the sheets, before any tab is published."""
    tables = Tables(spark, data_dir)
    menu = get_effective_menu(tables.menu_files, tables.menu_sheets, run_date)
    return build_next_week_report(tables.order_forms, menu, run_date).drop("week_start")


def build_next_week_report(
    forms: DataFrame, menu: DataFrame, run_date: date
) -> DataFrame:
    """Return portion counts and prices for the next week in ``menu`` after ``run_date``."""
    counts = orders.count_portions(forms.filter(col("week_start") > run_date))
    week_menu = materialize(
        select_next_week(menu).select(*SITE_WEEK_KEYS, "menu_date", "name", "price")
    )
    return orders.build_report_from_menu(counts, week_menu, SITE_WEEK_KEYS)


def write_order_lists(
    forms: DataFrame, tabs: DataFrame, output: Location, week_start: date | None = None
) -> DataFrame:
    """Overwrite the order lists for ``week_start`` (default: all weeks in ``forms``), and read them back."""
    lines = lookup_join(
        orders.order_lines(forms),
        get_tab_dates(tabs),
        TAB_KEYS,
        "left",
        orders.find_hot_weeks(forms),
    )
    table = OutputTable(output / "order_lists", CSV, "week_start")
    order_lists = lines.select("form_id", *TAB_KEYS, "menu_date", "user_name", "dish")
    return table.replace_partitions(order_lists, _weeks_covered(forms, week_start))


def filter_by_week(df: DataFrame, week_start: date | None) -> DataFrame:
    """Filter ``df`` to one week, or return it unchanged if ``week_start`` is None."""
    return df if week_start is None else df.filter(col("week_start") == week_start)


def _weeks_covered(forms: DataFrame, week_start: date | None) -> DataFrame:
    """Return the week partitions to overwrite. An explicit ``week_start`` is included even if it has no forms."""
    return (
        forms
        if week_start is None
        else create_literal_df(forms.sparkSession, [(week_start,)], "week_start date")
    )
