"""Jobs that expose each intermediate step between order forms and the weekly message as a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from mealgrid.functions.chat import format_display_date
from mealgrid.operators import messages, orders
from mealgrid.operators.orders import SITE_WEEK_KEYS
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS, get_tab_dates
from mealgrid.sources.tables import Tables

LINE_COLUMNS = ["form_id", *SITE_WEEK_KEYS, "user_name", "weekday", "dish"]


def opt_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms that count as orders: those whose opt-in answer is exactly yes."""
    return Tables(spark, data_dir).order_forms.filter(orders.opts_in())


def unpivot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every form into five rows, one per weekday, without filtering."""
    return orders.unpivot_choices(Tables(spark, data_dir).order_forms).select(
        *LINE_COLUMNS, "opt_in"
    )


def nonblank_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one order line per non-blank choice on an opted-in form."""
    return orders.order_lines(Tables(spark, data_dir).order_forms).select(*LINE_COLUMNS)


def day_date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day column of the order form to its menu date, per site and week."""
    form_column = concat(lit("menu_day"), col("weekday").cast("string"))
    return get_tab_dates(Tables(spark, data_dir).day_tabs).withColumn(
        "form_column", form_column
    )


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tab's date as ISO text for files and as display text for messages."""
    menu_date = col("menu_date")
    dates = get_tab_dates(Tables(spark, data_dir).day_tabs)
    return dates.select(
        *TAB_KEYS,
        menu_date.cast("string").alias("iso_text"),
        format_display_date(menu_date).alias("display_text")
    )


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five days of each opted-in form with their menu dates, which are null for days without a tab."""
    forms = opt_in_orders(spark, data_dir)
    dates = get_tab_dates(Tables(spark, data_dir).day_tabs)
    dated_choices = lookup_join(
        orders.unpivot_choices(forms),
        dates,
        TAB_KEYS,
        "left",
        orders.find_hot_weeks(forms),
    )
    return dated_choices.select(*LINE_COLUMNS, "menu_date")


def priced_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portions per tab and dish with date and price, before tabs with the same date are merged."""
    tables = Tables(spark, data_dir)
    priced_portions = orders.join_tab_prices(
        orders.count_portions(tables.order_forms), tables.day_tabs
    )
    return priced_portions.select(*OFFER_KEYS, "menu_date", "price", "portions")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row of the weekly report as a line of message text."""
    tables = Tables(spark, data_dir)
    report = orders.build_report_from_tabs(tables.order_forms, tables.day_tabs)
    return report.select(
        *SITE_WEEK_KEYS, "menu_date", "dish", messages.report_text().alias("line")
    )


def report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every weekly message without queueing it, including those for sites that have no channel."""
    tables = Tables(spark, data_dir)
    report = orders.build_report_from_tabs(tables.order_forms, tables.day_tabs)
    return messages.build_report_messages(report, tables.sites, SITE_WEEK_KEYS)
