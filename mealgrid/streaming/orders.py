"""Streaming jobs that incrementally aggregate order forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from mealgrid.functions.dates import hour_start, get_week_start
from mealgrid.operators import orders
from mealgrid.operators.orders import CHOICE_COLUMNS, PERSON_WEEK_KEYS, SITE_WEEK_KEYS
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS, get_offers, get_tab_dates
from mealgrid.sources.outputs import prepare_output_dir, get_partition_values
from mealgrid.sources.tables import Tables
from mealgrid.streaming.runner import update_incremental_summary


def stream_weekly_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``live_report`` with portions and prices per tab and dish, deduplicating retried forms.

    Stored rows have the tab's date and price as of ingestion, or null if there were none. The returned
    DataFrame is priced from the current tabs, so it also includes orders that arrived before their tab.
    """
    tables = Tables(spark, data_dir)

    def build_report(forms_df: DataFrame) -> DataFrame:
        tabs_df = tables.day_tabs.filter(
            col("week_start").isin(get_partition_values(forms_df, "week_start"))
        )
        return (
            orders.count_portions(forms_df)
            .join(get_offers(tabs_df), OFFER_KEYS, "left")
            .join(get_tab_dates(tabs_df), TAB_KEYS, "left")
        )

    stream_df = tables.stream(
        "order_forms", "form_id", *SITE_WEEK_KEYS, "opt_in", *CHOICE_COLUMNS
    ).filter(orders.opts_in())
    target_dir = prepare_output_dir(spark, output_dir) / "live_report"
    summary_df = update_incremental_summary(
        stream_df, target_dir, ["form_id"], orders.distinct_forms, build_report
    )
    portions_df = summary_df.groupBy(*OFFER_KEYS).agg(
        F.sum("portions").alias("portions")
    )
    return orders.join_tab_prices(portions_df, tables.day_tabs).select(
        *OFFER_KEYS, "menu_date", "price", "portions"
    )


def stream_standing_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``standing_orders`` with portions per tab and dish from the latest form per person and week.

    A newer form retracts the choices of the form it supersedes. A late-arriving older form has no effect.
    """
    stream_df = Tables(spark, data_dir).stream("order_forms")
    target_dir = prepare_output_dir(spark, output_dir) / "standing_orders"
    return update_incremental_summary(
        stream_df,
        target_dir,
        PERSON_WEEK_KEYS,
        orders.standing_forms,
        orders.count_portions,
    )


def stream_form_activity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``form_activity`` with form, opt-in and portion counts per site and ``saved_at`` hour.

    This shows how quickly staff respond to the reminder. Retried forms are deduplicated.
    """

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("site_id", "hour_start", "saved_week").agg(
            count("*").alias("forms"),
            count_if("opts_in").alias("opt_ins"),
            F.sum("portions").alias("portions"),
        )

    forms_df = Tables(spark, data_dir).stream("order_forms")
    stream_df = forms_df.select(
        "form_id",
        "site_id",
        hour_start("saved_at").alias("hour_start"),
        get_week_start(to_date("saved_at")).alias("saved_week"),
        orders.opts_in().alias("opts_in"),
        when(orders.opts_in(), orders.choice_count()).otherwise(0).alias("portions"),
    )
    target_dir = prepare_output_dir(spark, output_dir) / "form_activity"
    metric_columns = ["forms", "opt_ins", "portions"]
    activity_df = update_incremental_summary(
        stream_df,
        target_dir,
        ["form_id"],
        orders.distinct_forms,
        aggregate_by_hour,
        metric_columns,
        "saved_week",
    )
    return activity_df.drop("saved_week")
