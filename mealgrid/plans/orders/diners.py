"""Diner participation and retention metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    unix_date,
)

from mealgrid.operators import orders
from mealgrid.operators.orders import PERSON_KEYS, PERSON_WEEK_KEYS, SITE_WEEK_KEYS
from mealgrid.sources.tables import Tables


def participation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly respondents and opt-ins per site, with the week-over-week change and a four-week rolling mean.

    A week without forms has no row and is excluded from the mean; the following week's change is null.
    """
    forms = Tables(spark, data_dir).order_forms.filter(orders.has_user())
    person_weeks = forms.groupBy(*PERSON_WEEK_KEYS).agg(
        bool_or(orders.opts_in()).alias("opted_in")
    )
    weekly_counts = person_weeks.groupBy(*SITE_WEEK_KEYS).agg(
        count("*").alias("respondents"), count_if("opted_in").alias("diners")
    )

    diners = col("diners")
    site_window = Window.partitionBy("site_id").orderBy("day_number")
    trend_columns = {
        "opt_in_rate": diners / col("respondents"),
        "diners_change": diners - F.max(diners).over(site_window.rangeBetween(-7, -7)),
        "diners_4w_mean": avg(diners).over(site_window.rangeBetween(-21, 0)),
    }
    return (
        weekly_counts.withColumn("day_number", unix_date("week_start"))
        .withColumns(trend_columns)
        .drop("day_number")
    )


def diner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by cohort, grouping diners by the week of their first order."""
    forms = Tables(spark, data_dir).order_forms
    active_forms = forms.filter(
        orders.has_user() & orders.opts_in() & (orders.choice_count() > 0)
    )
    # Each person's collected set and each cohort's window partition are bounded by the number of calendar weeks.
    weeks_per_person = active_forms.groupBy(*PERSON_KEYS).agg(
        collect_set("week_start").alias("weeks")
    )
    weekly_counts = (
        weeks_per_person.select(array_min("weeks").alias("cohort_week"), "weeks")
        .select("cohort_week", explode("weeks").alias("week_start"))
        .groupBy("cohort_week", "week_start")
        .agg(count("*").alias("active_diners"))
    )
    cohort_size = min_by("active_diners", "week_start").over(
        Window.partitionBy("cohort_week")
    )
    cohorts = weekly_counts.select(
        "cohort_week", "week_start", cohort_size.alias("cohort_size"), "active_diners"
    )
    return cohorts.withColumn("retention", col("active_diners") / col("cohort_size"))
