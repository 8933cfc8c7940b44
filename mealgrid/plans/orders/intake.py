"""Data quality checks for submitted and missing order forms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    size,
    struct,
    unix_date,
    when,
)

from mealgrid.operators import orders
from mealgrid.operators.matching import match_nearest_names
from mealgrid.operators.orders import PERSON_KEYS, PERSON_WEEK_KEYS, SITE_WEEK_KEYS
from mealgrid.operators.ranking import top_n_per_group
from mealgrid.operators.skew import add_group_aggregates, lookup_join
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS, get_offers
from mealgrid.sources.outputs import prepare_output_dir, write_with_quarantine
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def order_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate order forms, quarantine the invalid ones and return their validation errors.

    A form is invalid if it has no user, has an unclear opt-in answer, or chooses dishes without opting in.
    A choice is invalid if the day is closed or its tab does not offer the dish. Each form is written to
    ``checked_forms`` once, either as clean or as quarantined with its errors.
    """
    tables = Tables(spark, data_dir)
    forms = orders.validate_forms(tables.order_forms, tables.day_tabs)
    quarantined = write_with_quarantine(
        forms,
        size("faults") > 0,
        prepare_output_dir(spark, output_dir) / "checked_forms",
    )
    return quarantined.select("*", inline("faults")).select(
        "form_id", "weekday", "fault", *SITE_WEEK_KEYS, "dish"
    )


def order_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use fuzzy matching to suggest corrections for choices that are not on their tab.

    ``matched_name`` is the tab's closest name within an edit distance of two, with ties going to the most ordered
    dish. It is null if there is no match or the day is closed, which requires manual follow-up with the diner.
    """
    tables = Tables(spark, data_dir)
    counts = orders.count_portions(tables.order_forms)
    offers = get_offers(tables.day_tabs)
    choices = materialize(
        counts.join(offers.withColumn("name", col("dish")), OFFER_KEYS, "full")
    )
    unmatched = choices.filter(col("name").isNull()).select(
        *TAB_KEYS, col("dish").alias("text"), "portions"
    )
    candidates = choices.filter(col("name").isNotNull()).withColumn(
        "uses", coalesce("portions", lit(0))
    )
    return match_nearest_names(
        unmatched, candidates.join(unmatched, TAB_KEYS, "left_semi"), TAB_KEYS
    ).withColumnRenamed("text", "dish")


def row_cap(spark: SparkSession, data_dir: str, *, cap: int = 9) -> DataFrame:
    """Return the forms that fit in a ``cap``-row order sheet per site and week, with the number ignored.

    Forms are ranked by save time. No other job applies this limit.
    """
    forms = orders.distinct_forms(Tables(spark, data_dir).order_forms)
    ignored_counts = forms.groupBy(*SITE_WEEK_KEYS).agg(
        greatest(count("*") - cap, lit(0)).alias("forms_ignored")
    )
    capped_forms = top_n_per_group(
        forms, SITE_WEEK_KEYS, ["saved_at", "form_id"], cap
    ).join(ignored_counts, SITE_WEEK_KEYS)
    return capped_forms.select(
        *SITE_WEEK_KEYS, "position", "form_id", "user_name", "opt_in", "forms_ignored"
    )


def double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diners with multiple meals on one day because a form was retried or resubmitted.

    ``latest_dish`` is their most recently saved choice, which is the one to keep.
    """
    forms = Tables(spark, data_dir).order_forms.filter(
        orders.has_user() & orders.opts_in()
    )
    person_day_keys = [*PERSON_KEYS, "week_start", "weekday"]
    candidates = add_group_aggregates(
        forms, PERSON_WEEK_KEYS, received=count("*")
    ).filter(col("received") > 1)
    lines = orders.order_lines(
        candidates.groupBy(*forms.columns).agg(count("*").alias("copies"))
    )
    per_dish = lines.groupBy(*person_day_keys, "dish").agg(
        F.sum("copies").alias("portions"),
        count("*").alias("forms"),
        F.max(struct("saved_at", "form_id")).alias("last_save"),
    )
    per_day = per_dish.groupBy(*person_day_keys).agg(
        F.sum("portions").alias("portions"),
        F.sum("forms").alias("forms"),
        count("*").alias("dishes"),
        max_by("dish", "last_save").alias("latest_dish"),
    )
    return per_day.filter(col("portions") > 1)


def missing_forms(
    spark: SparkSession, data_dir: str, *, regular_within_days: int = 28
) -> DataFrame:
    """List the regular diners who had not submitted a form by the deadline, per site and week.

    A regular diner is one who opted in for a week at most ``regular_within_days`` days earlier.
    ``answered_late`` distinguishes late submissions from missing ones.
    """
    forms = Tables(spark, data_dir).order_forms
    lookahead_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(0, regular_within_days)
    )
    site_weeks = forms.select(*SITE_WEEK_KEYS).distinct()
    site_weeks = site_weeks.withColumn(
        "in_reach", collect_list("week_start").over(lookahead_window)
    )

    # Every form applies to its own week; an opt-in also marks the diner as expected throughout the lookahead window.
    applicable_weeks = when(orders.opts_in(), col("in_reach")).otherwise(
        array("week_start")
    )
    form_weeks = lookup_join(
        forms.filter(orders.has_user()), site_weeks, SITE_WEEK_KEYS
    ).select(
        *PERSON_KEYS,
        col("week_start").alias("form_week"),
        orders.is_late().alias("is_late"),
        explode(applicable_weeks).alias("week_start"),
    )
    is_same_week = col("form_week") == col("week_start")
    person_weeks = form_weeks.groupBy(*PERSON_WEEK_KEYS).agg(
        F.max(when(~is_same_week, col("form_week"))).alias("last_opt_in_week"),
        bool_or(is_same_week).alias("answered_late"),
        bool_or(is_same_week & ~col("is_late")).alias("answered_in_time"),
    )
    return person_weeks.filter(
        col("last_opt_in_week").isNotNull() & ~col("answered_in_time")
    ).drop("answered_in_time")
