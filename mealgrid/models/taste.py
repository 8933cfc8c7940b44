"""Recommend dishes, scoring each by its overall appeal multiplied by the diner's preference for it.

Preference compares a diner's order count for a dish with the count expected from site-wide orders. All
dishes a diner has never ordered share the same preference, so only the most appealing dish on each tab
is needed as a fallback candidate. The cost therefore scales with orders rather than diners times dishes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mealgrid.models.appeal import fit_strengths, predict_tab_shares
from mealgrid.operators import orders
from mealgrid.operators.orders import PERSON_KEYS
from mealgrid.operators.ranking import first_row_per_group
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import TAB_KEYS, get_offers
from mealgrid.sources.storage import materialize

# Pseudocount added to both the observed and expected order counts, smoothing preferences towards 1.
PRIOR_PICKS = 2.0

# Preference for a dish the diner has never ordered, and the effective lower bound for all other dishes.
BASE_PREFERENCE = 0.7

STRENGTH_ITERATIONS = 2


def recommend_dishes(forms: DataFrame, tabs: DataFrame, week_start: date) -> DataFrame:
    """Return the most likely ``dish`` on each of a week's tabs, for every person with orders before that week."""
    is_past = col("week_start") < week_start
    history = materialize(
        orders.offer_demand(forms.filter(is_past), tabs.filter(is_past))
    )
    strengths = fit_strengths(history, STRENGTH_ITERATIONS)
    offers = materialize(
        predict_tab_shares(
            get_offers(tabs.filter(col("week_start") == week_start)), strengths
        )
    )

    lines = orders.order_lines(forms.filter(is_past & orders.has_user()))
    order_counts = materialize(
        lines.groupBy(*PERSON_KEYS, "dish").agg(count("*").alias("picks"))
    )
    diners = order_counts.groupBy(*PERSON_KEYS).agg(F.sum("picks").alias("meals"))

    expected_orders = col("meals") * col("usual_share")
    preference = (col("picks") + PRIOR_PICKS) / (expected_orders + PRIOR_PICKS)
    join_keys = ["site_id", "dish"]
    ordered_dishes = lookup_join(
        order_counts, offers.join(_site_dish_shares(order_counts), join_keys), join_keys
    ).join(diners, PERSON_KEYS)
    fallback_dishes = lookup_join(
        diners, _select_top_dish(offers, TAB_KEYS, "share"), ["site_id"]
    )

    output_cols = [*PERSON_KEYS, "weekday", "dish"]
    candidates = ordered_dishes.select(
        *output_cols, (col("share") * preference).alias("score")
    ).unionByName(
        fallback_dishes.select(
            *output_cols, (col("share") * BASE_PREFERENCE).alias("score")
        )
    )
    return _select_top_dish(candidates, [*PERSON_KEYS, "weekday"], "score").drop(
        "score"
    )


def _site_dish_shares(order_counts: DataFrame) -> DataFrame:
    """Compute each dish's share of its site's total orders."""
    dish_totals = order_counts.groupBy("site_id", "dish").agg(
        F.sum("picks").alias("of_dish")
    )
    site_totals = dish_totals.groupBy("site_id").agg(F.sum("of_dish").alias("of_all"))
    dish_share = col("of_dish") / col("of_all")
    return dish_totals.join(site_totals, "site_id").select(
        "site_id", "dish", dish_share.alias("usual_share")
    )


def _select_top_dish(dishes: DataFrame, keys: list[str], score_col: str) -> DataFrame:
    # Round so that equal scores tie regardless of floating-point summation order.
    return first_row_per_group(dishes, keys, [F.round(score_col, 9).desc(), "dish"])
