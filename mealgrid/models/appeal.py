"""Estimate dish appeal with Luce's choice model.

A diner picks a dish with probability ``strength / sum of the strengths on the tab``. The strengths are
fitted by minorise-maximise (MM) updates (Hunter, 2004), with a Gamma prior (Caron and Doucet, 2012) that
shrinks the strengths of rarely offered dishes towards 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from mealgrid.functions.arrays import set_fingerprint
from mealgrid.operators.skew import fits_broadcast, lookup_join
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS
from mealgrid.sources.storage import materialize

# Truncate lineage at this interval; a longer plan costs more to optimize than to run.
ITERATIONS_PER_PLAN = 5


def fit_strengths(demand: DataFrame, iterations: int) -> DataFrame:
    """Fit the choice model and return each ``dish`` with its ``picks`` and ``strength``.

    ``demand`` holds the ``portions`` ordered for every offer. It is scanned three times, so materialize it first.
    """
    picks = demand.groupBy("dish").agg(F.sum("portions").alias("picks"))
    strengths = materialize(picks.withColumn("strength", lit(1.0)))
    can_broadcast = fits_broadcast(strengths)
    choice_sets = materialize(_aggregate_choice_sets(demand))
    # When the strengths can be broadcast, all iterations within a plan reuse this shuffle.
    by_tab = choice_sets.repartition(*TAB_KEYS)

    picks_per_strength = col("line_up_picks") / F.sum("strength").over(
        Window.partitionBy(*TAB_KEYS)
    )
    for iteration in range(1, iterations + 1):
        joined = (
            by_tab.join(broadcast(strengths), "dish")
            if can_broadcast
            else lookup_join(choice_sets, strengths, ["dish"])
        )
        mm_update = (1 + col("picks")) / (1 + F.sum("load"))
        strengths = (
            joined.withColumn("load", picks_per_strength)
            .groupBy("dish", "picks")
            .agg(mm_update.alias("strength"))
        )
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            strengths = materialize(strengths)
    return strengths


def predict_tab_shares(offers: DataFrame, strengths: DataFrame) -> DataFrame:
    """Predict each offer's ``share`` of its tab's picks. Unseen dishes default to strength 1."""
    joined = lookup_join(
        offers.select(*OFFER_KEYS), strengths, ["dish"], "left"
    ).fillna({"strength": 1.0})
    share = col("strength") / F.sum("strength").over(Window.partitionBy(*TAB_KEYS))
    return joined.select(*OFFER_KEYS, share.alias("share"))


def _aggregate_choice_sets(demand: DataFrame) -> DataFrame:
    """Deduplicate tabs by choice set, returning one tab's offers per set with the total picks across its tabs.

    A kitchen offers the same dishes at all its sites, so this greatly reduces the rows per iteration.
    """
    tabs = demand.groupBy(*TAB_KEYS).agg(
        set_fingerprint("dish").alias("dishes"), F.sum("portions").alias("picks")
    )
    deduped = tabs.groupBy("dishes").agg(
        F.min(struct(*TAB_KEYS)).alias("tab"), F.sum("picks").alias("line_up_picks")
    )
    return demand.drop("portions").join(
        deduped.select("tab.*", "line_up_picks"), TAB_KEYS
    )
