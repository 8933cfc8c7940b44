"""Forecast dish demand as the site's average daily portions multiplied by the dish's share of its tab."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, lit, try_divide

from mealgrid.models.appeal import fit_strengths, predict_tab_shares
from mealgrid.operators.orders import offer_demand
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS, get_offers
from mealgrid.sources.storage import materialize

# Older days are down-weighted by exponential decay to account for staff turnover.
HALF_LIFE_DAYS = 56
STRENGTH_ITERATIONS = 3


def forecast_demand(forms: DataFrame, tabs: DataFrame, first_week: date) -> DataFrame:
    """Return the ``forecast`` portions for every offer from ``first_week`` onwards, trained on earlier weeks.

    Unseen dishes default to average appeal, and unseen sites to the average volume.
    """
    is_past = col("week_start") < first_week
    history = materialize(offer_demand(forms.filter(is_past), tabs.filter(is_past)))

    decay_weight = F.pow(0.5, datediff(lit(first_week), "week_start") / HALF_LIFE_DAYS)
    daily_totals = history.groupBy(*TAB_KEYS).agg(F.sum("portions").alias("portions"))
    volume = try_divide(F.sum(col("portions") * decay_weight), F.sum(decay_weight))
    site_volumes = materialize(
        daily_totals.groupBy("site_id").agg(volume.alias("volume"))
    )
    average_volume = site_volumes.agg(avg("volume")).first()[0] or 0.0

    shares = predict_tab_shares(
        get_offers(tabs.filter(~is_past)), fit_strengths(history, STRENGTH_ITERATIONS)
    )
    forecast = coalesce("volume", lit(average_volume)) * col("share")
    return shares.join(site_volumes, "site_id", "left").select(
        *OFFER_KEYS, forecast.alias("forecast")
    )
