"""Estimate prices from the median of the most specific group with known prices. Medians are robust to typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.storage import materialize

# Ordered from most to least specific. The global median is used if none of these match.
FALLBACK_GROUP_KEYS = (["site_id", "name"], ["name"], ["site_id"])

# In yen. Used when there are no known prices at all.
DEFAULT_PRICE = 500.0


def estimate_prices(df: DataFrame, known: DataFrame) -> DataFrame:
    """Add a positive ``estimated_price`` for each row's ``site_id`` and ``name``, from ``known`` prices."""
    histogram = materialize(
        known.filter(col("price") > 0).groupBy("site_id", "name", "price").count()
    )
    # The exact median keeps one counter per distinct price. Prices are 16-bit, so its memory use is bounded.
    median = percentile("price", 0.5, col("count"))
    global_median = (
        histogram.groupBy("price")
        .agg(F.sum("count").alias("count"))
        .agg(median)
        .first()[0]
    )

    dishes = (
        df.select("site_id", "name").distinct().withColumn("estimated_price", lit(None))
    )
    for group_keys in FALLBACK_GROUP_KEYS:
        dishes = dishes.join(
            histogram.groupBy(*group_keys).agg(median.alias("median")),
            group_keys,
            "left",
        )
        dishes = dishes.withColumn(
            "estimated_price", coalesce("estimated_price", "median")
        ).drop("median")
    return lookup_join(
        df,
        dishes.fillna({"estimated_price": global_median or DEFAULT_PRICE}),
        ["site_id", "name"],
    )
