"""Metrics computed from fixed-size sketches and histograms, for when the order lines are too large to shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from mealgrid.functions.dates import month_key
from mealgrid.operators import orders
from mealgrid.operators.orders import PERSON_KEYS
from mealgrid.operators.tabs import OFFER_KEYS, get_dated_offers
from mealgrid.sources.tables import Tables

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

PERCENTILES = (10, 50, 90)

# This many counters bound the error of each count to 0.04% of all order lines.
TRACKED_DISHES = 10_000
SKETCH_MERGE_GROUPS = 256


def approx_distinct_diners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct diners for each dish, per month and overall (month ``all``).

    The overall estimate is the union of the monthly HyperLogLog sketches, so the forms are scanned only once.
    """
    lines = orders.order_lines(
        Tables(spark, data_dir).order_forms.filter(orders.has_user())
    )
    sketch = hll_sketch_agg(xxhash64(*PERSON_KEYS), HLL_LOG_REGISTERS)
    monthly_sketches = lines.groupBy("dish", orders.line_month().alias("month")).agg(
        sketch.alias("sketch")
    )
    period_sketches = monthly_sketches.withColumn(
        "month", explode(array("month", lit("all")))
    )
    return period_sketches.groupBy("dish", "month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("diners")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of the prices paid per site and month.

    Prices are 16-bit values, so an exact histogram is as compact as a quantile sketch. Each
    percentile is an observed price, with no interpolation.
    """
    tables = Tables(spark, data_dir)
    priced_portions = orders.count_portions(tables.order_forms).join(
        get_dated_offers(tables.day_tabs), OFFER_KEYS
    )
    histogram = priced_portions.groupBy(
        "site_id", month_key("menu_date").alias("month"), "price"
    ).agg(F.sum("portions").alias("portions"))
    window = Window.partitionBy("site_id", "month")
    cumulative_pct = (
        F.sum("portions").over(window.orderBy("price"))
        * 100
        / F.sum("portions").over(window)
    )
    percentiles = (
        F.min(when(col("reached") >= p, col("price"))).alias(f"p{p}")
        for p in PERCENTILES
    )
    by_site_month = histogram.withColumn("reached", cumulative_pct).groupBy(
        "site_id", "month"
    )
    return by_site_month.agg(F.sum("portions").alias("portions"), *percentiles)


def approx_frequent_dishes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0045
) -> DataFrame:
    """Find the dishes whose estimated portions are at least ``min_share`` of all portions.

    Each task builds one frequent-items sketch, regardless of dish name cardinality. The default
    threshold includes every dish with a share of at least 0.5% and excludes all below 0.4%.
    """
    lines = orders.order_lines(Tables(spark, data_dir).order_forms)
    # Merge in two stages so that no single task receives every partial sketch.
    merge_groups = lines.withColumn(
        "group", pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS))
    ).groupBy("group")
    sketches = merge_groups.agg(
        expr(f"approx_top_k_accumulate(dish, {TRACKED_DISHES})").alias("sketch"),
        count("*").alias("lines"),
    )
    # Combining zero sketches raises an error. Group by a constant so that empty input yields no rows instead.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_DISHES})").alias("sketch"),
        F.sum("lines").alias("total_portions"),
    )
    dishes = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_DISHES})")),
        "total_portions",
    )
    dishes = dishes.toDF("dish", "portions", "total_portions")
    return dishes.filter(col("portions") >= col("total_portions") * min_share)
