"""Price history and outlier detection for the dish prices shown to staff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, percentile, row_number

from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import TAB_KEYS, filter_priced_rows
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.tables import Tables


def dish_price_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``price_history``, an SCD Type 2 table with one row per site, dish and period of constant price.

    A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current
    period. Each window partition holds one row per date, so its size is bounded by the date range.
    """
    dish_keys = ["site_id", "name"]
    date_window = Window.partitionBy(*dish_keys).orderBy("menu_date")
    daily_prices = (
        filter_priced_rows(Tables(spark, data_dir).day_tabs)
        .groupBy(*dish_keys, "menu_date")
        .agg(F.min("price").alias("price"))
    )
    daily_prices = daily_prices.withColumns(
        {
            "previous_price": lag("price").over(date_window),
            "days_left": count("*").over(Window.partitionBy(*dish_keys))
            - row_number().over(date_window)
            + 1,
        }
    )
    price_periods = daily_prices.filter(
        ~col("price").eqNullSafe(col("previous_price"))
    ).select(
        *dish_keys,
        col("menu_date").alias("valid_from"),
        lead("menu_date").over(date_window).alias("valid_to"),
        "price",
        "previous_price",
        (col("days_left") - lead("days_left", default=0).over(date_window)).alias(
            "days_offered"
        ),
    )
    return OutputTable(prepare_output_dir(spark, output_dir) / "price_history").replace(
        price_periods
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0, min_rows: int = 5
) -> DataFrame:
    """Flag prices more than ``factor`` times above or below the dish's median across all sites.

    Most outliers are caused by missing or extra digits. Dishes with fewer than ``min_rows`` prices are skipped.
    """
    priced_rows = filter_priced_rows(Tables(spark, data_dir).day_tabs)
    # Compute the exact median from a histogram, whose size is bounded because prices are 16-bit values.
    histogram = priced_rows.groupBy("name", "price").count()
    medians = histogram.groupBy("name").agg(
        percentile("price", 0.5, col("count")).alias("median_price"),
        F.sum("count").alias("rows"),
    )
    with_median = lookup_join(
        priced_rows, medians.filter(col("rows") >= min_rows), ["name"]
    )
    price = col("price")
    median = col("median_price")
    outliers = with_median.filter((price > median * factor) | (price < median / factor))
    return outliers.select(*TAB_KEYS, "row_no", "name", "price", "median_price")
