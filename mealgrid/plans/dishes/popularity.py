"""Dish popularity metrics for menu planning: how often dishes are offered and ordered."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lag,
    lit,
    median,
    size,
    sort_array,
    struct,
    try_divide,
)

from mealgrid.models.appeal import fit_strengths
from mealgrid.operators import orders
from mealgrid.operators.orders import CHOICE_COLUMNS
from mealgrid.operators.ranking import top_n_per_group
from mealgrid.operators.tabs import TAB_KEYS, get_distinct_dishes_by_date
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def top_dishes(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Rank the most ordered dishes per site and month, with each dish's share of the total portions."""
    group_keys = ["site_id", "month"]
    lines = orders.order_lines(Tables(spark, data_dir).order_forms).withColumn(
        "month", orders.line_month()
    )
    dish_counts = lines.groupBy(*group_keys, "dish").agg(F.count("*").alias("portions"))
    totals = dish_counts.groupBy(*group_keys).agg(F.sum("portions").alias("total"))
    top = top_n_per_group(
        dish_counts, group_keys, [desc("portions"), "dish"], count
    ).join(totals, group_keys)
    return top.select(
        *group_keys,
        "position",
        "dish",
        "portions",
        (col("portions") / col("total")).alias("share")
    )


def dish_take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dish's share of a site's orders on the days it was offered.

    Dishes with no orders are included. ``take_rate`` is null if nothing was ordered on those days.
    """
    tables = Tables(spark, data_dir)
    demand = orders.offer_demand(tables.order_forms, tables.day_tabs)
    demand = demand.withColumn(
        "tab_portions", F.sum("portions").over(Window.partitionBy(*TAB_KEYS))
    )
    return demand.groupBy("site_id", col("dish").alias("name")).agg(
        F.count("*").alias("times_offered"),
        count_if(col("portions") == 0).alias("times_unordered"),
        F.sum("portions").alias("portions"),
        try_divide(F.sum("portions"), F.sum("tab_portions")).alias("take_rate"),
    )


def dish_strengths(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Score each dish's appeal across all sites, controlling for the other dishes offered with it.

    A dish with twice the ``strength`` of another is chosen twice as often when both are on the same tab.
    """
    tables = Tables(spark, data_dir)
    demand = materialize(orders.offer_demand(tables.order_forms, tables.day_tabs))
    return fit_strengths(demand, iterations).withColumnRenamed("dish", "name")


def dish_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of days between consecutive appearances of each dish on a site's menu.

    The window and median process one row per date for each dish, so group size is bounded by the date range.
    """
    date_window = Window.partitionBy("site_id", "name").orderBy("menu_date")
    dish_dates = get_distinct_dishes_by_date(Tables(spark, data_dir).day_tabs)
    dish_dates = dish_dates.withColumn(
        "gap", datediff("menu_date", lag("menu_date").over(date_window))
    )
    return dish_dates.groupBy("site_id", "name").agg(
        F.count("*").alias("days_offered"),
        F.min("menu_date").alias("first_offered"),
        F.max("menu_date").alias("last_offered"),
        F.min("gap").alias("shortest_gap"),
        median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
    )


def dish_pairs(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find pairs of dishes that are ordered on the same form at least ``min_baskets`` times.

    A ``lift`` above 1 means the pair co-occurs more often than expected by chance. A form has at most
    five dishes, and therefore at most ten pairs.
    """
    forms = Tables(spark, data_dir).order_forms.filter(
        orders.opts_in() & (orders.choice_count() > 0)
    )
    dishes = sort_array(array_except(array(*CHOICE_COLUMNS), array(lit(""), lit(None))))
    baskets = orders.distinct_forms(forms).select(dishes.alias("dishes"))

    # Count the itemsets of size 0, 1 and 2 in a single pass. Index -1 is a sentinel for no dish.
    index_pairs = [(-1, -1), *combinations(range(-1, len(CHOICE_COLUMNS)), 2)]
    index_structs = array(
        *(struct(lit(a).alias("a"), lit(b).alias("b")) for a, b in index_pairs)
    )
    itemset_counts = materialize(
        baskets.select("dishes", inline(index_structs))
        .filter(col("b") < size("dishes"))
        .groupBy(get("dishes", "a").alias("dish_a"), get("dishes", "b").alias("dish_b"))
        .agg(F.count("*").alias("baskets"))
    )
    total_baskets = itemset_counts.agg(F.max("baskets")).first()[0] or 0
    dish_counts = itemset_counts.filter(col("dish_a").isNull()).drop("dish_a")
    pairs = (
        itemset_counts.filter(col("baskets") >= min_baskets)
        .join(dish_counts.toDF("dish_a", "with_a"), "dish_a")
        .join(dish_counts.toDF("dish_b", "with_b"), "dish_b")
    )
    lift = (
        col("baskets")
        * float(total_baskets)
        / (col("with_a").cast("double") * col("with_b"))
    )
    return pairs.select("dish_a", "dish_b", "baskets", lift.alias("lift"))
