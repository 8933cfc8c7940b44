"""Order aggregations for kitchens, payroll and management."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from mealgrid.functions.dates import WORKING_WEEKDAYS, month_key
from mealgrid.operators import orders
from mealgrid.operators.orders import PERSON_KEYS, SITE_WEEK_KEYS
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import (
    OFFER_KEYS,
    TAB_KEYS,
    get_dated_offers,
    get_offers,
    get_tab_dates,
)
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.tables import Tables


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the choices on opted-in forms per date, including blanks to show how many diners skip a day.

    Null and ``''`` are counted separately. Entries for days without a tab are grouped under a null date.
    """
    tables = Tables(spark, data_dir)
    choice_counts = (
        orders.unpivot_choices(tables.order_forms.filter(orders.opts_in()))
        .groupBy(*OFFER_KEYS)
        .count()
    )
    dated_counts = choice_counts.join(get_tab_dates(tables.day_tabs), TAB_KEYS, "left")
    return dated_counts.groupBy(
        *SITE_WEEK_KEYS, "menu_date", col("dish").alias("choice")
    ).agg(F.sum("count").alias("entries"))


def kitchen_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each week's portions across all sites into one row per dish and one column per weekday.

    Orders for a dish that their tab does not offer are excluded, since it will not be cooked.
    """
    tables = Tables(spark, data_dir)
    matched_portions = orders.count_portions(tables.order_forms).join(
        get_offers(tables.day_tabs), OFFER_KEYS
    )
    weekday_totals = (
        F.sum(when(col("weekday") == weekday, col("portions")).otherwise(0)).alias(
            f"day{weekday}"
        )
        for weekday in WORKING_WEEKDAYS
    )
    return matched_portions.groupBy("week_start", "dish").agg(
        *weekday_totals,
        F.sum("portions").alias("portions"),
        count_distinct("site_id").alias("sites"),
    )


def monthly_user_bills(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the monthly amount owed per user name and write ``bills``, partitioned by month.

    Portions are charged at their tab's price. Unpriced portions are counted but not charged, and
    orders for a day without a tab are excluded. Forms without a user are also billed, for follow-up.
    """
    tables = Tables(spark, data_dir)
    hot_weeks = orders.find_hot_weeks(tables.order_forms)
    dated_lines = lookup_join(
        orders.order_lines(tables.order_forms),
        get_tab_dates(tables.day_tabs),
        TAB_KEYS,
        hot=hot_weeks,
    )
    lines = lookup_join(
        dated_lines, get_offers(tables.day_tabs), OFFER_KEYS, "left", hot_weeks
    )
    bills = lines.groupBy(*PERSON_KEYS, month_key("menu_date").alias("month")).agg(
        count("*").alias("portions"),
        count_if(col("price").isNull()).alias("unpriced_portions"),
        coalesce(F.sum("price"), lit(0)).alias("amount"),
        # Count distinct dates with a day-of-month bitmask to avoid a second shuffle.
        bit_count(bit_or(expr("shiftleft(1L, day(menu_date))")))
        .cast("bigint")
        .alias("days"),
    )
    table = OutputTable(
        prepare_output_dir(spark, output_dir) / "bills", partition_by="month"
    )
    return table.replace_partitions(bills)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report priced portions, spend and diners by site and month, by site, by month and overall.

    Aggregates per person first (monthly and all-time), then per site and across all sites. Each person
    belongs to one site, so this gives exact diner counts without a distinct count.
    """
    tables = Tables(spark, data_dir)
    hot_weeks = orders.find_hot_weeks(tables.order_forms)
    lines = lookup_join(
        orders.order_lines(tables.order_forms),
        get_dated_offers(tables.day_tabs),
        OFFER_KEYS,
        hot=hot_weeks,
    )
    monthly_totals = lines.groupBy(
        *PERSON_KEYS, month_key("menu_date").alias("month")
    ).agg(count("*").alias("portions"), F.sum("price").alias("amount"))
    sum_aggs = [F.sum("portions").alias("portions"), F.sum("amount").alias("amount")]
    person_totals = monthly_totals.groupingSets(
        [[*PERSON_KEYS, "month"], PERSON_KEYS], *PERSON_KEYS, "month"
    ).agg(*sum_aggs)
    rollup = person_totals.groupingSets(
        [["site_id", "month"], ["month"]], "site_id", "month"
    ).agg(*sum_aggs, count_if(orders.has_user()).alias("diners"))
    by_site = col("site_id").isNotNull()
    by_month = col("month").isNotNull()
    level = (
        when(by_site & by_month, "site_month")
        .when(by_site, "site")
        .when(by_month, "month")
        .otherwise("total")
    )
    return rollup.select(level.alias("level"), "*")
