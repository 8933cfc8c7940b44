"""Transform order forms (one wide row per person and week) into order lines, counts and validation errors.

An order line is one portion: a non-empty choice on a form that opts in. String comparisons are always exact.
A person is identified by a site and a non-empty user name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_sub,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from mealgrid.functions.arrays import get_matching_labels
from mealgrid.functions.cells import is_non_empty
from mealgrid.functions.dates import WORKING_WEEKDAYS, get_weekday_date, month_key
from mealgrid.operators.ranking import first_row_per_group
from mealgrid.operators.skew import HotKeys, find_hot_keys, lookup_join
from mealgrid.operators.tabs import (
    OFFER_KEYS,
    TAB_KEYS,
    get_offers,
    filter_priced_rows,
    get_tab_dates,
)

# The two valid answers to the form's "will you order?" question.
OPT_IN_YES = "あり"
NO = "なし"

CHOICE_COLUMNS = [f"menu_day{weekday}" for weekday in WORKING_WEEKDAYS]
PERSON_KEYS = ["site_id", "user_name"]
SITE_WEEK_KEYS = ["site_id", "week_start"]
PERSON_WEEK_KEYS = [*SITE_WEEK_KEYS, "user_name"]

# Ordering closes at the end of Thursday, this many days before the week starts.
DEADLINE_DAYS = 3


def opts_in() -> Column:
    """Return whether a form's opt-in answer is exactly yes. Never null."""
    return col("opt_in").eqNullSafe(OPT_IN_YES)


def has_user() -> Column:
    """Return whether a form has a non-empty user name. Never null."""
    return is_non_empty("user_name")


def is_late() -> Column:
    """Return whether a form was saved after its week's ordering deadline."""
    return col("saved_at") >= date_sub("week_start", DEADLINE_DAYS).cast(
        "timestamp_ntz"
    )


def choice_count() -> Column:
    """Count a form's non-empty dish choices, regardless of its opt-in answer."""
    return sum(is_non_empty(column).cast("int") for column in CHOICE_COLUMNS)


def line_month() -> Column:
    """Return the calendar month of the date an order line is for."""
    return month_key(get_weekday_date("week_start", col("weekday")))


def distinct_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by ``form_id``. Retries are exact duplicates, so any copy can be kept."""
    return first_row_per_group(forms, ["form_id"], ["form_id"])


def standing_forms(forms: DataFrame) -> DataFrame:
    """Return the latest saved form for each person and week."""
    return first_row_per_group(
        forms.filter(has_user()), PERSON_WEEK_KEYS, [desc("saved_at"), desc("form_id")]
    )


def unpivot_choices(forms: DataFrame) -> DataFrame:
    """Unpivot each form into five rows of ``weekday`` and ``dish``, keeping blank choices and all other columns."""
    choice_structs = [
        struct(lit(weekday).alias("weekday"), col(column).alias("dish"))
        for weekday, column in zip(WORKING_WEEKDAYS, CHOICE_COLUMNS, strict=True)
    ]
    return forms.select("*", inline(array(*choice_structs))).drop(*CHOICE_COLUMNS)


def order_lines(forms: DataFrame) -> DataFrame:
    """Return one row per portion ordered. Duplicate forms produce duplicate lines unless the caller removes them."""
    return unpivot_choices(forms.filter(opts_in())).filter(is_non_empty("dish"))


def count_portions(forms: DataFrame) -> DataFrame:
    """Count ``portions`` per tab and dish. Aggregating before any join reduces skew from hot sites or dishes."""
    return order_lines(forms).groupBy(*OFFER_KEYS).agg(count("*").alias("portions"))


def offer_demand(forms: DataFrame, tabs: DataFrame) -> DataFrame:
    """Return every offer with its number of ``portions`` ordered, or 0 if it has no orders."""
    return (
        get_offers(tabs)
        .join(count_portions(forms), OFFER_KEYS, "left")
        .fillna({"portions": 0})
    )


def find_hot_weeks(forms: DataFrame) -> HotKeys:
    """Find the site-week keys with too many forms for one task. Every join of order lines to tabs must salt them."""
    return find_hot_keys(forms, SITE_WEEK_KEYS)


def join_tab_prices(counts: DataFrame, tabs: DataFrame) -> DataFrame:
    """Add the tab's ``menu_date`` and dish ``price`` to ``counts``, dropping rows with no matching tab."""
    return counts.join(get_offers(tabs), OFFER_KEYS, "left").join(
        get_tab_dates(tabs), TAB_KEYS
    )


def build_report_from_tabs(forms: DataFrame, tabs: DataFrame) -> DataFrame:
    """Return portions and prices per site, week, date and dish, using dates from the published tabs.

    Orders for a day without a tab are dropped. A dish not listed on any tab for that date is kept with a null price.
    """
    keys = [*SITE_WEEK_KEYS, "menu_date", "dish"]
    dated_counts = count_portions(forms).join(get_tab_dates(tabs), TAB_KEYS)
    portions = dated_counts.groupBy(*keys).agg(F.sum("portions").alias("portions"))
    priced_dishes = filter_priced_rows(tabs).withColumnRenamed("name", "dish")
    prices = priced_dishes.groupBy(*keys).agg(F.min("price").alias("price"))
    return portions.join(prices, keys, "left").select(*keys, "price", "portions")


def build_report_from_menu(
    counts: DataFrame, week_menu: DataFrame, keys: list[str]
) -> DataFrame:
    """Add dates and prices from the upcoming week's menu to ``counts``, dropping orders for days not on the menu.

    ``keys`` are the join keys, present in both inputs, that identify which weekly menu applies.
    """
    day_keys = [*keys, "menu_date"]
    prices = week_menu.select(*day_keys, col("name").alias("dish"), "price")
    return (
        counts.withColumn("menu_date", get_weekday_date("week_start", col("weekday")))
        .join(prices.select(*day_keys).distinct(), day_keys)
        .join(prices, [*day_keys, "dish"], "left")
        .select(*day_keys, "dish", "price", "portions")
    )


def validate_forms(forms: DataFrame, tabs: DataFrame) -> DataFrame:
    """Deduplicate and validate forms, adding ``faults``: an array of (``weekday``, ``fault``, ``dish``) structs.

    Form-level faults have weekday 0 and a null dish.
    """
    form_checks = {
        "no_user": ~has_user(),
        "bad_opt_in": ~opts_in() & ~col("opt_in").eqNullSafe(NO),
        "ignored_choices": ~opts_in() & (choice_count() > 0),
    }
    form_faults = transform(
        get_matching_labels(form_checks),
        lambda fault: struct(
            lit(0).alias("weekday"), fault.alias("fault"), lit(None).alias("dish")
        ),
    )

    hot_keys = find_hot_weeks(forms)
    unmatched_lines = lookup_join(
        order_lines(forms), get_offers(tabs), OFFER_KEYS, "left_anti", hot_keys
    )
    fault = when(col("menu_date").isNull(), "closed_day").otherwise("unknown_dish")
    line_faults = lookup_join(
        unmatched_lines, get_tab_dates(tabs), TAB_KEYS, "left", hot_keys
    ).groupBy("form_id")
    line_faults = line_faults.agg(
        collect_set(struct("weekday", fault.alias("fault"), "dish")).alias("faults")
    )

    validated = distinct_forms(forms).join(line_faults, "form_id", "left")
    return validated.withColumn(
        "faults", sort_array(concat(form_faults, coalesce("faults", array())))
    )
