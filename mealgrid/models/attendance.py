"""Predict opt-ins with a logistic regression on each person's participation frequency and recency."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    bool_or,
    ceil,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
)

from mealgrid.operators import orders
from mealgrid.operators.orders import PERSON_KEYS
from mealgrid.sources.storage import materialize

# Cap on weeks since the last form; longer inactivity adds no signal.
MAX_INACTIVE_WEEKS = 6

RATE_STEPS = 100


def predict_opt_ins(forms: DataFrame, week_start: date) -> DataFrame:
    """Return ``weeks_opted_in`` and the opt-in ``probability`` for each person with a form before ``week_start``."""
    snapshots = materialize(
        _build_history_features(
            forms.filter(col("week_start") < week_start), week_start
        )
    )
    # There are only a few hundred distinct feature combinations, so aggregating bounds the training set size.
    examples = (
        snapshots.filter(col("weeks_back") > 0)
        .groupBy("rate", "silence", "label")
        .count()
    )
    latest = snapshots.filter(col("weeks_back") == 0)
    return latest.select(
        *PERSON_KEYS,
        "weeks_opted_in",
        _fit_opt_in_probability(examples).alias("probability"),
    )


def _build_history_features(forms: DataFrame, week_start: date) -> DataFrame:
    """Build point-in-time features and opt-in labels for each person at 0, 1, 2... ``weeks_back``.

    Every week since a person's first form is an example. Their history holds one entry per calendar week.
    """
    days_ago = datediff(lit(week_start), "week_start").alias("days_ago")
    responses = (
        forms.filter(orders.has_user())
        .groupBy(*PERSON_KEYS, days_ago)
        .agg(bool_or(orders.opts_in()).alias("yes"))
    )
    age_weeks = ceil(col("days_ago") / 7)
    weeks_back = col("weeks_back")
    histories = responses.groupBy(*PERSON_KEYS).agg(
        collect_list(age_weeks).alias("answered"),
        collect_list(when(col("yes"), age_weeks)).alias("opted_in"),
    )

    def filter_prior_weeks(column: str) -> Column:
        return F.filter(column, lambda weeks_ago: weeks_ago > weeks_back)

    first_form_age = array_max("answered")
    opt_in_count = size(filter_prior_weeks("opted_in")).cast("bigint")
    smoothed_rate = least(
        (opt_in_count + 1) / (first_form_age - weeks_back + 2), lit(1.0)
    )
    return histories.withColumn(
        "weeks_back", explode(sequence(lit(0), first_form_age - 1))
    ).select(
        *PERSON_KEYS,
        "weeks_back",
        opt_in_count.alias("weeks_opted_in"),
        (floor(smoothed_rate * RATE_STEPS) / RATE_STEPS).alias("rate"),
        least(
            array_min(filter_prior_weeks("answered")) - weeks_back,
            lit(MAX_INACTIVE_WEEKS),
        ).alias("silence"),
        array_contains("opted_in", weeks_back).cast("double").alias("label"),
    )


def _fit_opt_in_probability(examples: DataFrame) -> Column:
    inactivity_flags = [
        (col("silence") > weeks).cast("double")
        for weeks in range(1, MAX_INACTIVE_WEEKS)
    ]
    features = [col("rate"), *inactivity_flags]
    training = examples.orderBy("rate", "silence", "label")
    training = materialize(
        training.select(
            array_to_vector(array(*features)).alias("features"), "label", "count"
        )
    )
    if training.select("label").distinct().count() < 2:
        return col("rate")

    model = LogisticRegression(weightCol="count", regParam=0.001, maxIter=20).fit(
        training
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-(model.intercept + sum(terms))))
