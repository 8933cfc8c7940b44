"""Cluster diners with k-means on their order rate for each weekday."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit

from mealgrid.functions.cells import is_non_empty
from mealgrid.functions.dates import WORKING_WEEKDAYS
from mealgrid.operators import orders
from mealgrid.operators.orders import CHOICE_COLUMNS, PERSON_KEYS
from mealgrid.sources.storage import materialize

SHARE_COLUMNS = [f"day{weekday}" for weekday in WORKING_WEEKDAYS]


def compute_weekday_order_rates(forms: DataFrame) -> DataFrame:
    """Compute the fraction of opted-in forms with a dish selected, per person and weekday."""
    order_flags = (
        is_non_empty(choice_col).cast("int").alias(day)
        for choice_col, day in zip(CHOICE_COLUMNS, SHARE_COLUMNS, strict=True)
    )
    flagged_forms = orders.distinct_forms(
        forms.filter(orders.has_user() & orders.opts_in()).select(
            "form_id", *PERSON_KEYS, *order_flags
        )
    )
    return flagged_forms.groupBy(*PERSON_KEYS).agg(
        *(avg(day).alias(day) for day in SHARE_COLUMNS)
    )


def segment_diners(forms: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment`` to :func:`compute_weekday_order_rates`. Identical rates form one weighted point."""
    order_rates = materialize(compute_weekday_order_rates(forms))
    features = array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    points = materialize(
        order_rates.groupBy(*SHARE_COLUMNS)
        .count()
        .orderBy(*SHARE_COLUMNS)
        .select(features, "count")
    )
    if points.limit(2).count() < 2:
        return order_rates.withColumn("segment", lit(0))

    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=40,
        tol=0.003,
        seed=1,
    ).fit(points)
    return model.transform(order_rates.select("*", features)).drop("features")
