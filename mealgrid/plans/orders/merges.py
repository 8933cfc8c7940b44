"""Jobs that merge resubmitted, duplicate and late-arriving forms into stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from mealgrid import defaults
from mealgrid.functions.dates import timestamp_ntz_literal
from mealgrid.operators import orders
from mealgrid.operators.orders import CHOICE_COLUMNS, PERSON_WEEK_KEYS, SITE_WEEK_KEYS
from mealgrid.operators.skew import fits_broadcast, find_hot_keys, repartition_by_size
from mealgrid.operators.tabs import OFFER_KEYS
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location
from mealgrid.sources.tables import Tables

STANDING_FORM_COLUMNS = [
    *PERSON_WEEK_KEYS,
    "form_id",
    "opt_in",
    *CHOICE_COLUMNS,
    "saved_at",
]


def latest_forms_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: datetime = defaults.FORM_CUTOVER,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest form per person and week into ``standing_forms``.

    Forms saved before ``cutover`` are the initial load, and the rest are merged incrementally. Forms without
    a user are appended to ``anonymous_forms``. Running on a directory of new forms updates both tables.
    """
    forms = Tables(spark, data_dir).order_forms
    output = prepare_output_dir(spark, output_dir)
    anonymous_forms = orders.distinct_forms(forms.filter(~orders.has_user()))
    OutputTable(output / "anonymous_forms").append_new(
        anonymous_forms, ["form_id"], "week_start"
    )

    target_table = MergedTable(
        output / "standing_forms", forms.schema, orders.standing_forms
    )
    is_before_cutover = col("saved_at") < timestamp_ntz_literal(cutover)
    for batch in (forms.filter(is_before_cutover), forms.filter(~is_before_cutover)):
        target_table.merge(batch)
    return target_table.read().select(*STANDING_FORM_COLUMNS)


def late_order_restatement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the counts that increased after Thursday's report was sent, so the kitchen can be notified.

    On-time portions are merged into ``restated_counts`` first, followed by late ones. A late form adds to
    the diner's earlier form rather than replacing it. Both on-time and late forms may arrive in any
    batch, and in more than one.
    """
    forms = Tables(spark, data_dir).order_forms.filter(orders.opts_in())
    output = prepare_output_dir(spark, output_dir)
    reported_counts = _merge_and_recount(
        forms.filter(~orders.is_late()), output / "reported_forms"
    )
    late_counts = _merge_and_recount(
        forms.filter(orders.is_late()), output / "late_forms"
    )

    # Each value is a cumulative aggregate of the stored forms and never decreases, so the maximum is the latest.
    max_aggs = [
        F.max(column).alias(column)
        for column in reported_counts.drop(*OFFER_KEYS).columns
    ]
    table = MergedTable(
        output / "restated_counts",
        reported_counts.schema,
        lambda df: df.groupBy(*OFFER_KEYS).agg(*max_aggs),
        split_by=OFFER_KEYS,
    )
    table.merge(reported_counts)
    table.merge(late_counts)
    restated = table.read().filter(col("late_portions") > 0)
    final_portions = col("reported_portions") + col("late_portions")
    return restated.select(
        *OFFER_KEYS,
        "reported_portions",
        final_portions.alias("final_portions"),
        "last_saved_at"
    )


def _merge_and_recount(forms: DataFrame, location: Location) -> DataFrame:
    """Merge ``forms`` into a deduplicated table and recompute the counts for the affected site-weeks.

    Duplicates within a batch count separately; a later batch that repeats them is treated as a retry.
    """
    copies = col("copies")

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*forms.columns).agg(F.max(copies).alias("copies"))

    # Both this aggregation and the recount have about as many groups as forms, so size partitions by form count.
    batch = (
        repartition_by_size(forms, ["form_id"], forms.count())
        .groupBy(*forms.columns)
        .agg(count("*").alias("copies"))
    )
    forms_table = MergedTable(location, batch.schema, deduplicate, split_by=["form_id"])
    weeks = forms_table.merge(batch)
    site_weeks = forms.select(*SITE_WEEK_KEYS).distinct()
    # Recounting unaffected sites is idempotent, and for a large batch it is cheaper than filtering them out with a join.
    affected = forms_table.read(
        weeks, broadcast(site_weeks) if fits_broadcast(site_weeks) else None
    ).dropna(subset=SITE_WEEK_KEYS)
    row_count = forms_table.stored_rows(weeks)
    affected = repartition_by_size(
        affected,
        (
            ["form_id"]
            if find_hot_keys(affected, SITE_WEEK_KEYS, at_most=row_count)
            else SITE_WEEK_KEYS
        ),
        row_count,
    )
    return (
        orders.order_lines(affected)
        .groupBy(*OFFER_KEYS)
        .agg(
            F.sum(when(orders.is_late(), 0).otherwise(copies)).alias(
                "reported_portions"
            ),
            F.sum(when(orders.is_late(), copies).otherwise(0)).alias("late_portions"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )
