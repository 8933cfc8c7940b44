"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mealgrid.operators.skew import broadcast_if_small
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.outputs import get_partition_values
from mealgrid.sources.storage import Location, materialize

Transform = Callable[[DataFrame], DataFrame]


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target_dir: Location,
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, checkpointing under ``target_dir``."""
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.option(
        "checkpointLocation", (target_dir / "checkpoint").path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_incremental_summary(
    stream_df: DataFrame,
    target_dir: Location,
    keys: Sequence[str],
    deduplicate: Transform,
    aggregate: Transform,
    metric_columns: Sequence[str] = ("portions",),
    partition_by: str = "week_start",
) -> DataFrame:
    """Update a running summary with all available input from ``stream_df`` and return the summary.

    ``target_dir/ledger`` stores the current row per ``keys``, as selected by ``deduplicate``. Each micro-batch
    looks up only its own keys in the ledger, adds the ``metric_columns`` of the new current rows to
    ``target_dir/table``, and subtracts those of the superseded rows. Shuffle and write volumes are therefore
    proportional to the batch size. A summary row is dropped when its first metric is 0.
    """

    def sum_metrics(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*df.drop(*metric_columns).columns).agg(
            *(F.sum(column).alias(column) for column in metric_columns)
        )
        return totals_df.filter(col(metric_columns[0]) != 0)

    ledger = MergedTable(
        target_dir / "ledger", stream_df.schema, deduplicate, partition_by
    )
    summary = MergedTable(
        target_dir / "table",
        aggregate(ledger.read([])).schema,
        sum_metrics,
        partition_by,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(deduplicate(batch_df))
        affected_partitions = get_partition_values(incoming_df, partition_by)
        existing_df = materialize(
            ledger.read(
                affected_partitions, broadcast_if_small(incoming_df.select(*keys))
            )
        )
        retractions_df = aggregate(existing_df).withColumns(
            {column: -col(column) for column in metric_columns}
        )
        # Merge the summary first: a replayed batch needs the previous ledger state to compute the same delta.
        summary.merge(
            aggregate(deduplicate(existing_df.unionByName(incoming_df))).unionByName(
                retractions_df
            ),
            batch_id,
        )
        ledger.merge(incoming_df, batch_id)

    process_available_batches(stream_df, merge_batch, target_dir)
    return summary.read()
