"""Track the documents ingested by a stream so that each batch can detect duplicates without a full scan.

All deliveries of a document share the same OCR completion time. Entries are therefore partitioned by day and sorted by
that time, then by ID, and each batch queries only narrow ranges around its own deliveries. Parquet statistics let the
reader skip pages outside those ranges, including the hours between a late duplicate and the new documents in its batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    floor,
    lit,
    struct,
    to_date,
)

from mealgrid.functions.dates import seconds_between
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import Location

ENTRY_SCHEMA = "finished bigint, file_id bigint"
# Row limit per Parquet page, the smallest unit read from a file that may contain a match.
ENTRIES_PER_PAGE = 1024
# Candidate time bucket sizes. A batch queries one range per bucket in which it has deliveries.
TIME_BUCKET_SECONDS = (1, 10, 60, 600, 3_600, 86_400)
# Approximate limit on ranges. The smallest bucket size within the limit is used, falling back to whole days.
RANGES_PER_BATCH = 128


@dataclass(frozen=True)
class DocumentLedger:
    """An append-only Parquet table of ingested documents."""

    location: Location

    def enter(self, documents: DataFrame) -> None:
        """Append documents by ``file_id`` and ``finished_at``. Duplicate entries are harmless."""
        writer = (
            _to_ledger_entries(documents)
            .orderBy("day", "finished", "file_id")
            .write.mode("append")
            .partitionBy("day")
        )
        writer.option("parquet.page.row.count.limit", ENTRIES_PER_PAGE).parquet(
            self.location.path
        )

    def near(self, deliveries: DataFrame) -> DataFrame:
        """Return candidate ``file_id`` values from the ledger: a superset of those duplicated in ``deliveries``."""
        ranges = _compute_covering_ranges(_to_ledger_entries(deliveries))
        days = {day for day, _ in ranges}
        partition_paths = {
            day: partition.path
            for day in days
            if (partition := self.location / f"day={day}").exists()
        }
        if not partition_paths:
            return create_literal_df(self.location.spark, [], "file_id bigint")
        predicate_template = "finished BETWEEN {} AND {} AND file_id BETWEEN {} AND {}"
        predicates = (
            predicate_template.format(*bounds)
            for day, bounds in ranges
            if day in partition_paths
        )
        entries = self.location.spark.read.schema(ENTRY_SCHEMA).parquet(
            *partition_paths.values()
        )
        return entries.filter(" OR ".join(predicates)).select("file_id")


def _compute_covering_ranges(entries: DataFrame) -> list[Row]:
    """Return ranges covering all ``entries``: the day and the min/max time and file ID of each time bucket."""
    bucket_exprs = [floor(col("finished") / seconds) for seconds in TIME_BUCKET_SECONDS]
    bucket_counts = entries.agg(*map(approx_count_distinct, bucket_exprs)).first()
    eligible_exprs = (
        expr
        for expr, count in zip(bucket_exprs, bucket_counts, strict=True)
        if count <= RANGES_PER_BATCH
    )
    bounds = struct(
        *(
            agg_func(column)
            for column in ("finished", "file_id")
            for agg_func in (F.min, F.max)
        )
    )
    # Safe to collect: the worst case falls back to one row per day, regardless of the number of entries.
    return (
        entries.groupBy("day", next(eligible_exprs, bucket_exprs[-1]))
        .agg(bounds.alias("ends"))
        .select("day", "ends")
        .collect()
    )


def _to_ledger_entries(documents: DataFrame) -> DataFrame:
    # Store epoch seconds: Parquet predicate pushdown works for numeric columns but not for timestamp_ntz.
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("finished_at")
    )
    return documents.select(
        to_date("finished_at").cast("string").alias("day"),
        epoch_seconds.alias("finished"),
        "file_id",
    )
