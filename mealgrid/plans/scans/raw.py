"""Ingest raw OCR output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    col,
    every,
    lit,
    min_by,
    when,
)

from mealgrid.operators import documents
from mealgrid.sources.ocr_files import land_documents, read_delivery_folder
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def ocr_json_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Return the parse status and the response, page and word counts of each OCR document.

    Documents are landed as JSON files in ``landed_ocr`` and read back. Malformed documents are quarantined
    in ``broken_ocr`` with their raw text. If ``delivery_dir`` is set, the source is that directory (one file
    per delivery) instead of the ``ocr_docs`` table. Counts for a multipart document are summed across its
    parts, and the document is marked as broken if any part is malformed.
    """
    output = prepare_output_dir(spark, output_dir)
    deliveries = (
        read_delivery_folder(spark, delivery_dir)
        if delivery_dir
        else Tables(spark, data_dir).ocr_docs
    )
    deduplicated = documents.deduplicate_documents(deliveries).select(
        "file_id", "site_id", "body"
    )

    responses = col("responses")
    status = col("status")
    count_exprs = {
        "responses": array_size(responses),
        "failed_responses": array_size(responses)
        - array_size(array_compact(responses["fullTextAnnotation"])),
        "pages": array_size("pages"),
        "words": documents.word_count(col("pages")),
    }
    parsed = documents.parse_documents(
        land_documents(deduplicated, output / "landed_ocr")
    ).withColumns(count_exprs)
    raw_text = when(status == "broken", col("body")).alias("raw_text")
    part_stats = materialize(
        parsed.select("file_id", "site_id", "status", *count_exprs, raw_text)
    )
    malformed = part_stats.filter(status == "broken").select(
        "file_id", "site_id", "raw_text"
    )
    OutputTable(output / "broken_ocr").replace(malformed)

    is_readable = every(responses.isNotNull())
    document_stats = part_stats.groupBy("file_id").agg(
        F.min("site_id").alias("site_id"),
        min_by(
            status, array_position(lit(["broken", "missing", "ok", "no_text"]), status)
        ).alias("status"),
        *(
            when(is_readable, F.sum(name)).cast("int").alias(name)
            for name in count_exprs
        ),
    )
    delivery_counts = deliveries.groupBy(*documents.document_key(deliveries)).count()
    document_stats = document_stats.join(
        delivery_counts.groupBy("file_id").agg(F.max("count").alias("deliveries")),
        "file_id",
    )
    return document_stats.select(
        "file_id", "site_id", "deliveries", "status", *count_exprs
    )


def flatten_words(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten readable OCR documents into the ``words`` table, with each word's position and reading order."""
    words = documents.flatten_documents(Tables(spark, data_dir).ocr_docs)
    return OutputTable(prepare_output_dir(spark, output_dir) / "words").replace(words)
