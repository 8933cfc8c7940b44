"""Query and audit the catalog of uploaded files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, to_date, when

from mealgrid import defaults
from mealgrid.functions.arrays import set_fingerprint
from mealgrid.operators import catalog
from mealgrid.operators.ranking import add_row_number
from mealgrid.operators.skew import add_group_aggregates
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def recent_files(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Rank the PDFs and sheets available to a run, newest first, and flag those it would use."""
    files = Tables(spark, data_dir).menu_files
    candidates = catalog.get_recent_pdfs(files, run_date).unionByName(
        catalog.get_recent_sheets(files, run_date)
    )
    ranked = add_row_number(candidates, ["site_id", "folder"], catalog.newest_first())
    recency = col("position").cast("int")
    max_files = when(catalog.is_sheet(), catalog.MAX_SHEETS_PER_SITE).otherwise(
        catalog.MAX_PDFS_PER_SITE
    )
    return ranked.select(
        *files.columns,
        recency.alias("recency"),
        (recency <= max_files).alias("is_used")
    )


def unprocessed_pdfs(
    spark: SparkSession, data_dir: str, *, max_wait_days: int = 7
) -> DataFrame:
    """Find uploaded PDFs with no OCR output or no subsequent sheet within ``max_wait_days``."""
    tables = Tables(spark, data_dir)
    ids_with_response = tables.ocr_docs.filter(col("body").isNotNull()).select(
        "file_id"
    )
    ids_with_ocr = (
        tables.ocr_words.select("file_id").unionByName(ids_with_response).distinct()
    )
    pdfs = catalog.pdfs_with_next_sheet(tables.menu_files)
    audited = pdfs.join(
        ids_with_ocr.withColumn("has_ocr", lit(True)), "file_id", "left"
    ).select(
        "file_id",
        "site_id",
        "created_at",
        col("has_ocr").isNotNull().alias("has_ocr"),
        "next_sheet_id",
        datediff(to_date("next_sheet_at"), to_date("created_at")).alias("wait_days"),
    )
    wait_days = col("wait_days")
    return audited.filter(
        ~col("has_ocr") | wait_days.isNull() | (wait_days > max_wait_days)
    )


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate documents (same words in the same order) so that each menu is processed only once.

    Word coordinates within a page are ignored. Each document is returned with the size of its duplicate
    group (``copies``) and the lowest file ID in that group.
    """
    words = Tables(spark, data_dir).ocr_words.select(
        "file_id", "word_seq", "page", "text"
    )
    numbered_words = add_row_number(words, ["file_id"], ["word_seq"])
    fingerprint = set_fingerprint("position", "page", "text").alias("content")
    documents = materialize(numbered_words.groupBy("file_id").agg(fingerprint))
    grouped = add_group_aggregates(
        documents, ["content"], first_file_id=F.min("file_id"), copies=count("*")
    )
    return grouped.select(
        "file_id", "first_file_id", "copies", col("content.size").alias("word_count")
    )
