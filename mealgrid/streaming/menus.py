"""Streaming jobs that update menus as uploads, OCR results and sheet rows arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, to_date, trunc
from pyspark.sql.types import StructType

from mealgrid.functions.dates import get_week_start, seconds_between
from mealgrid.operators import extraction
from mealgrid.operators.catalog import PDF_FOLDER
from mealgrid.operators.documents import deduplicate_documents, filter_by_source_files
from mealgrid.operators.layout import (
    STANDARD_LAYOUT,
    get_layout_boxes,
    index_boxes_by_tile,
)
from mealgrid.operators.menus import DISH_KEYS, merge_versions
from mealgrid.operators.sheets import site_rows
from mealgrid.sources.ledger import DocumentLedger
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.outputs import (
    OutputTable,
    prepare_output_dir,
    get_partition_values,
    write_with_quarantine,
)
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables, stored_in
from mealgrid.streaming.runner import process_available_batches

OCR_TIME_LIMIT_SECONDS = 420

SEEN_FILES_SCHEMA = "file_id bigint, finished_at timestamp_ntz"


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: str = STANDARD_LAYOUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally convert OCR documents into scheduled menus, ignoring duplicate deliveries.

    Heading dates are resolved relative to the OCR completion date. Menus are written to ``ingest/menus``. Every
    document is recorded in ``ingest/documents``, and those that yield no menu are quarantined with a reason. Both
    outputs have one directory per batch, which is overwritten on replay. Duplicates are detected using
    ``ingest/ledger``, from which a batch reads only the pages near its own documents.
    """
    tables = Tables(spark, data_dir)
    job_dir = prepare_output_dir(spark, output_dir) / "ingest"
    ledger = DocumentLedger(job_dir / "ledger")
    boxes = index_boxes_by_tile(get_layout_boxes(tables.layout_boxes, layout))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = None
        if batch_id > 0:
            # Record IDs in the ledger one batch late, so a replayed batch does not treat its own IDs as duplicates.
            previous_table = OutputTable(
                job_dir / "documents" / f"batch={batch_id - 1}"
            )
            ledger.enter(previous_table.read(StructType.fromDDL(SEEN_FILES_SCHEMA)))
            seen_df = ledger.near(batch_df)
        # Each action on a batch reads all stream columns, so bodies are excluded and read from the source files here.
        documents = deduplicate_documents(
            filter_by_source_files(batch_df, tables.ocr_docs), seen_df
        )
        scans = extraction.parse_delivered_scans(documents, boxes)
        scans = materialize(extraction.add_start_date(scans, to_date("finished_at")))

        partition = f"batch={batch_id}"
        OutputTable(job_dir / "menus" / partition).replace(
            extraction.build_scheduled_menus(scans, tables.holidays)
        )
        outcomes = extraction.classify_scans(scans, "finished_at")
        write_with_quarantine(
            outcomes, isnotnull("reason"), job_dir / "documents" / partition
        )

    process_available_batches(
        tables.stream("ocr_docs").select("file_id", "finished_at", stored_in()),
        ingest_batch,
        job_dir,
    )
    return OutputTable(job_dir / "menus").read(
        StructType.fromDDL(extraction.MENU_SCHEMA)
    )


def stream_menu_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge all sheets into ``live_menu``, resolving conflicts in favor of the older sheet.

    The stored table is the only state: each row retains the columns needed to rank it against later rows.
    A sheet must be in the catalog by the time its rows arrive.
    """
    tables = Tables(spark, data_dir)
    job_dir = prepare_output_dir(spark, output_dir) / "live_menu"
    columns = [*DISH_KEYS, "price", "file_id", "row_no"]

    def build_updates(sheets: DataFrame) -> DataFrame:
        df = site_rows(sheets, tables.menu_files)
        return df.select(
            *columns, "created_at", trunc("menu_date", "month").alias("month")
        )

    sheet_stream = tables.stream("menu_sheets")
    schema = build_updates(create_literal_df(spark, [], sheet_stream.schema)).schema
    menu = MergedTable(job_dir / "table", schema, merge_versions, "month")
    process_available_batches(
        sheet_stream,
        lambda df, batch_id: menu.merge(build_updates(df), batch_id),
        job_dir,
    )
    return menu.read().select(*columns)


def stream_ocr_waits(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_seconds: int = OCR_TIME_LIMIT_SECONDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each upload to its OCR result, regardless of arrival order, and flag waits over ``limit_seconds``.

    An unmatched event stays in ``ocr_waits/pending`` until its match arrives; the pair then moves to
    ``ocr_waits/table``. Results are deduplicated against the matched pairs of the same week. Document bodies
    are never read.
    """
    tables = Tables(spark, data_dir)
    job_dir = prepare_output_dir(spark, output_dir) / "ocr_waits"
    uploads = (
        tables.stream("menu_files")
        .filter(col("folder") == PDF_FOLDER)
        .drop("folder", "file_name")
    )
    results = tables.stream("ocr_docs", "file_id", "finished_at").select(
        "*", _finished_week()
    )
    events = uploads.unionByName(results, allowMissingColumns=True)
    matched_table = MergedTable(
        job_dir / "table", events.schema, _deduplicate, "finished_week"
    )

    def match_events(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two state directories so a replayed batch reads the same state as its first attempt.
        old_state, new_state = (
            OutputTable(job_dir / "pending" / str(i % 2))
            for i in (batch_id - 1, batch_id)
        )
        aggs = (
            F.max(column).alias(column) for column in batch_df.drop("file_id").columns
        )
        files = materialize(
            batch_df.unionByName(old_state.read(events.schema))
            .groupBy("file_id")
            .agg(*aggs)
        )

        is_matched = isnotnull("created_at") & isnotnull("finished_at")
        matched_table.merge(files.filter(is_matched), batch_id)
        matched_df = matched_table.read(
            get_partition_values(files.filter(isnull("created_at")), "finished_week")
        )
        new_state.replace(
            files.filter(~is_matched).join(matched_df, "file_id", "left_anti")
        )

    process_available_batches(events, match_events, job_dir)
    wait = seconds_between(col("created_at"), col("finished_at"))
    return matched_table.read().select(
        "file_id",
        "site_id",
        "created_at",
        wait.alias("wait_seconds"),
        (wait > limit_seconds).alias("timed_out"),
    )


def _finished_week() -> Column:
    """Return the start of the OCR completion week, which is the same for all deliveries of a file."""
    return get_week_start(to_date("finished_at")).alias("finished_week")


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
