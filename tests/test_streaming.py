"""Streaming jobs match the batch result regardless of input arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, make_dt_interval, xxhash64

from mealgrid.sources.ledger import ENTRIES_PER_PAGE, DocumentLedger
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.storage import Location
from mealgrid.streaming.menus import (
    incremental_ingest,
    stream_menu_merge,
    stream_ocr_waits,
)
from mealgrid.streaming.orders import (
    stream_form_activity,
    stream_standing_orders,
    stream_weekly_report,
)
from tests.builders import DataFolder, make_delivery_row, form, make_pdf_file_row
from tests.checks import (
    Stop,
    assert_matches_spec,
    list_data_files,
    count_parquet_rows,
    collect_sorted_rows,
    sum_scan_metric,
)
from tests.messy import generate_messy_tables

STREAMED_TABLES = {
    incremental_ingest: ["ocr_docs"],
    stream_menu_merge: ["menu_sheets"],
    stream_ocr_waits: ["menu_files", "ocr_docs"],
    stream_weekly_report: ["order_forms"],
    stream_standing_orders: ["order_forms"],
    stream_form_activity: ["order_forms"],
}


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = output_dir.glob("*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_restarts_and_replay(spark, data, out, job):
    tables = generate_messy_tables(seed=11)
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data.add(**tables)
    for part in range(3):
        data.add(**{name: rows[part::3] for name, rows in streamed_tables.items()})
        job(spark, data.path, output_dir=out)
        if part == 1:
            delete_last_commit(out)

    files_before = list_data_files(out)
    result = job(spark, data.path, output_dir=out).toArrow()

    assert list_data_files(out) == files_before
    assert result.num_rows > 0
    assert_matches_spec(result, job.__name__, data.path)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_supports_partitioned_input(spark, messy_dir, tmp_path, job):
    partition_columns = {
        "order_forms": ["week_start", "site_id"],
        "menu_sheets": ["file_id"],
    }
    for table_path in Path(messy_dir).iterdir():
        if table_path.stem in STREAMED_TABLES[job]:
            partition_by = partition_columns.get(table_path.stem, ["site_id"])
            spark.read.parquet(str(table_path)).coalesce(1).write.parquet(
                str(tmp_path / table_path.name), None, partition_by
            )
        else:
            (tmp_path / table_path.name).symlink_to(table_path)
    assert_matches_spec(job(spark, str(tmp_path)).toArrow(), job.__name__, messy_dir)


@pytest.mark.parametrize(
    "job", [stream_weekly_report, stream_standing_orders, stream_form_activity]
)
def test_new_form_does_not_rewrite_entire_week(spark, data, out, job):
    job(
        spark,
        data.add(order_forms=[form(n, f"user {n}", f"dish {n}") for n in range(500)]),
        output_dir=out,
    )
    files_before = list_data_files(out)
    job(spark, data.add(order_forms=[form(500, "user 1", "dish 2")]), output_dir=out)
    assert 0 < count_parquet_rows(list_data_files(out) - files_before) <= 3


def test_only_unmatched_records_stay_pending(spark, data, out):
    data.add(
        menu_files=[make_pdf_file_row(1, "04-25"), make_pdf_file_row(2, "04-25")],
        ocr_docs=[make_delivery_row(1, None), make_delivery_row(3, None)],
    )
    stream_ocr_waits(spark, data.path, output_dir=out)
    data.add(
        menu_files=[make_pdf_file_row(3, "04-25")],
        ocr_docs=[make_delivery_row(1, None)] * 3,
    )
    assert collect_sorted_rows(
        stream_ocr_waits(spark, data.path, output_dir=out), "file_id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "ocr_waits" / "pending" / "1")), "file_id"
    ) == [(2,)]


def test_invalid_document_is_quarantined_once(spark, data, out):
    # The truncated JSON body is synthetic test data.
    for deliveries in (
        [make_delivery_row(1, '{"responses": [')],
        [make_delivery_row(1, '{"responses": ['), make_delivery_row(2, None)],
    ):
        assert incremental_ingest(
            spark, data.add(ocr_docs=deliveries), output_dir=out
        ).isEmpty()
    quarantined_df = spark.read.parquet(str(out / "ingest" / "documents")).filter(
        "verdict = 'quarantined'"
    )
    assert collect_sorted_rows(quarantined_df, "file_id", "reason") == [
        (1, "broken"),
        (2, "missing"),
    ]


@pytest.mark.parametrize("unwritten", ["table", "ledger"])
def test_cancellation_clears_week_after_crash_between_table_writes(
    spark, data, out, monkeypatch, unwritten
):
    data.add(order_forms=[form(1, "aki", "a"), form(2, "aki", "b", week="05-08")])
    assert collect_sorted_rows(
        stream_standing_orders(spark, data.path, output_dir=out), "dish"
    ) == [("a",), ("b",)]

    original_merge = MergedTable.merge

    def merge_or_crash(table, df, batch_id):
        if table.location.path.endswith(unwritten):
            raise Stop
        return original_merge(table, df, batch_id)

    data.add(order_forms=[form(3, "aki", "a", opt_in="なし", saved="04-27 11:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "merge", merge_or_crash)
        stream_standing_orders(spark, data.path, output_dir=out)

    assert collect_sorted_rows(
        stream_standing_orders(spark, data.path, output_dir=out), "dish"
    ) == [("b",)]


@pytest.mark.parametrize(
    "seconds", [1, 200_000], ids=["all at once", "over three days"]
)
def test_single_document_lookup_prunes_ledger_pages(spark, tmp_path, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    finished_at = lit("2023-04-24").cast("timestamp_ntz") + make_dt_interval(
        secs=col("id") % seconds
    )
    documents_df = session.range(400_000).select(
        "id", xxhash64("id").alias("file_id"), finished_at.alias("finished_at")
    )
    ledger = DocumentLedger(Location(session, str(tmp_path)))
    ledger.enter(documents_df)

    duplicate_df = documents_df.filter("id = 123456")
    assert collect_sorted_rows(ledger.near(duplicate_df)) == collect_sorted_rows(
        duplicate_df, "file_id"
    )
    assert (
        0
        < sum_scan_metric(ledger.near(duplicate_df), "numOutputRows", "file_id")
        <= 2 * ENTRIES_PER_PAGE
    )
    sample_df = documents_df.filter("id % 9973 = 0")
    assert set(collect_sorted_rows(sample_df, "file_id")) <= set(
        collect_sorted_rows(ledger.near(sample_df))
    )
    assert ledger.near(
        duplicate_df.withColumn("finished_at", lit("2023-01-01").cast("timestamp_ntz"))
    ).isEmpty()


def test_late_duplicate_lookup_skips_intervening_ledger_pages(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    finished_at = lit("2023-04-24").cast("timestamp_ntz") + make_dt_interval(
        secs=floor(col("id") / 5)
    )
    documents_df = session.range(403_000).select(
        "id", xxhash64("id").alias("file_id"), finished_at.alias("finished_at")
    )
    ledger = DocumentLedger(Location(session, str(tmp_path)))
    ledger.enter(documents_df.filter("id < 400000"))

    duplicates_df = documents_df.filter("id IN (7, 123456, 300000)")
    batch_df = duplicates_df.union(documents_df.filter("id >= 400000"))
    assert collect_sorted_rows(ledger.near(batch_df)) == collect_sorted_rows(
        duplicates_df, "file_id"
    )
    assert (
        sum_scan_metric(ledger.near(batch_df), "numOutputRows", "file_id")
        <= 6 * ENTRIES_PER_PAGE
    )
    assert (
        ledger.near(documents_df).count() == 400_000
        and ledger.near(documents_df.limit(0)).isEmpty()
    )


def test_ingest_reads_bodies_from_path_with_special_characters(spark, tmp_path, out):
    data = DataFolder(tmp_path / "献立 100%+a#b")
    for file_ids in ([1, 1], [1, 2]):
        incremental_ingest(
            spark,
            data.add(
                ocr_docs=[make_delivery_row(file_id, "{}") for file_id in file_ids]
            ),
            output_dir=out,
        )
    documents_df = spark.read.parquet(str(out / "ingest" / "documents"))
    assert collect_sorted_rows(documents_df, "batch", "file_id", "reason") == [
        (0, 1, "no_text"),
        (1, 2, "no_text"),
    ]
