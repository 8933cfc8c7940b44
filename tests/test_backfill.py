"""Test the history backfill against hand-computed results and a day-by-day reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mealgrid.operators import extraction
from mealgrid.operators.schedule import FLAG_COLUMNS, OPERATIONS
from mealgrid.plans.operations.backfill import (
    HISTORY_SCHEMAS,
    BackfillBatch,
    _compute_input_digests,
    history_backfill,
)
from mealgrid.sources.tables import Tables
from mealgrid.specs import load_sql
from tests.builders import (
    DataFolder,
    day,
    make_delivery_row,
    form,
    make_ocr_body,
    make_pdf_file_row,
    make_menu_words,
    make_word_rows,
)
from tests.checks import Stop, list_data_files, query, collect_sorted_rows, stop


def history(spark, output_dir, table_name, *columns):
    return collect_sorted_rows(
        spark.read.parquet(str(output_dir / "history" / table_name)).drop("span"),
        *columns,
    )


@pytest.fixture(scope="module")
def two_menus(tmp_path_factory):
    """Build a 24 April menu, a higher-priced 1 May menu uploaded on 28 April, a holiday and two uploads without OCR."""

    def make_menu(heading, price):
        return make_menu_words(
            heading,
            {
                (week, day_no, 0): ("カレー", price)
                for week in (0, 1)
                for day_no in (0, 2, 3)
            },
        )

    misdated_file = (4, 1, "pdf", "menu.pdf", datetime(1970, 1, 1))
    return DataFolder(tmp_path_factory.mktemp("two_menus")).add(
        sites=[(1, "meals", None)],
        holidays=[(day("05-04"), None)],
        menu_files=[
            make_pdf_file_row(1, "04-20"),
            make_pdf_file_row(2, "04-28"),
            make_pdf_file_row(3, "04-29"),
            misdated_file,
        ],
        ocr_words=make_word_rows(1, make_menu("4月24日", 450)),
        ocr_docs=[
            make_delivery_row(1, make_ocr_body(make_menu("4月24日", 450))),
            *[make_delivery_row(2, make_ocr_body(make_menu("5月1日", 480)))] * 2,
        ],
        order_forms=[
            form(1, "aki", "カレー", "closed"),
            form(2, "ben", "カレー", saved="04-28"),
            form(3, "cho", "カレー", saved="05-02"),
            form(4, None, "カレー", week="05-08", saved="05-03 23:59"),
        ],
    )


@pytest.fixture(scope="module")
def at_once(spark, two_menus, tmp_path_factory):
    """Return the output directory and ledger of an uninterrupted backfill."""
    output_dir = tmp_path_factory.mktemp("at_once")
    return output_dir, collect_sorted_rows(
        history_backfill(spark, two_menus, output_dir=output_dir)
    )


def test_backfill_is_point_in_time_correct(spark, at_once):
    output_dir, _ = at_once
    assert history(spark, output_dir, "reminders", "run_date") == [
        (day("04-27"),),
        (day("05-03"),),
        (day("05-11"),),
    ]
    (_, first_report), (_, second_report) = history(
        spark, output_dir, "reports", "run_date", "payload"
    )
    assert "2023年05月01日 (Mon) カレー 450 1個" in first_report
    assert "2023年05月08日 (Mon) カレー 480 1個" in second_report
    assert history(
        spark, output_dir, "order_lists", "run_date", "user_name", "menu_date"
    ) == [
        (day("05-01"), "aki", None),
        (day("05-01"), "aki", day("05-01")),
        (day("05-01"), "ben", day("05-01")),
        (day("05-08"), None, day("05-08")),
    ]


def test_resumed_backfill_with_short_spans_matches_uninterrupted_run(
    spark, two_menus, at_once, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(BackfillBatch, "order_lists", stop)
        history_backfill(spark, two_menus, days_per_span=55, output_dir=out)
    files_before_crash = list_data_files(out)

    resumed_df = history_backfill(spark, two_menus, days_per_span=55, output_dir=out)

    spans = sorted(path.name for path in (out / "history" / "finished").iterdir())
    assert spans == ["1970-01-01_2023-04-28", "2023-04-29_2023-06-13"]
    assert set() < files_before_crash < list_data_files(out)
    baseline_dir, baseline_ledger = at_once
    assert collect_sorted_rows(resumed_df) == baseline_ledger
    for table_name in HISTORY_SCHEMAS:
        assert history(spark, out, table_name) == history(
            spark, baseline_dir, table_name
        )


def test_rerun_ingests_new_uploads_and_forms_without_rewriting_earlier_spans(
    spark, data, out, monkeypatch
):
    extracted_file_ids = []
    original_archived_scans = extraction.archived_scans

    def spy_archived_scans(words, boxes):
        extracted_file_ids.append(
            [
                file_id
                for (file_id,) in collect_sorted_rows(
                    words.select("file_id").distinct()
                )
            ]
        )
        return original_archived_scans(words, boxes)

    def upload_menu(file_id, created, heading):
        words = make_menu_words(
            heading,
            {
                (week, day_no, 0): ("カレー", 450)
                for week in (0, 1)
                for day_no in (0, 3)
            },
        )
        data.add(
            menu_files=[make_pdf_file_row(file_id, created)],
            ocr_words=make_word_rows(file_id, words),
        )

    monkeypatch.setattr(extraction, "archived_scans", spy_archived_scans)
    upload_menu(1, "01-05", "1月9日")
    upload_menu(2, "04-20", "4月24日")
    initial_ledger = collect_sorted_rows(
        history_backfill(spark, data.path, days_per_span=50, output_dir=out)
    )
    first_span_files = list_data_files(
        out / "history" / "sheets" / "span=2023-01-05_2023-04-23"
    )

    upload_menu(3, "05-17", "5月22日")
    data.add(order_forms=[form(1, "aki", "カレー")])
    rerun_ledger = collect_sorted_rows(
        history_backfill(spark, data.path, days_per_span=50, output_dir=out)
    )

    assert extracted_file_ids == [[1, 2], [3]]
    assert set(initial_ledger) < set(
        rerun_ledger
    ) and rerun_ledger == collect_sorted_rows(history_backfill(spark, data.path))
    assert set() < first_span_files < list_data_files(out)
    assert len(history(spark, out, "reminders")) == 6


@pytest.mark.parametrize("table", ["ocr_words", "ocr_docs"])
def test_rerun_reprocesses_scan_updated_in_place(spark, tmp_path, out, table):
    for price in (450, 480):
        words = make_menu_words("4月24日", {(0, 0, 0): ("カレー", price)})
        scan_rows = (
            make_word_rows(1, words)
            if table == "ocr_words"
            else [make_delivery_row(1, make_ocr_body(words))]
        )
        data_dir = DataFolder(tmp_path / str(price)).add(
            menu_files=[make_pdf_file_row(1, "04-20")], **{table: scan_rows}
        )
        history_backfill(spark, data_dir, output_dir=out)
        dishes = [
            row
            for row in history(spark, out, "sheets", "name", "price")
            if row != ("", None)
        ]
        assert dishes == [("カレー", price)]


def test_input_digests_detect_swapped_values_without_json_serialization(
    spark, tmp_path, monkeypatch
):
    def compute_digests(dir_name, choices, anchor):
        scan_tables = {
            "menu_files": [make_pdf_file_row(1, "04-20")],
            "ocr_words": make_word_rows(1, [(1, "丼", *anchor)]),
        }
        tables = Tables(
            spark,
            DataFolder(tmp_path / dir_name).add(
                order_forms=[form(1, "aki", *choices)], **scan_tables
            ),
        )
        return dict(_compute_input_digests(tables, tables.menu_files, "two_page"))

    monkeypatch.setattr(F, "to_json", stop)
    baseline = compute_digests("first", ("丼", None), (0.1, 0.2))
    swapped = compute_digests("moved", (None, "丼"), (0.2, 0.1))
    assert compute_digests("same", ("丼", None), (0.1, 0.2)) == baseline
    assert {
        input_date
        for input_date in baseline
        if baseline[input_date] != swapped[input_date]
    } == {day("04-20"), day("04-27")}


def replay_site(sheet_rows, order_lines):
    """Compute one site's expected ledger day by day from its backfilled sheets and order lines."""

    def get_week_start(date):
        return date - timedelta(days=date.weekday())

    ledger = Counter((row.run_date, "sheets") for row in sheet_rows)
    rows_by_file = defaultdict(list)
    for row in sorted(sheet_rows, key=lambda row: row.row_no):
        rows_by_file[row.created_at, row.file_id].append(row)
    for run_date in {row.menu_date for row in sheet_rows}:
        recent_files = [
            (created_at, file_id)
            for created_at, file_id in rows_by_file
            if 0 <= (run_date - created_at.date()).days <= 45
        ]
        active_files = sorted(recent_files, key=lambda file: (file[0], -file[1]))[-2:]
        rows_by_ascending_priority = [
            row
            for file in sorted(active_files, reverse=True)
            for row in rows_by_file[file]
        ]
        menu = {
            (row.menu_date, row.name): row for row in rows_by_ascending_priority
        }.values()
        run_date_rows = [row._asdict() for row in menu if row.menu_date == run_date]
        due_operations = {
            name
            for name in OPERATIONS
            for row in run_date_rows
            if row[FLAG_COLUMNS[name]]
        }
        next_week_start = min(
            (
                get_week_start(row.menu_date)
                for row in menu
                if get_week_start(row.menu_date) > run_date
            ),
            default=None,
        )
        tabs = [
            row
            for row in menu
            if get_week_start(row.menu_date) == next_week_start
            and not row.is_holiday
            and row.weekday <= 5
        ]
        saved_lines = [line for saved_on, *line in order_lines if saved_on <= run_date]

        ledger[run_date, "due_operations"] = len(due_operations)
        ledger[run_date, "reminders"] = int("notice_check_lunch" in due_operations)
        if "update_next_week" in due_operations:
            ledger[run_date, "day_tabs"] = len(tabs)
        if "update_this_week" in due_operations:
            ledger[run_date, "order_lists"] = sum(
                week_start == get_week_start(run_date) for week_start, _ in saved_lines
            )
        if "report_next_week" in due_operations:
            ledger[run_date, "reports"] = int(
                any([next_week_start, row.weekday] in saved_lines for row in tabs)
            )
    return +ledger


def test_ledger_matches_day_by_day_replay(setting, out):
    spark, data_dir = setting
    ledger = collect_sorted_rows(history_backfill(spark, data_dir, output_dir=out))

    sheets_by_site = defaultdict(list)
    lines_by_site = defaultdict(list)
    for row in (
        spark.read.parquet(str(out / "history" / "sheets")).toPandas().itertuples()
    ):
        sheets_by_site[row.site_id].append(row)
    for site, *line in query(
        data_dir,
        f"SELECT site_id, saved_at::DATE, week_start, weekday FROM ({load_sql('order_lines')})",
    ):
        lines_by_site[site].append(line)
    expected = [
        (site, *key, count)
        for site in sheets_by_site
        for key, count in replay_site(sheets_by_site[site], lines_by_site[site]).items()
    ]
    assert ledger == sorted(expected)
    assert {output for _, _, output, _ in ledger} == set(HISTORY_SCHEMAS)
