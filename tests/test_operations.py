"""Tests for the output of recurring operations and their behaviour when rerun or interrupted.

The malformed OCR bodies are synthetic test data.
"""

import csv
import json
from datetime import datetime

import pytest

from mealgrid.operators.sheets import SHEET_COLUMNS
from mealgrid.plans.operations import daily
from mealgrid.plans.operations.create import create_menu
from mealgrid.plans.operations.outbox import reminder_outbox, report_outbox
from mealgrid.plans.operations.publish import current_menu, publish_next_week
from mealgrid.plans.operations.reports import this_week_orders, weekly_report
from mealgrid.plans.sheets.steps import next_week_menu
from tests.builders import (
    day,
    make_delivery_row,
    make_dish_cells,
    form,
    make_ocr_body,
    make_pdf_file_row,
    make_menu_words,
    sheet,
    make_sheet_file_row,
    tab,
)
from tests.checks import Stop, list_data_files, collect_sorted_rows, stop

ONE_WEEK = {(0, day_no, 0): ("|カレー", 450) for day_no in range(5)}


def read_parquet_rows(spark, folder, *columns):
    return collect_sorted_rows(spark.read.parquet(str(folder)), *columns)


def read_csv_rows(folder):
    files = sorted(folder.rglob("part-*.csv"))
    return [
        row
        for path in files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_create_menu_writes_sheet_and_rejection_reasons(spark, data, out):
    valid_body = make_ocr_body(make_menu_words("5月1日", ONE_WEEK))
    undated_body = make_ocr_body(make_menu_words("5月", ONE_WEEK))
    no_dishes_body = make_ocr_body(make_menu_words("5月1日", {}))
    bodies = [valid_body, valid_body[:-9], None, "{}", undated_body, no_dishes_body]
    data.add(
        menu_files=[
            *(make_pdf_file_row(site, "04-25", site) for site in range(7)),
            make_pdf_file_row(7, "04-18 23:59", 7),
        ],
        ocr_docs=[
            make_delivery_row(site, body, site)
            for site, body in [*enumerate(bodies), (0, valid_body), (7, valid_body)]
        ],
        holidays=[(day("05-03"), None), (day("05-04"), None)],
    )
    create_menu(spark, data.path, output_dir=out)
    first_run = read_csv_rows(out / "monthly_menus")
    menu = create_menu(spark, data.path, output_dir=out)

    assert (
        read_csv_rows(out / "monthly_menus" / "run_date=2023-04-26" / "period=202305")
        == first_run
    )
    assert menu.count() == len(first_run) == 25
    assert list(first_run[5])[:11] == [*SHEET_COLUMNS, "site_id"]
    assert (
        ",".join(list(first_run[5].values())[:11])
        == "2023-05-02,カレー,450,2,FALSE,FALSE,FALSE,TRUE,TRUE,TRUE,0"
    )
    reasons = ["broken", "missing", "no_text", "bad_heading", "no_open_day", "missing"]
    assert read_parquet_rows(spark, out / "rejected_pdfs", "site_id", "reason") == list(
        enumerate(reasons, 1)
    )


def test_current_menu_prefers_older_sheet_by_default(spark, data):
    data.add(
        menu_files=[
            make_sheet_file_row(1, "03-13"),
            make_sheet_file_row(2, "04-27 23:59"),
            make_sheet_file_row(3, "04-28"),
        ],
        menu_sheets=[
            row
            for file_id in (1, 2, 3)
            for row in sheet(file_id, make_dish_cells("05-01", "a", 400 + file_id))
        ],
    )
    assert collect_sorted_rows(current_menu(spark, data.path), "price") == [(401,)]
    assert collect_sorted_rows(
        current_menu(spark, data.path, prefer="newer"), "price"
    ) == [(402,)]
    with pytest.raises(ValueError, match="prefer"):
        current_menu(spark, data.path, prefer="cheaper")


@pytest.mark.parametrize(
    ("run_date", "weeks"),
    [("04-27", []), ("05-01", ["05-15"]), ("05-14", ["05-15"]), ("05-15", ["05-22"])],
)
def test_next_week_menu_skips_missing_weeks_but_not_holiday_weeks(
    spark, data, run_date, weeks
):
    rows = [
        make_dish_cells("05-03", "a", 1, "is_holiday"),
        make_dish_cells("05-16", "b", 1),
        make_dish_cells("05-22", "c", 1),
    ]
    data.add(menu_files=[make_sheet_file_row(1, "04-20")], menu_sheets=sheet(1, *rows))
    menu = next_week_menu(spark, data.path, run_date=day(run_date))
    assert collect_sorted_rows(menu, "week_start") == [(day(week),) for week in weeks]


def test_publish_removes_stale_dishes_for_closed_weekday(spark, data, out):
    rows = [
        make_dish_cells("05-01", "a", 1),
        make_dish_cells("05-03", "b", 2),
        make_dish_cells("05-08", "c", 3),
    ]
    data.add(menu_files=[make_sheet_file_row(1, "04-20")], menu_sheets=sheet(1, *rows))
    publish_next_week(spark, data.path, output_dir=out)
    assert [
        row["name"] for row in read_csv_rows(out / "published_tabs" / "weekday=3")
    ] == ["b"]

    publish_next_week(spark, data.path, run_date=day("05-04"), output_dir=out)
    assert [
        (row["menu_date"], row["name"]) for row in read_csv_rows(out / "published_tabs")
    ] == [("2023-05-08", "c")]


@pytest.mark.parametrize(
    ("job", "table"),
    [(this_week_orders, "order_lists"), (weekly_report, "weekly_reports")],
)
def test_overwriting_one_week_preserves_other_partitions(spark, data, out, job, table):
    data.add(
        day_tabs=tab(1, {"a": 450}) + tab(1, {"a": 450}, week="04-24"),
        order_forms=[form(1, "aki", "a"), form(2, "aki", "a", week="04-24")],
    )
    job(spark, data.path, output_dir=out)
    previous_week_files = list_data_files(out / table / "week_start=2023-04-24")

    data.add(order_forms=[form(3, "ben", "b"), form(4, "ben", "b", week="04-24")])
    overwritten_df = job(spark, data.path, week_start=day("05-01"), output_dir=out)

    assert collect_sorted_rows(overwritten_df, "menu_date", "dish") == [
        (day("05-01"), "a"),
        (day("05-01"), "b"),
    ]
    assert (
        list_data_files(out / table / "week_start=2023-04-24")
        == previous_week_files
        != set()
    )


def test_report_files_are_sorted_by_site_and_date(spark, sample_dir, out):
    weekly_report(spark, sample_dir, output_dir=out)
    files = sorted(list_data_files(out / "weekly_reports" / "week_start=2023-04-17"))
    rows = [
        row
        for path in files
        for row in spark.read.parquet(str(path))
        .select("site_id", "menu_date")
        .collect()
    ]
    assert rows == sorted(rows) != []


def test_reminder_is_queued_once_and_missing_channels_are_recorded(spark, data, out):
    reminder_cells = make_dish_cells("04-27", "a", 1, "notice_check_lunch")
    data.add(
        sites=[(1, "meals", "https://a.invalid/"), (2, None, None)],
        menu_files=[make_sheet_file_row(site, "04-01", site) for site in (1, 2, 3)],
        menu_sheets=[row for site in (1, 2, 3) for row in sheet(site, reminder_cells)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            reminder_outbox(spark, data.path, output_dir=out), "site_id"
        ) == [(1,)]
    assert read_parquet_rows(spark, out / "reminders" / "outbox", "site_id") == [(1,)]
    assert read_parquet_rows(spark, out / "reminders" / "no_channel", "site_id") == [
        (2,),
        (3,),
    ]


def test_rerun_does_not_duplicate_or_overwrite_queued_report(spark, data, out):
    data.add(
        sites=[(1, "meals", None)],
        day_tabs=tab(1, {"カレー": 450}) + tab(1, {"a": 1}, site=2),
        order_forms=[
            form(1, "aki", "カレー"),
            form(2, "ben", "カレー"),
            form(3, "cho", "a", site=2),
        ],
    )
    report_outbox(spark, data.path, output_dir=out)
    report_outbox(
        spark, data.add(order_forms=[form(4, "dai", "カレー")]), output_dir=out
    )

    [(payload,)] = read_parquet_rows(spark, out / "reports" / "outbox", "payload")
    assert [block["text"]["text"] for block in json.loads(payload)[1:]] == [
        "2023年05月01日 (Mon) カレー 450 2個"
    ]
    assert read_parquet_rows(spark, out / "reports" / "no_channel", "site_id") == [(2,)]


@pytest.fixture
def busy_day(data):
    """Create two sites with the same data. On 27 April, all operations are due for site 1 and none for site 2."""
    for site, flags in ((1, daily.OPERATIONS), (2, ())):
        data.add(
            sites=[(site, "meals", None)],
            menu_files=[
                make_sheet_file_row(site, "04-01", site),
                make_pdf_file_row(10 + site, "04-25", site),
            ],
            menu_sheets=sheet(
                site,
                make_dish_cells("04-27", "a", 400, *flags),
                make_dish_cells("05-01", "b", 500),
            ),
            ocr_docs=[
                make_delivery_row(
                    10 + site, make_ocr_body(make_menu_words("5月1日", ONE_WEEK)), site
                )
            ],
            day_tabs=tab(1, {"a": 400}, site, "04-24"),
            order_forms=[
                form(site, "aki", "a", site=site, week="04-24"),
                form(10 + site, "aki", "b", site=site),
            ],
        )
    return data.path


def test_daily_run_resumes_after_crash_and_processes_only_due_sites(
    spark, busy_day, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setitem(daily.ACTIONS, "notice_check_lunch", stop)
        daily.daily_run(spark, busy_day, output_dir=out)
    files_before_crash = list_data_files(out)

    run_log = daily.daily_run(spark, busy_day, output_dir=out)
    next_day_log = daily.daily_run(
        spark, busy_day, run_date="2023-04-28", operation="create", output_dir=out
    )

    run_dir = out / "runs" / "2023-04-27"
    assert files_before_crash < list_data_files(run_dir)
    assert (
        collect_sorted_rows(run_log, "site_id", "status")
        == [(1, "ran")] * 5 + [(2, "skipped")] * 5
    )
    assert (
        collect_sorted_rows(next_day_log, "operation", "status")
        == [("create", "skipped")] * 2
    )
    assert {row["site_id"] for row in read_csv_rows(run_dir / "monthly_menus")} == {"1"}
    assert [
        (row["site_id"], row["menu_date"])
        for row in read_csv_rows(run_dir / "order_lists")
    ] == [("1", "2023-04-24")]
    assert [
        (row["site_id"], row["name"])
        for row in read_csv_rows(run_dir / "published_tabs")
    ] == [("1", "b")]
    assert read_parquet_rows(spark, run_dir / "reminders" / "outbox", "site_id") == [
        (1,)
    ]
    [(report,)] = read_parquet_rows(spark, run_dir / "reports" / "outbox", "payload")
    assert "(Mon) b 500 1個" in report


@pytest.mark.parametrize(
    "arguments",
    [
        {"operation": "delete"},
        {"operation": ""},
        {"run_date": "2023-02-30"},
        {"run_date": datetime.min},
    ],
)
def test_daily_run_rejects_invalid_arguments_before_writing(
    spark, data, out, arguments
):
    with pytest.raises(ValueError):
        daily.daily_run(spark, data.path, output_dir=out, **arguments)
    assert not out.exists()
