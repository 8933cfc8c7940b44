"""Tests for the tables that order jobs write and merge into."""

import pytest

from mealgrid.plans.operations.reports import this_week_orders, weekly_report
from mealgrid.plans.orders.intake import order_validation, row_cap
from mealgrid.plans.orders.merges import late_order_restatement, latest_forms_upsert
from mealgrid.plans.orders.totals import monthly_user_bills
from mealgrid.plans.orders.workbooks import load_workbooks, process_workbooks
from tests.builders import DataFolder, day, form, tab
from tests.checks import list_data_files, query, count_parquet_rows, collect_sorted_rows


def test_every_form_is_either_clean_or_quarantined(spark, messy_dir, out):
    violations_df = order_validation(spark, messy_dir, output_dir=out)
    clean, quarantined = (
        collect_sorted_rows(
            spark.read.parquet(str(out / "checked_forms" / f"verdict={verdict}")),
            "form_id",
        )
        for verdict in ("clean", "quarantined")
    )
    assert sorted(clean + quarantined) == query(
        messy_dir, "SELECT DISTINCT form_id FROM order_forms ORDER BY 1"
    )
    assert quarantined == sorted(set(collect_sorted_rows(violations_df, "form_id")))


def test_duplicate_forms_count_once_towards_row_cap(spark, data):
    data.add(order_forms=[form(form_id, "aki") for form_id in (1, 1, 2, 3, 3)])
    assert collect_sorted_rows(
        row_cap(spark, data.path, cap=2), "position", "form_id", "forms_ignored"
    ) == [(1, 1, 1), (2, 2, 1)]


def test_week_spanning_two_months_is_split_between_bills(spark, data, out):
    data.add(
        day_tabs=tab(1, {"a": 450}, week="05-29") + tab(4, {"a": 480}, week="05-29"),
        order_forms=[
            form(1, "aki", "a", "closed", "", "a", week="05-29"),
            form(2, "aki", "typo", week="05-29"),
        ],
    )
    bills = monthly_user_bills(spark, data.path, output_dir=out)
    assert collect_sorted_rows(bills) == [
        (1, "aki", "202305", 2, 1, 450, 1),
        (1, "aki", "202306", 1, 0, 480, 1),
    ]
    assert sorted(path.name for path in (out / "bills").glob("month=*")) == [
        "month=202305",
        "month=202306",
    ]


def test_upsert_keeps_latest_form_when_older_form_arrives_late(
    spark, data, out, tmp_path
):
    data.add(
        order_forms=[form(2, "aki", None, "b", saved="04-27 11:00"), form(3, "", "a")]
    )
    late_batch_dir = DataFolder(tmp_path / "stragglers").add(
        order_forms=[form(9, "aki", "a"), form(4, "AKI", "c")]
    )
    for batch_dir in (data.path, late_batch_dir, data.path):
        latest_df = latest_forms_upsert(spark, batch_dir, output_dir=out)
    assert collect_sorted_rows(latest_df, "user_name", "form_id", "menu_day1") == [
        ("AKI", 4, "c"),
        ("aki", 2, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "anonymous_forms")), "form_id"
    ) == [(3,)]


def test_late_forms_accumulate_across_batches_without_double_counting(
    spark, data, out, tmp_path
):
    late_form = form(2, "ben", "a", saved="04-28")
    data.add(
        order_forms=[
            form(1, "aki", "a", "b", saved="04-27 23:59:59"),
            late_form,
            late_form,
        ]
    )
    next_batch_dir = DataFolder(tmp_path / "later").add(
        order_forms=[late_form, form(3, "cho", "a", "", "c", saved="04-29")]
    )
    for batch_dir in (data.path, next_batch_dir, next_batch_dir):
        changes = late_order_restatement(spark, batch_dir, output_dir=out)
    assert collect_sorted_rows(
        changes, "dish", "reported_portions", "final_portions"
    ) == [("a", 1, 4), ("c", 0, 1)]


def test_on_time_forms_in_later_batch_count_as_reported(spark, data, out, tmp_path):
    data.add(
        order_forms=[
            form(1, "aki", "a"),
            form(2, "ben", "a"),
            form(3, "cho", "a", saved="04-28"),
        ]
    )
    next_batch_dir = DataFolder(tmp_path / "later").add(
        order_forms=[form(4, "dai", "a")]
    )
    for batch_dir in (data.path, next_batch_dir, data.path):
        changes = late_order_restatement(spark, batch_dir, output_dir=out)
    assert collect_sorted_rows(changes, "reported_portions", "final_portions") == [
        (3, 4)
    ]


@pytest.mark.parametrize("job", [weekly_report, this_week_orders])
def test_rerun_removes_stale_output_for_week_without_forms(
    spark, data, empty_dir, out, job
):
    data.add(day_tabs=tab(1, {"a": 450}), order_forms=[form(1, "aki", "a")])
    job(spark, data.path, week_start=day("05-01"), output_dir=out)
    stale_files = list_data_files(out)
    assert job(spark, empty_dir, week_start=day("05-01"), output_dir=out).isEmpty()
    assert stale_files and not stale_files & list_data_files(out)


def test_load_maps_columns_by_header_and_overwrites_only_reloaded_workbooks(
    spark, out, tmp_path
):
    def load_export(name, *rows):
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(
            "".join(f"{row}\r\n" for row in rows), newline=""
        )
        return load_workbooks(spark, tmp_path / name, output_dir=out)

    loaded_df = load_export(
        "first",
        "1,2023-05-01,next_week,1,order,user,menu_day1",
        '1,2023-05-01,next_week,2,,"a ""b"",\r\nc"',
        "2,2023-05-01,menu_day1,1,price,name,date",
        "2,2023-05-01,menu_day1,2,450, 丼 ,2023-05-01",
        "1,2023-05-01,menu_day1,1,date",
        "1,2023-05-01,menu_day1,2",
    )
    columns = [
        "site_id",
        "cell_count",
        "user_name",
        "opt_in",
        "menu_day1",
        "menu_date",
        "name",
        "price",
    ]
    assert collect_sorted_rows(loaded_df, *columns) == [
        (1, 0, None, None, None, None, None, None),
        (1, 2, 'a "b",\r\nc', "", None, None, None, None),
        (2, 3, None, None, None, day("05-01"), " 丼 ", 450),
    ]
    assert load_export("second", "1,2023-05-01,next_week,1,user").isEmpty()
    assert count_parquet_rows(list_data_files(out / "workbook_forms")) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "workbook_tabs")), "site_id"
    ) == [(2,)]


def test_workbooks_produce_order_lists_reports_and_one_message_each(
    spark, data, out, tmp_path
):
    def process_export(name, tabs):
        (tmp_path / name).mkdir()
        rows = (
            f"{tab_key},{row_no},{cells}\n\n"
            for tab_key, lines in tabs.items()
            for row_no, cells in enumerate(lines, 1)
        )
        (tmp_path / name / "export.csv").write_text("".join(rows), encoding="utf-8")
        return collect_sorted_rows(
            process_workbooks(spark, tmp_path / name, data.path, output_dir=out).drop(
                "week_start"
            )
        )

    data.add(sites=[(1, "meals", None), (2, None, None)])
    form_header = "user,order,menu_day1,menu_day2"
    tab_header = "date,name,price"
    tabs = {
        "1,2023-05-01,next_week": [
            form_header,
            "aki,あり,丼,丼",
            ",あり,丼",
            "ben,なし,丼",
            'cho,あり,5" pizza',
        ],
        "1,2023-05-01,menu_day1": [
            tab_header,
            "2023-05-01,丼,500",
            "2023-05-01,丼,450",
            "2023-05-08,丼,1",
        ],
        "1,2023-05-01,menu_day2": [tab_header],
        "2,2023-05-01,next_week": [form_header, "dai,あり,,麺"],
        "2,2023-05-01,menu_day2": [tab_header, "2023-05-02,麺,400"],
    }
    assert process_export("first", tabs) == [
        (1, 2, 1, "aki", "丼", day("05-01"), 2, 450),
        (1, 2, 2, "aki", "丼", None, None, None),
        (1, 3, 1, "", "丼", day("05-01"), 2, 450),
        (1, 5, 1, "cho", '5" pizza', day("05-01"), 1, None),
        (2, 2, 2, "dai", "麺", day("05-02"), 1, 400),
    ]
    outbox = collect_sorted_rows(
        spark.read.parquet(str(out / "reports" / "outbox")), "channel", "payload"
    )
    assert [
        channel
        for channel, payload in outbox
        if "2023年05月01日 (Mon) 丼 450 2個" in payload
    ] == ["meals"]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "reports" / "no_channel")), "site_id"
    ) == [(2,)]

    truncated_tabs = {
        tab_key: lines[:2]
        for tab_key, lines in tabs.items()
        if tab_key.startswith("1,")
    }
    assert [line[-2:] for line in process_export("second", truncated_tabs)] == [
        (1, 500),
        (None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "workbook_reports")), "dish", "portions"
    ) == [("丼", 1), ("麺", 1)]
    order_lists = spark.read.csv(str(out / "workbook_order_lists"), header=True)
    assert collect_sorted_rows(order_lists, "user_name", "menu_date") == [
        ("aki", None),
        ("aki", "2023-05-01"),
        ("dai", "2023-05-02"),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(out / "reports" / "outbox")), "channel", "payload"
        )
        == outbox
    )
