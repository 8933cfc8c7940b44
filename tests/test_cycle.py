"""Test the end-to-end daily cycle against hand-computed results and a per-site reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest

from mealgrid.plans.operations.create import create_menu
from mealgrid.plans.operations.cycle import CycleDay, daily_cycle
from mealgrid.specs import load_sql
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
)
from tests.checks import (
    Stop,
    to_multiset,
    connect_duckdb,
    list_data_files,
    collect_sorted_rows,
    stop,
)

MAY_MENU = make_ocr_body(
    make_menu_words("5月1日", {(0, 0, 0): ("カレー", 480), (0, 1, 0): ("丼", 500)})
)


def test_created_menu_is_published_and_supplies_order_list_dates(
    spark, data, out, monkeypatch
):
    thursday_cells = make_dish_cells(
        "04-27", "麺", 1, "update_next_week", "notice_check_lunch", "report_next_week"
    )
    data.add(
        sites=[(1, "meals", None)],
        menu_files=[
            make_sheet_file_row(1, "03-25"),
            make_pdf_file_row(2, "04-25"),
            make_sheet_file_row(3, "04-20"),
        ],
        menu_sheets=sheet(
            1, make_dish_cells("04-26", "麺", 1, "create"), thursday_cells
        )
        + sheet(3, make_dish_cells("05-01", "カレー", 9)),
        ocr_docs=[make_delivery_row(2, MAY_MENU)] * 2,
        order_forms=[
            form(1, "aki", "カレー", "typo", "closed"),
            form(2, "ben", "カレー"),
        ],
    )
    options = {"report_body": "Thank you", "output_dir": out}
    assert daily_cycle(spark, data.path, last_date=day("04-26"), **options).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(CycleDay, "report", stop)
        daily_cycle(spark, data.path, first_date=day("04-27"), **options)

    assert collect_sorted_rows(
        daily_cycle(spark, data.path, first_date=day("04-27"), **options)
    ) == [
        (1, day("05-01"), 1, "カレー", 2, day("05-01"), 480, True),
        (1, day("05-01"), 2, "typo", 1, day("05-02"), None, True),
        (1, day("05-01"), 3, "closed", 1, None, None, False),
    ]
    files_before_rerun = list_data_files(out)
    assert (
        daily_cycle(spark, data.path, **options).count() == 3
        and list_data_files(out) == files_before_rerun
    )

    assert spark.read.parquet(str(out / "cycle" / "reminders" / "outbox")).count() == 1
    [(payload,)] = collect_sorted_rows(
        spark.read.parquet(str(out / "cycle" / "reports" / "outbox")), "payload"
    )
    sections = [block["text"]["text"] for block in json.loads(payload)[1:]]
    assert sections == [
        "Thank you",
        "2023年05月01日 (Mon) カレー 480 2個",
        "2023年05月02日 (Tue) typo 1個",
    ]
    with pytest.raises(ValueError, match="cannot be run after"):
        daily_cycle(spark, data.path, first_date=day("04-25"), **options)


def test_creates_menu_from_json_directory(spark, data, tmp_path):
    partition_dir = tmp_path / "deliveries" / "site_id=1" / "file_id=2"
    partition_dir.mkdir(parents=True)
    (partition_dir / "output.json").write_text(MAY_MENU)
    menu_df = create_menu(
        spark,
        data.add(menu_files=[make_pdf_file_row(2, "04-25")]),
        delivery_dir=tmp_path / "deliveries",
    )
    assert collect_sorted_rows(menu_df.filter("slot = 0"), "menu_date", "name") == [
        (day("05-01"), "カレー"),
        (day("05-02"), "丼"),
    ]


def get_week_start(date):
    return date - timedelta(days=date.weekday())


def reference_merged_menu(sheets, run_date):
    """Return the menu rows in effect on run_date, given a mapping of (created_at, file_id) to ordered sheet rows."""
    recent_files = [key for key in sheets if 0 <= (run_date - key[0].date()).days <= 45]
    active_files = sorted(recent_files, key=lambda key: (key[0], -key[1]))[-2:]
    rows_by_ascending_priority = [
        row for key in sorted(active_files, reverse=True) for row in sheets[key]
    ]
    return list(
        {
            (row["menu_date"], row["name"]): row for row in rows_by_ascending_priority
        }.values()
    )


def replay_site(sheets, candidate_menus, order_lines, run_dates):
    def is_due(flag):
        return any(
            row[flag]
            for row in reference_merged_menu(sheets, run_date)
            if row["menu_date"] == run_date
        )

    tabs = []
    for run_date in run_dates:
        if is_due("create_due") and candidate_menus[run_date]:
            sheets[datetime.combine(run_date, time.max), 0] = candidate_menus[run_date]
        if is_due("update_this_week"):
            order_counts = Counter(
                (line["weekday"], line["dish"])
                for line in order_lines
                if line["week_start"] == get_week_start(run_date)
            )
            for (weekday, dish), portions in order_counts.items():
                tab = [
                    row
                    for row in tabs
                    if (get_week_start(row["menu_date"]), row["weekday"])
                    == (get_week_start(run_date), weekday)
                ]
                prices = [
                    row["price"]
                    for row in tab
                    if row["name"] == dish and row["price"] is not None
                ]
                menu_date = min((row["menu_date"] for row in tab), default=None)
                yield run_date, weekday, dish, portions, menu_date, min(
                    prices, default=None
                ), any("slot" in row for row in tab)
        if is_due("update_next_week"):
            upcoming_rows = [
                row
                for row in reference_merged_menu(sheets, run_date)
                if get_week_start(row["menu_date"]) > run_date
            ]
            next_week_start = min(
                (get_week_start(row["menu_date"]) for row in upcoming_rows),
                default=None,
            )
            tabs = [
                row
                for row in upcoming_rows
                if get_week_start(row["menu_date"]) == next_week_start
                and row["is_holiday"] is False
            ]


def test_order_lists_match_day_by_day_replay(setting):
    spark, data_dir = setting
    connection = connect_duckdb(data_dir)

    def query_by_site(sql):
        rows_by_site = defaultdict(list)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        for row in (
            dict(zip(column_names, values, strict=True)) for values in cursor.fetchall()
        ):
            rows_by_site[row["site_id"]].append(row)
        return rows_by_site

    run_dates = [day("04-26") + timedelta(days=offset) for offset in range(6)]
    create_menu_sql = f"FROM ({load_sql('create_menu')}) ORDER BY menu_date, slot"
    candidate_menus = {
        run_date: query_by_site(create_menu_sql.replace("2023-04-26", str(run_date)))
        for run_date in run_dates
    }
    sheet_rows = query_by_site(f"FROM ({load_sql('site_rows')}) ORDER BY row_no")
    order_lines = query_by_site(load_sql("order_lines"))
    expected = []
    for site, files in query_by_site(
        "FROM menu_files WHERE folder = 'sheet' AND created_at < '2023-04-17'"
    ).items():
        sheets = {
            (file["created_at"], file["file_id"]): [
                row for row in sheet_rows[site] if row["file_id"] == file["file_id"]
            ]
            for file in files
        }
        site_menus = {
            run_date: candidate_menus[run_date][site] for run_date in run_dates
        }
        expected += [
            (site, *row)
            for row in replay_site(sheets, site_menus, order_lines[site], run_dates)
        ]
    assert expected and to_multiset(
        daily_cycle(spark, data_dir).collect()
    ) == to_multiset(expected)
