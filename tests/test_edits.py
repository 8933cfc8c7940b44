"""Tests for reloading and publishing generated sheets after manual file edits. All input errors are synthetic."""

import csv
import os

from mealgrid.cli import main
from mealgrid.operators.sheets import SHEET_COLUMNS
from mealgrid.plans.operations.create import create_menu
from mealgrid.plans.operations.cycle import daily_cycle
from mealgrid.plans.sheets.edits import reload_sheets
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
from tests.checks import list_data_files, collect_sorted_rows

DISHES = {
    (0, weekday, slot): (f"dish{weekday}{slot}", 400 + slot)
    for weekday in range(2)
    for slot in range(5)
}
MENU = make_ocr_body(make_menu_words("5月1日", DISHES))


def edit(path, replacements):
    text = path.read_text(encoding="utf-8")
    for old, new in replacements.items():
        assert old in text
        text = text.replace(old, new)
    path.write_text(text, encoding="utf-8")


def published(spark, output_dir):
    return collect_sorted_rows(
        spark.read.csv(str(output_dir / "published_tabs"), header=True, escape='"'),
        "site_id",
        "name",
        "price",
    )


def test_reload_applies_edits_and_isolates_malformed_rows(setting, data, out):
    spark, _ = setting
    data.add(
        menu_files=[make_pdf_file_row(n, "04-25", site=n) for n in (1, 2)],
        ocr_docs=[make_delivery_row(n, MENU) for n in (1, 2)],
    )
    create_menu(spark, data.path, editable=True, output_dir=out)
    sheet_dir = out / "site_sheets" / "run_date=2023-04-26"
    [path] = list_data_files(sheet_dir / "site_id=1")
    header, *rows = csv.reader(path.read_text(encoding="utf-8").splitlines())
    assert header == list(SHEET_COLUMNS) and [row[1] for row in rows] == [
        name for name, _ in DISHES.values()
    ]

    malformed_edits = {
        "dish00,400": "dish00,４８０",
        "dish02": '5" pizza',
        "-01,dish03": "/01,dish03",
        "dish04": '"dish04',
    }
    other_edits = {
        "dish01,401": "dish01,500",
        "dish10,400,": "dish10,400\n",
        "dish11": "dish12",
    }
    edit(path, malformed_edits | other_edits)
    edited_contents = {file: file.read_bytes() for file in list_data_files(sheet_dir)}

    for _ in range(2):
        reloaded_df = reload_sheets(spark, sheet_dir, output_dir=out)
        assert collect_sorted_rows(
            reloaded_df.filter("site_id = 1"), "row_no", "name", "price", "published"
        ) == [
            (2, "dish00", None, True),
            (3, "dish01", 500, True),
            (4, '5" pizza', 402, True),
            (5, "dish03", 403, False),
            (6, '"dish04', 404, True),
            (7, "dish10", 400, False),
            (8, "FALSE", None, False),
            (9, "dish12", 401, False),
            (10, "dish12", 402, True),
            (11, "dish13", 403, True),
            (12, "dish14", 404, True),
        ]
        tabs = published(spark, out)
        assert len(tabs) == 17 and {
            ("1", "dish01", "500"),
            ("2", "dish01", "401"),
        } < set(tabs)
    errors_df = spark.read.parquet(str(out / "sheet_faults"))
    assert collect_sorted_rows(errors_df, "site_id", "row_no") == [
        (1, 2),
        (1, 5),
        (1, 7),
        (1, 8),
        (1, 9),
    ]

    create_menu(spark, data.path, editable=True, output_dir=out)
    assert {
        file: file.read_bytes() for file in list_data_files(sheet_dir)
    } == edited_contents


def test_reload_uses_most_recently_modified_file(spark, tmp_path, out):
    (site_dir := tmp_path / "sheets" / "site_id=-5").mkdir(parents=True)
    (tmp_path / "sheets" / "readme.txt").write_text("not a sheet")
    for name, mtime in (("a", 2_000), ("b", 1_000)):
        (site_dir / f"{name}.csv").write_text(
            "date\r\n" + ",".join(make_dish_cells("05-01", name, 450))
        )
        os.utime(site_dir / f"{name}.csv", (mtime, mtime))
    main(
        [
            "reload_sheets",
            "--sheet-dir",
            str(tmp_path / "sheets"),
            "--output-dir",
            str(out),
        ]
    )
    assert published(spark, out) == [("-5", "a", "450")]


def test_daily_cycle_uses_edited_menu(spark, data, out):
    scheduled_rows = make_dish_cells("04-26", "麺", 1, "create"), make_dish_cells(
        "04-27", "麺", 1, "update_next_week"
    )
    data.add(
        menu_files=[make_sheet_file_row(1, "03-25"), make_pdf_file_row(2, "04-25")],
        menu_sheets=sheet(1, *scheduled_rows),
        ocr_docs=[make_delivery_row(2, MENU)],
        order_forms=[
            form(n, f"user {n}", dish)
            for n, dish in enumerate(["dish00", "dish01", '5" pizza', "dish04"])
        ],
    )
    daily_cycle(spark, data.path, last_date=day("04-26"), output_dir=out)
    [path] = (
        file
        for file in list_data_files(out / "cycle" / "monthly_menus")
        if "dish00" in file.read_text()
    )
    edit(
        path,
        {
            "dish00,400": "dish00,４８０",
            "dish01,401": "dish01,500",
            "dish02": '5" pizza',
            "dish03": '"dish03',
        },
    )

    order_lists_df = daily_cycle(spark, data.path, output_dir=out)
    assert collect_sorted_rows(order_lists_df, "dish", "price") == [
        ('5" pizza', 402),
        ("dish00", None),
        ("dish01", 500),
        ("dish04", 404),
    ]
