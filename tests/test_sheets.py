"""Tests for calendars and the output tables of sheet jobs. The invalid cells are synthetic test data."""

import pytest

from mealgrid.operators.schedule import add_calendar
from mealgrid.plans.sheets.calendars import menu_coverage_gaps, schedule_refresh
from mealgrid.plans.sheets.load import monthly_csv_export, sheet_scan, sheet_validation
from mealgrid.plans.sheets.versions import menu_history_upsert
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.sheet_files import read_sheet_exports
from tests.builders import (
    DataFolder,
    day,
    make_dish_cells,
    parse_timestamp,
    sheet,
    make_sheet_file_row,
)
from tests.checks import list_data_files, query, collect_sorted_rows


@pytest.mark.parametrize(
    ("listed", "monday_flag", "thursday_flag", "create_flag"),
    [
        ("04-24 04-25 04-26 04-27 04-28", "04-24", "04-27", "04-26"),
        ("05-01 05-02 05-03 05-04 05-05", "05-01", "05-02", "05-03"),
        ("05-08 05-09 05-10 05-12", "05-08", "05-10", "05-10"),
        ("07-17 07-18 07-19 07-20 07-21", "", "07-20", "07-19"),
        ("05-10 05-19", "", "05-10", ""),
    ],
)
def test_operations_are_scheduled_before_holidays_and_closed_days(
    spark, listed, monday_flag, thursday_flag, create_flag
):
    dates_df = create_literal_df(
        spark,
        [(1, day(text)) for text in listed.split()],
        "file_id bigint, menu_date date",
    )
    holidays_df = create_literal_df(
        spark,
        [(day(text),) for text in ("05-03", "05-04", "07-17")],
        "holiday_date date",
    )
    calendar_rows = add_calendar(dates_df, holidays_df).collect()
    expected = {
        "update_this_week": monday_flag,
        "report_next_week": thursday_flag,
        "create_due": create_flag,
    }
    assert {
        flag: " ".join(f"{row.menu_date:%m-%d}" for row in calendar_rows if row[flag])
        for flag in expected
    } == expected


def test_reads_csv_exports_as_variable_length_rows(spark, tmp_path):
    (tmp_path / "7.csv").write_text(
        'date,name,price\n2023-05-01,"a ""b""\nc",\n,,\n,丼,450\n', encoding="utf-8"
    )
    (tmp_path / "8.csv").write_text("date,name,price\n")
    assert collect_sorted_rows(read_sheet_exports(spark, tmp_path)) == [
        (7, 1, ["date", "name", "price"]),
        (7, 2, ["2023-05-01", 'a "b"\nc']),
        (7, 3, []),
        (7, 4, ["", "丼", "450"]),
        (8, 1, ["date", "name", "price"]),
    ]


def test_wide_csv_rows_are_not_truncated(strained_spark, data, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "7.csv").write_text(
        f"date\n2023-05-01{',' * 29}note\n{'x,' * 4999}x,,\n"
    )
    sheet_df = sheet_scan(strained_spark, data.path, export_dir=tmp_path / "exports")
    assert collect_sorted_rows(sheet_df, "row_no", "cell_count", "menu_date") == [
        (2, 30, day("05-01")),
        (3, 5000, None),
    ]


def test_listed_holiday_or_weekend_does_not_split_coverage_gap(spark, data):
    rows = [
        make_dish_cells(text, "a", 1) for text in ("05-01", "05-03", "05-06", "05-10")
    ]
    data.add(
        menu_files=[make_sheet_file_row(1, "04-20")],
        menu_sheets=sheet(1, *rows),
        holidays=[(day("05-03"), None)],
    )
    assert collect_sorted_rows(menu_coverage_gaps(spark, data.path)) == [
        (1, day("05-02"), day("05-09"), 5)
    ]


def test_every_data_row_is_clean_or_quarantined_with_raw_cells(spark, messy_dir, out):
    validation_errors = collect_sorted_rows(
        sheet_validation(spark, messy_dir, output_dir=out)
    )
    raw_cells_by_key = {
        (file_id, row_no): cells
        for file_id, row_no, cells in query(messy_dir, "FROM menu_sheets")
    }
    clean_rows, quarantined_rows = (
        spark.read.parquet(
            str(out / "checked_sheet_rows" / f"verdict={verdict}")
        ).collect()
        for verdict in ("clean", "quarantined")
    )
    output_keys = [
        (row.file_id, row.row_no)
        for row in clean_rows + quarantined_rows
        if row.row_no > 1
    ]
    assert sorted(output_keys) == sorted(key for key in raw_cells_by_key if key[1] > 1)
    assert all(
        row.cells == raw_cells_by_key[row.file_id, row.row_no]
        for row in quarantined_rows
    )
    assert all(
        row.menu_date and row.name and row.price is not None and not row.faults
        for row in clean_rows
    )
    assert sum(len(row.faults) for row in quarantined_rows) == len(validation_errors)


def test_schedule_refresh_changes_only_flags_and_is_idempotent(
    spark, messy_dir, data, out
):
    schedule_refresh(spark, messy_dir, output_dir=out)
    refreshed_rows = collect_sorted_rows(
        spark.read.parquet(str(out / "refreshed_sheets"))
    )
    for before, after in zip(
        query(messy_dir, "FROM menu_sheets ORDER BY file_id, row_no"),
        refreshed_rows,
        strict=True,
    ):
        assert before[:2] == after[:2]
        assert all(
            text == after[2][index]
            for index, text in enumerate(before[2])
            if not 4 <= index < 10
        )

    data.add(menu_sheets=refreshed_rows, holidays=query(messy_dir, "FROM holidays"))
    assert schedule_refresh(spark, data.path).isEmpty()


def test_export_overwrites_only_its_period_partition_sorted_by_position(
    spark, data, out, tmp_path
):
    data.add(
        menu_files=[make_sheet_file_row(1, "04-20"), make_sheet_file_row(2, "05-20")],
        menu_sheets=sheet(1, make_dish_cells("05-01", "may", 1))
        + sheet(2, make_dish_cells("05-29", "june", 1)),
    )
    monthly_csv_export(spark, data.path, output_dir=out)
    may_files = list_data_files(out / "menu_exports" / "period=202305")

    revised_sheet = sheet(
        3, make_dish_cells("05-30", ' a,"b" ', 2), make_dish_cells("05-29", "z", 1)
    )
    revised_dir = DataFolder(tmp_path / "later").add(
        menu_files=[make_sheet_file_row(3, "05-21")], menu_sheets=revised_sheet
    )
    monthly_csv_export(spark, revised_dir, output_dir=out)

    [june_file] = list_data_files(out / "menu_exports" / "period=202306")
    assert june_file.read_text().splitlines()[1:] == [
        "1,1,3,2023-05-29,z,1",
        '1,2,3,2023-05-30," a,""b"" ",2',
    ]
    assert list_data_files(out / "menu_exports" / "period=202305") == may_files != set()


def test_menu_history_upsert_handles_out_of_order_and_duplicate_loads(
    spark, out, tmp_path
):
    older_dir = DataFolder(tmp_path / "older").add(
        menu_files=[make_sheet_file_row(1, "04-01")],
        menu_sheets=sheet(
            1,
            make_dish_cells("05-01", "a", 400),
            make_dish_cells("05-01", "dropped", 300),
        ),
    )
    newer_dir = DataFolder(tmp_path / "newer").add(
        menu_files=[make_sheet_file_row(2, "04-20")],
        menu_sheets=sheet(
            2, make_dish_cells("05-01", "a", 440), make_dish_cells("05-01", "a", 450)
        ),
    )
    for data_dir in (newer_dir, older_dir, older_dir):
        history_df = menu_history_upsert(spark, data_dir, output_dir=out)
    assert collect_sorted_rows(
        history_df, "name", "price", "file_id", "first_listed_at"
    ) == [
        ("a", 450, 2, parse_timestamp("04-01")),
        ("dropped", 300, 1, parse_timestamp("04-01")),
    ]
