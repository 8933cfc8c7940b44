"""End-to-end job tests on small inputs, with expected results computed by hand rather than with SQL."""

import pytest

from mealgrid.plans.dishes.popularity import (
    dish_pairs,
    dish_rotation,
    dish_strengths,
    dish_take_rate,
    top_dishes,
)
from mealgrid.plans.dishes.prices import dish_price_history, price_outliers
from mealgrid.plans.operations.daily import due_operations
from mealgrid.plans.operations.reports import next_week_report
from mealgrid.plans.orders.diners import diner_retention, participation_trend
from mealgrid.plans.orders.estimates import approx_price_quantiles
from mealgrid.plans.orders.intake import double_orders, missing_forms
from mealgrid.plans.orders.totals import spend_rollup
from mealgrid.plans.scans.uploads import duplicate_scans, unprocessed_pdfs
from mealgrid.plans.sheets.calendars import weekly_schedule
from mealgrid.plans.sheets.load import sheet_scan
from mealgrid.plans.sheets.versions import menu_version_diff, tab_drift_audit
from tests.builders import (
    day,
    make_delivery_row,
    make_dish_cells,
    form,
    make_pdf_file_row,
    sheet,
    make_sheet_file_row,
    tab,
    make_word_rows,
)
from tests.checks import collect_sorted_rows


def test_due_operations_use_only_highest_priority_rows_of_active_sheets(spark, data):
    oldest_rows = [
        make_dish_cells("04-24", "a", 1, "update_this_week"),
        make_dish_cells("04-27", "a", 1, "report_next_week"),
    ]
    middle_rows = [
        make_dish_cells("04-24", "a", 1, "create"),
        make_dish_cells("04-27", "a", 1, "update_next_week"),
    ]
    newest_rows = [
        make_dish_cells("04-24", "b", 1, "notice_check_lunch"),
        make_dish_cells("06-12", "b", 1, "create"),
    ]
    data.add(
        menu_files=[
            make_sheet_file_row(1, "03-20"),
            make_sheet_file_row(2, "04-20"),
            make_sheet_file_row(3, "04-27 23:00"),
        ],
        menu_sheets=sheet(1, *oldest_rows)
        + sheet(2, *middle_rows)
        + sheet(3, *newest_rows),
    )
    assert collect_sorted_rows(due_operations(spark, data.path)) == [
        (1, day("04-24"), "update_this_week"),
        (1, day("04-27"), "update_next_week"),
    ]


def test_next_week_report_skips_holidays_and_keeps_unknown_dishes(spark, data):
    older_rows = [
        make_dish_cells("04-28", "a", 1),
        make_dish_cells("05-01", "a", 450),
        make_dish_cells("05-03", "a", 1, "is_holiday"),
    ]
    duplicate_forms = [form(1, "aki", "a", "a", "a")] * 2
    data.add(
        menu_files=[make_sheet_file_row(1, "03-25"), make_sheet_file_row(2, "04-25")],
        menu_sheets=sheet(1, *older_rows)
        + sheet(
            2, make_dish_cells("05-01", "a", 480), make_dish_cells("05-08", "a", 1)
        ),
        order_forms=[
            *duplicate_forms,
            form(2, "ben", "a "),
            form(3, "cho", "a", opt_in="なし"),
            form(4, "dai", "a", week="05-08"),
        ],
    )
    report_df = next_week_report(spark, data.path)
    assert collect_sorted_rows(report_df) == [
        (1, day("05-01"), "a", 450, 2),
        (1, day("05-01"), "a ", None, 1),
    ]


def test_weekly_operation_on_holiday_is_rescheduled_earlier_never_later(spark, data):
    menu_rows = (
        make_dish_cells(menu_date, "a", 1)
        for menu_date in ("05-02", "05-03", "05-04", "05-05")
    )
    data.add(
        menu_sheets=sheet(1, *menu_rows),
        holidays=[(day("05-03"), None), (day("05-04"), None)],
    )
    assert collect_sorted_rows(
        weekly_schedule(spark, data.path), "target_weekday", "due_date", "days_early"
    ) == [
        (1, None, None),
        (2, day("05-02"), 0),
        (3, day("05-02"), 1),
        (4, day("05-02"), 2),
        (5, day("05-05"), 0),
    ]


def test_upload_is_unprocessed_without_ocr_or_sheet_within_a_week(spark, data):
    uploads = [
        make_pdf_file_row(1, "04-12"),
        make_pdf_file_row(2, "04-13"),
        make_pdf_file_row(3, "04-20", name="a.PDF"),
        make_pdf_file_row(4, "04-21"),
    ]
    data.add(
        menu_files=[
            *uploads,
            make_pdf_file_row(5, "04-21", name="photo.jpg"),
            make_sheet_file_row(10, "04-20"),
        ],
        ocr_words=make_word_rows(1, [(1, "a", 0.5, 0.5)]),
        ocr_docs=[
            make_delivery_row(2, "{"),
            make_delivery_row(3, None),
            make_delivery_row(4, "{}"),
        ],
    )
    assert collect_sorted_rows(
        unprocessed_pdfs(spark, data.path),
        "file_id",
        "has_ocr",
        "next_sheet_id",
        "wait_days",
    ) == [
        (1, True, 10, 8),
        (3, False, 10, 0),
        (4, True, None, None),
    ]


def test_menu_version_diff_compares_only_overlapping_dates(spark, data):
    def make_menu_rows(menu_date, **prices):
        return [
            make_dish_cells(menu_date, name, price) for name, price in prices.items()
        ]

    older_sheet = sheet(
        2,
        *make_menu_rows("04-28", early=1),
        *make_menu_rows("05-01", same="?", gone=2, dearer=3),
    )
    newer_sheet = sheet(
        1,
        *make_menu_rows("05-01", same="", new=4, dearer=3),
        *make_menu_rows("05-01", dearer=5),
        *make_menu_rows("05-02", z=6),
    )
    data.add(
        menu_files=[make_sheet_file_row(2, "03-25"), make_sheet_file_row(1, "04-25")],
        menu_sheets=older_sheet + newer_sheet,
    )
    assert collect_sorted_rows(
        menu_version_diff(spark, data.path), "name", "change", "old_price", "new_price"
    ) == [
        ("dearer", "repriced", 3, 5),
        ("gone", "removed", 2, None),
        ("new", "added", None, 4),
    ]


def test_missing_forms_flags_recent_diners_without_response_by_thursday(spark, data):
    last_opt_in_weeks = {
        "silent": "04-03",
        "lapsed": "03-27",
        "late": "04-24",
        "declining": "04-24",
    }
    forms = [
        form(n, user, week=week, saved="03-01")
        for n, (user, week) in enumerate(last_opt_in_weeks.items())
    ]
    forms += [
        form(8, "late", saved="04-28"),
        form(9, "declining", opt_in="なし", saved="04-27 23:59:59"),
    ]
    missing_df = missing_forms(spark, data.add(order_forms=forms)).filter(
        "week_start = '2023-05-01'"
    )
    assert collect_sorted_rows(
        missing_df, "user_name", "last_opt_in_week", "answered_late"
    ) == [
        ("late", day("04-24"), True),
        ("silent", day("04-03"), False),
    ]


def test_rollup_sums_spend_and_counts_distinct_diners_per_level(spark, data):
    data.add(
        day_tabs=tab(1, {"a": 400}, week="04-24")
        + tab(1, {"a": 500})
        + tab(1, {"a": 600}, site=2),
        order_forms=[
            form(1, "aki", "a", week="04-24"),
            form(2, "aki", "a", "b"),
            form(3, None, "a", site=2),
        ],
    )
    assert collect_sorted_rows(spend_rollup(spark, data.path)) == [
        ("month", None, "202304", 1, 400, 1),
        ("month", None, "202305", 2, 1100, 1),
        ("site", 1, None, 2, 900, 1),
        ("site", 2, None, 1, 600, 0),
        ("site_month", 1, "202304", 1, 400, 1),
        ("site_month", 1, "202305", 1, 500, 1),
        ("site_month", 2, "202305", 1, 600, 0),
        ("total", None, None, 3, 1500, 1),
    ]


def test_competing_dish_strengths_reflect_pick_counts(spark, data):
    # The two strengths always sum to 2, so the tab's ratio of picks to total strength stays at 4 / 2
    # and each strength is (1 + picks) / 3.
    forms = [form(n, "aki", dish) for n, dish in enumerate("aaabx")]
    data.add(day_tabs=tab(1, {"a": 1, "b": 1}) + tab(2, {"c": 1}), order_forms=forms)
    assert collect_sorted_rows(dish_strengths(spark, data.path)) == [
        ("a", 3, pytest.approx(4 / 3)),
        ("b", 1, pytest.approx(2 / 3)),
        ("c", 0, 1),
    ]


def test_price_history_starts_new_validity_period_when_price_reverts(spark, data, out):
    tab_rows = [
        row
        for weekday, price in ((1, 400), (3, 400), (4, 450), (5, 400))
        for row in tab(weekday, {"a": price})
    ]
    dish_price_history(spark, data.add(day_tabs=tab_rows), output_dir=out)
    stored_df = spark.read.parquet(str(out / "price_history"))
    assert collect_sorted_rows(
        stored_df, "valid_from", "valid_to", "price", "previous_price", "days_offered"
    ) == [
        (day("05-01"), day("05-04"), 400, None, 2),
        (day("05-04"), day("05-05"), 450, 400, 1),
        (day("05-05"), None, 400, 450, 1),
    ]


def test_sheet_scan_stores_malformed_rows_with_nulls(spark, data, out):
    rows = sheet(
        1,
        make_dish_cells("05-01", "a", 450, "create"),
        ["2023/05/02", " b", "1,000"],
        [],
    )
    sheet_scan(spark, data.add(menu_sheets=rows), output_dir=out)
    stored_df = spark.read.parquet(str(out / "sheet_rows"))
    assert collect_sorted_rows(
        stored_df, "row_no", "cell_count", "menu_date", "name", "price", "create_due"
    ) == [
        (2, 10, day("05-01"), "a", 450, True),
        (3, 3, None, " b", None, None),
        (4, 0, None, None, None, None),
    ]


def test_computes_dish_popularity_rotation_and_price_quantiles(spark, data):
    forms = [form(n, f"user {n}", "a", "b") for n in range(5)] + [
        form(5, "eri", "c", "a"),
        form(6, "fu", "z", "y"),
    ]
    data.add(
        order_forms=forms,
        day_tabs=tab(1, {"a": 400, "c": 900})
        + tab(2, {"a": 400, "b": 500})
        + tab(5, {"a": 1}),
    )
    assert collect_sorted_rows(
        top_dishes(spark, data.path), "position", "dish", "share"
    ) == [
        (1, "a", 6 / 14),
        (2, "b", 5 / 14),
        (3, "c", 1 / 14),
    ]
    assert collect_sorted_rows(dish_pairs(spark, data.path)) == [
        ("a", "b", 5, pytest.approx(5 * 7 / (6 * 5)))
    ]
    assert collect_sorted_rows(dish_take_rate(spark, data.path)) == [
        (1, "a", 3, 1, 6, 6 / 12),
        (1, "b", 1, 0, 5, 5 / 6),
        (1, "c", 1, 0, 1, 1 / 6),
    ]
    gaps = collect_sorted_rows(
        dish_rotation(spark, data.path),
        "name",
        "shortest_gap",
        "median_gap",
        "longest_gap",
    )
    assert gaps == [("a", 1, 2.0, 3), ("b", None, None, None), ("c", None, None, None)]
    assert collect_sorted_rows(approx_price_quantiles(spark, data.path)) == [
        (1, "202305", 12, 400, 400, 500)
    ]


def test_computes_weekly_participation_retention_and_double_orders(spark, data):
    first_week_forms = [
        form(1, "aki", "a", week="04-17"),
        form(2, "ben", "a", week="04-17"),
        form(3, "", "a", week="04-17"),
    ]
    second_week_forms = [
        form(4, "aki", week="04-24", opt_in="なし"),
        form(5, "cho", "a", week="04-24"),
    ]
    resubmitted_forms = [form(6, "aki", "a", week="05-08")] * 2 + [
        form(7, "aki", "b", week="05-08")
    ]
    data.add(order_forms=first_week_forms + second_week_forms + resubmitted_forms)
    assert collect_sorted_rows(participation_trend(spark, data.path)) == [
        (1, day("04-17"), 2, 2, 1.0, None, 2.0),
        (1, day("04-24"), 2, 1, 0.5, -1, 1.5),
        (1, day("05-08"), 1, 1, 1.0, None, 4 / 3),
    ]
    assert collect_sorted_rows(diner_retention(spark, data.path)) == [
        (day("04-17"), day("04-17"), 2, 2, 1.0),
        (day("04-17"), day("05-08"), 2, 1, 0.5),
        (day("04-24"), day("04-24"), 1, 1, 1.0),
    ]
    assert collect_sorted_rows(double_orders(spark, data.path)) == [
        (1, "aki", day("05-08"), 1, 3, 2, 2, "b")
    ]


def test_detects_price_outliers_and_tab_drift(spark, data):
    prices = {1: 450, 2: 45, 3: 900, 4: 450, 5: 901}
    stale_row = (1, day("05-08"), 1, 2, day("05-01"), "a", 450)
    data.add(
        day_tabs=[
            stale_row,
            *(
                row
                for weekday, price in prices.items()
                for row in tab(weekday, {"a": price})
            ),
        ],
        menu_files=[make_sheet_file_row(1, "04-25")],
        menu_sheets=sheet(
            1, *(make_dish_cells(f"05-0{weekday}", "a", 450) for weekday in (1, 2, 4))
        ),
    )
    assert collect_sorted_rows(
        price_outliers(spark, data.path), "price", "median_price"
    ) == [(45, 450.0), (901, 450.0)]
    assert collect_sorted_rows(
        tab_drift_audit(spark, data.path), "weekday", "problem"
    ) == [
        (1, "wrong_date"),
        (2, "price_differs"),
        (3, "not_on_sheet"),
        (5, "not_on_sheet"),
    ]


def test_duplicate_scans_match_on_words_regardless_of_coordinates(spark, data):
    def make_scan_rows(file_id, texts, x):
        return make_word_rows(
            file_id, [(1, text, x, 0.5) for text in texts], step=file_id
        )

    data.add(
        ocr_words=make_scan_rows(2, ["a", "bc"], 0.1)
        + make_scan_rows(5, ["a", "bc"], 0.9)
        + make_scan_rows(1, ["ab", "c"], 0.1)
    )
    assert collect_sorted_rows(duplicate_scans(spark, data.path)) == [
        (1, 1, 1, 2),
        (2, 2, 2, 2),
        (5, 2, 2, 2),
    ]
