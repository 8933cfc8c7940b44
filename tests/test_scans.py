"""Tests for OCR parsing and menu extraction. The corrupted bodies and words are synthetic test data."""

from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from mealgrid.operators.documents import parse_documents
from mealgrid.operators.extraction import parse_delivered_scans, explode_dishes
from mealgrid.operators.layout import TWO_PAGE_LAYOUT, get_layout_boxes
from mealgrid.plans.scans.extract import (
    extract_menu,
    reextract_two_page,
    start_date_recovery,
    strict_menu_check,
)
from mealgrid.plans.scans.pages import region_join
from mealgrid.plans.scans.raw import flatten_words, ocr_json_scan
from mealgrid.plans.scans.repair import (
    calibrated_menu,
    layout_calibration,
    scan_consensus_menu,
)
from mealgrid.sources.layouts import builtin_layouts
from mealgrid.sources.literals import create_literal_df
from tests.builders import (
    day,
    make_delivery_row,
    make_ocr_body,
    make_pdf_file_row,
    make_menu_words,
    make_word_rows,
)
from tests.checks import collect_sorted_rows

ONE_DAY = {(0, 0, slot): (f"dish {slot}", 400 + slot) for slot in range(5)}

day_of_dishes = st.lists(
    st.tuples(st.text('弁当𠮷a "\\\n', min_size=1), st.integers(-32768, 32767)),
    min_size=5,
    max_size=5,
)
menus = st.dictionaries(
    st.sampled_from(list(product(range(5), range(5)))), day_of_dishes, min_size=3
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(menus)
def test_menu_round_trips_through_ocr_extraction(spark, menu):
    dishes = {
        (*position, slot): dish
        for position in menu
        for slot, dish in enumerate(menu[position])
    }
    documents_df = create_literal_df(
        spark,
        [(1, make_ocr_body(make_menu_words("5月1日", dishes)))],
        "file_id bigint, body string",
    )
    extracted_df = explode_dishes(
        parse_delivered_scans(
            documents_df, get_layout_boxes(builtin_layouts(spark), TWO_PAGE_LAYOUT)
        )
    )
    assert {
        (row.week_no, row.day_no, row.slot): (row.name, row.price)
        for row in extracted_df.collect()
    } == dishes


def test_parse_documents_requires_well_formed_json(spark):
    valid_body = make_ocr_body([(1, "丼", 0.5, 0.5)])
    malformed = [
        "",
        " ",
        valid_body[:-1],
        valid_body + "}",
        valid_body + "x",
        valid_body * 2,
        f"{valid_body},{valid_body}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        valid_body + suffix
        for suffix in (',{"_end":true}', ',{"_end":true}]}', '],"items":[{}')
    ]
    no_text = [
        "{}",
        "[]",
        "null",
        "5",
        '{"responses": 5}',
        '{"responses": [null, {}]}',
        '{"a": 1, "a": 2}',
    ]
    expected = {None: "missing", valid_body: "ok", f"\n{valid_body}\n": "ok"}
    expected |= dict.fromkeys(malformed, "broken") | dict.fromkeys(no_text, "no_text")
    parsed_df = parse_documents(
        create_literal_df(spark, [(body,) for body in expected], "body string")
    )
    assert dict(parsed_df.select("body", "status").collect()) == expected


def test_malformed_documents_are_quarantined_with_raw_text(spark, data, out):
    valid_body = make_ocr_body([(1, "丼", 0.5, 0.5)], indent=2)
    data.add(
        ocr_docs=[
            make_delivery_row(1, valid_body),
            make_delivery_row(2, valid_body[:-5]),
            make_delivery_row(2, valid_body[:-5]),
            make_delivery_row(3, ""),
        ]
    )
    ocr_json_scan(spark, data.path, output_dir=out)
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "broken_ocr")), "file_id", "raw_text"
    ) == [(2, valid_body[:-5]), (3, "")]


def test_reads_each_json_file_in_delivery_dir_as_one_document(spark, data, tmp_path):
    valid_body = make_ocr_body([(1, "丼", 0.5, 0.5), (2, "弁当", 0.5, 0.5)], indent=2)
    files = {
        "file_id=1/a.json": valid_body,
        "file_id=1/b.json": valid_body,
        "file_id=2/a.json": "{",
        "file_id=3/note.txt": "x",
    }
    for name, text in files.items():
        path = tmp_path / "deliveries" / "site_id=7" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    assert collect_sorted_rows(
        ocr_json_scan(spark, data.path, delivery_dir=tmp_path / "deliveries")
    ) == [
        (1, 7, 2, "ok", 2, 0, 2, 2),
        (2, 7, 1, "broken", None, None, None, None),
    ]


def test_region_join_matches_overlapping_boxes_using_stored_bounds(spark, data):
    words = [
        (1, "between slots", 0.03, 0.187),
        (1, "short of week 1", 0.03, 0.44),
        (1, "in week 1", 0.03, 0.455),
    ]
    data.add(
        ocr_words=make_word_rows(
            1, [*words, (1, "on the corner", 0.02, 0.16), (2, "on page 2", 0.03, 0.455)]
        )
    )
    assert collect_sorted_rows(
        region_join(spark, data.path).filter("field = 'name'"),
        "text",
        "week_no",
        "slot",
    ) == [
        ("between slots", 0, 0),
        ("between slots", 0, 1),
        ("in week 1", 1, 0),
        ("in week 1", 3, 0),
        ("on the corner", 0, 0),
    ]


def test_concatenates_words_in_reading_order_and_skips_days_with_empty_probe(
    spark, data
):
    data.add(
        ocr_words=make_word_rows(
            1,
            [
                (1, "弁当", 0.08, 0.175),
                (1, "唐揚", 0.03, 0.175),
                (1, "休業", 0.22, 0.223),
            ],
        )
    )
    dishes = collect_sorted_rows(
        extract_menu(spark, data.path), "day_no", "slot", "name", "menu_date"
    )
    assert dishes == [(0, slot, "" if slot else "弁当唐揚", None) for slot in range(5)]


def test_invalid_price_rejects_only_the_affected_menu(spark, data, out):
    invalid_dishes = ONE_DAY | {(0, 0, 3): ("dish 3", "45O")}
    data.add(
        menu_files=[make_pdf_file_row(1, "04-25"), make_pdf_file_row(2, "04-25")],
        ocr_words=make_word_rows(1, make_menu_words("5月1日", ONE_DAY))
        + make_word_rows(2, make_menu_words("5月1日", invalid_dishes)),
    )
    validation_df = strict_menu_check(spark, data.path, output_dir=out)
    assert collect_sorted_rows(validation_df) == [
        (1, 1, 0, True, True),
        (2, 1, 1, True, False),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(out / "accepted_menus")), "file_id")
        == [(1,)] * 5
    )
    [rejected_scan] = spark.read.parquet(str(out / "rejected_scans")).collect()
    assert [(dish.slot, dish.price_text) for dish in rejected_scan.unpriced_dishes] == [
        (3, "45O")
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable price '45O' in file 2"):
        extract_menu(spark, data.path, strict=True).collect()


def test_calibration_recovers_prices_from_shifted_scan(spark, data):
    shifted_words = [
        (page, text, x - 0.012, y + 0.011)
        for page, text, x, y in make_menu_words("5月1日", ONE_DAY)
    ]
    data.add(ocr_words=make_word_rows(1, shifted_words))
    assert collect_sorted_rows(extract_menu(spark, data.path), "price") == [(None,)] * 5
    assert collect_sorted_rows(
        calibrated_menu(spark, data.path), "name", "price"
    ) == list(ONE_DAY.values())


def test_calibration_extracts_all_scored_prices_and_preserves_heading(spark, data):
    # The smallest matching offset puts the prices exactly on their box boundaries and the heading outside its box.
    dish_words = [
        word
        for y in (0.436, 0.716)
        for word in [(1, "丼", 0.05, y + 0.01), (1, "500", 0.178, y)]
    ]
    data.add(
        menu_files=[make_pdf_file_row(1, "04-25")],
        ocr_words=make_word_rows(1, [(1, "5月1日", 0.135, 0.15), *dish_words]),
    )
    assert collect_sorted_rows(layout_calibration(spark, data.path)) == [
        (1, 12, 4, 0, 2)
    ]
    priced_df = calibrated_menu(spark, data.path).dropna(subset="price")
    assert collect_sorted_rows(priced_df, "menu_date", "price") == [
        (day("05-08"), 500),
        (day("05-15"), 500),
    ]


def test_flatten_words_deduplicates_and_preserves_reading_order(spark, data, out):
    body = make_ocr_body(
        [(1, "弁当", 0.5, 0.25), (1, "唐揚", 0.25, 0.25), (2, "500", 0.75, 0.5)]
    )
    flatten_words(
        spark,
        data.add(
            ocr_docs=[
                make_delivery_row(1, body),
                make_delivery_row(1, body),
                make_delivery_row(2, "{"),
            ]
        ),
        output_dir=out,
    )
    words_df = spark.read.parquet(str(out / "words"))
    stored_rows = collect_sorted_rows(
        words_df, "word_seq", "page", "text", "left_bottom_x", "left_bottom_y"
    )
    assert stored_rows == [
        (0, 1, "弁当", 0.5, 0.25),
        (1, 1, "唐揚", 0.25, 0.25),
        (2, 2, "500", 0.75, 0.5),
    ]


def test_reextraction_writes_all_dishes_and_returns_diff(spark, data, out):
    dishes = {(1, 0, 0): ("a", 400), (3, 0, 0): ("b", 500), (4, 1, 0): ("c", 600)}
    changes_df = reextract_two_page(
        spark,
        data.add(ocr_words=make_word_rows(1, make_menu_words("5月1日", dishes))),
        output_dir=out,
    )
    assert collect_sorted_rows(
        changes_df.filter("slot = 0"), "change", "old_name", "new_name"
    ) == [
        ("added", None, "c"),
        ("changed", "a", "b"),
    ]
    stored_df = spark.read.parquet(str(out / "reextracted_menus")).filter("name != ''")
    assert collect_sorted_rows(stored_df, "week_no", "name", "price") == [
        (1, "a", 400),
        (3, "b", 500),
        (4, "c", 600),
    ]


def test_scan_consensus_corrects_ocr_errors_and_fills_missing_pages(spark, data):
    scanned_dishes = [("丼", 500), ("井", 480), ("丼", "5O0")]
    for file_id, dish in enumerate(scanned_dishes):
        dishes = {(0, 0, 0): dish} | ({(4, 0, 0): ("麺", "?")} if file_id == 1 else {})
        data.add(
            ocr_words=make_word_rows(
                file_id,
                [(1, "献立表", 0.5, 0.07), *make_menu_words("5月1日", dishes)],
                site=file_id,
            )
        )
    data.add(
        ocr_words=make_word_rows(
            9, make_menu_words("5月1日", {(0, 0, 0): ("untitled", 1)})
        )
    )
    assert collect_sorted_rows(
        scan_consensus_menu(spark, data.path).filter("slot = 0")
    ) == [
        ("献立表", "5月1日", 0, 0, 0, 3, "丼", 2, 480, 1),
        ("献立表", "5月1日", 4, 0, 0, 1, "麺", 1, None, 0),
    ]


def test_recovers_start_date_from_daily_dates_when_heading_is_wrong_or_malformed(
    spark, data
):
    def make_scan_words(heading, *dates):
        positions = [(1, 0.28, 0.15), (1, 0.09, 0.43), (2, 0.09, 0.43)]
        date_words = [
            (page, text, x, y) for text, (page, x, y) in zip(dates, positions)
        ]
        return [*make_menu_words(heading, {(0, 1, 0): ("丼", 500)}), *date_words]

    scans = [
        make_scan_words("12月26日", "12月27日", "1月2日", "1月17日"),
        make_scan_words("12月28日", "12月27日", "1月2日", "1月16日"),
        make_scan_words("12月2b日", "2月30日", "1月2日"),
        make_scan_words("12月28日", "12月27日"),
        make_scan_words("?"),
        make_scan_words("12月26日"),
    ]
    word_rows = [
        row
        for file_id, words in enumerate(scans)
        for row in make_word_rows(file_id, words)
    ]
    data.add(
        ocr_words=word_rows,
        menu_files=[make_pdf_file_row(file_id, "01-03") for file_id in range(5)],
    )
    start_date = date(2022, 12, 26)
    assert collect_sorted_rows(start_date_recovery(spark, data.path)) == [
        (0, start_date, 3, 4, "confirmed"),
        (1, start_date, 3, 4, "corrected"),
        (2, start_date, 1, 1, "recovered"),
        (3, start_date, 1, 2, "corrected"),
        (4, None, 0, 0, "undated"),
        (5, None, 0, 0, "undated"),
    ]
    dishes_df = extract_menu(
        spark, data.path, layout=TWO_PAGE_LAYOUT, recover_dates=True
    ).filter("slot = 0")
    assert (
        collect_sorted_rows(dishes_df, "menu_date")
        == [(None,)] * 2 + [(date(2022, 12, 27),)] * 4
    )
