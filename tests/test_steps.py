"""Check each pipeline step, from upload to weekly message, against hand-computed results for one small office."""

import json

import pytest

from mealgrid.plans.orders import steps as orders
from mealgrid.plans.orders.totals import order_counts
from mealgrid.plans.scans import steps as scans
from mealgrid.plans.scans.pages import region_text
from mealgrid.plans.scans.uploads import recent_files
from mealgrid.plans.sheets import steps as sheets
from mealgrid.plans.sheets.calendars import weekly_flag_count
from tests import builders
from tests.builders import (
    DataFolder,
    day,
    make_delivery_row,
    make_dish_cells,
    form,
    make_pdf_file_row,
    sheet,
    make_sheet_file_row,
    tab,
)
from tests.checks import collect_sorted_rows

APRIL_SHEET = [
    make_dish_cells("04-26", "soba", 400),
    make_dish_cells("05-01", "curry", 450, "update_this_week"),
]
MAY_SHEET = [
    ["2023-05-01 00:00", "curry", "480", "1", "FALSE", "FALSE", "TRUE"],
    make_dish_cells("05-01", "bento", "1,000", "update_this_week"),
    make_dish_cells("05-03", "udon", 380, "is_holiday", "update_this_week"),
    ["2023/05/04", "ramen", "+600"],
    make_dish_cells("05-10", "udon", 390),
]


@pytest.fixture(scope="module")
def office(tmp_path_factory):
    rotated_vertices = [
        {"x": 0.25, "y": 0.5},
        {"x": 0.5, "y": 0.375},
        {"x": 0.625, "y": 0.625},
        {"x": 0.375, "y": 0.75},
    ]
    words = [
        {
            "symbols": [{"text": "弁"}, {}, {"text": "当"}],
            "boundingBox": {"normalizedVertices": rotated_vertices},
        },
        {
            "symbols": [{"text": "|"}],
            "boundingBox": {"normalizedVertices": [{"y": 1}, {"x": 0.5}]},
        },
        {},
    ]
    page = {"blocks": [{"paragraphs": [{"words": words}]}]}
    body = json.dumps({"responses": [{"fullTextAnnotation": {"pages": [{}, page]}}]})
    menu_words = builders.make_menu_words("5月1日", {(0, 2, 0): ("|丼|", "|500")})
    return DataFolder(tmp_path_factory.mktemp("office")).add(
        sites=[(1, None, None)],
        holidays=[(day("05-03"), None)] * 2,
        menu_files=[
            *(
                make_pdf_file_row(file_id, created_at)
                for file_id, created_at in (
                    (1, "04-25"),
                    (2, "04-20"),
                    (3, "04-19 23:59"),
                )
            ),
            *(
                make_sheet_file_row(file_id, created_at)
                for file_id, created_at in ((13, "03-13"), (14, "03-25"), (15, "04-25"))
            ),
        ],
        ocr_docs=[
            make_delivery_row(2, body),
            make_delivery_row(2, body),
            make_delivery_row(3, builders.make_ocr_body(menu_words), finished="12-05"),
        ],
        ocr_words=builders.make_word_rows(
            1, [(1, "表", 0.55, 0.1), (1, "献立", 0.4, 0.04), *menu_words]
        ),
        menu_sheets=sheet(14, *APRIL_SHEET) + sheet(15, *MAY_SHEET),
        day_tabs=tab(1, {"curry": 450, "bento": None}) + tab(2, {"soba": 400}),
        order_forms=[
            form(1, "aki", "curry", "", "udon"),
            form(2, "ben", "curry", "typo"),
            form(3, "cho", "bento", opt_in="なし"),
            form(4, "dai", "bento", opt_in="あり "),
        ],
    )


def example(job, columns, *expected_rows, where="true"):
    """Build a test case for a job. Expected rows are comma-separated strings with "2023-" omitted from dates."""
    return pytest.param(
        job, columns.split(), where, sorted(expected_rows), id=job.__name__
    )


EXAMPLES = [
    example(
        recent_files,
        "file_id recency is_used",
        "1,1,True",
        "2,2,False",
        "15,1,True",
        "14,2,True",
        "13,3,False",
    ),
    example(scans.latest_files, "file_id", "1", "14", "15"),
    example(
        scans.word_text, "word_seq text", "0,弁当", "1,|", "2,", where="file_id = 2"
    ),
    example(
        scans.word_anchor,
        "page word_seq left_bottom_x left_bottom_y box_height height",
        "2,0,0.25,0.75,0.375,0",
        "2,1,0.0,1.0,1.0,1",
        "2,2,None,None,None,None",
        where="file_id = 2",
    ),
    example(
        scans.header_date,
        "file_id heading start_date",
        "2,,None",
        "3,5月1日,2024-05-01",
    ),
    example(scans.region_filter, "region text", "title,表", "title,献立"),
    example(
        region_text,
        "region word_count text",
        "title,2,表献立",
        "first_day,0,",
        "footer,0,",
    ),
    example(scans.open_days, "week_no day_no probe_text", "0,2,|丼|"),
    example(scans.strip_rule, "field stripped_text", "name,丼|", "price,500"),
    example(
        scans.cells_to_rows,
        "slot name price_text",
        "0,丼|,500",
        "1,,",
        "2,,",
        "3,,",
        "4,,",
    ),
    example(scans.date_offsets, "menu_date lead_days", "05-03,6"),
    example(
        scans.monthly_csv_sink,
        "period price is_holiday create_due",
        "202305,500,True,True",
        where="slot = 0",
    ),
    example(
        sheets.parse_iso_date,
        "row_no menu_date",
        "2,05-01",
        "5,None",
        where="file_id = 15 AND row_no IN (2, 5)",
    ),
    example(
        sheets.parse_price, "price", "400", "450", "480", "None", "380", "600", "390"
    ),
    example(
        sheets.typed_menu,
        "name price weekday update_this_week report_next_week",
        "curry,480,1,True,None",
        "bento,None,1,True,False",
        "udon,380,3,True,False",
        "udon,390,3,False,False",
        where="file_id = 15",
    ),
    example(
        sheets.distinct_dates,
        "file_id menu_date",
        "14,04-26",
        "14,05-01",
        "15,05-01",
        "15,05-03",
        "15,05-10",
    ),
    example(
        sheets.week_parts,
        "weekday week_start",
        "3,04-24",
        "1,05-01",
        "1,05-01",
        "3,05-01",
        "3,05-08",
    ),
    example(
        sheets.period_key,
        "file_id first_date period",
        "14,04-26,202305",
        "15,05-01,202305",
    ),
    example(sheets.holiday_flag, "file_id menu_date", "15,05-03", where="is_holiday"),
    example(sheets.monthly_schedule, "file_id create_date", "14,None", "15,05-10"),
    example(
        sheets.menu_with_schedule,
        "name menu_date update_this_week report_next_week",
        "curry,05-01,True,True",
        "bento,05-01,True,True",
        "udon,05-03,False,False",
        "udon,05-10,False,True",
        where="file_id = 15",
    ),
    example(
        weekly_flag_count,
        "file_id week_start listed_days flagged_days verdict",
        "14,04-24,1,0,never",
        "14,05-01,1,1,once",
        "15,05-01,2,2,repeated",
        "15,05-08,1,0,never",
        where="operation = 'update_this_week'",
    ),
    example(
        sheets.union_menus,
        "file_id name",
        "14,soba",
        "14,curry",
        "15,curry",
        "15,bento",
        "15,udon",
        "15,udon",
    ),
    example(
        sheets.dedup_menu, "file_id row_no", "14,2", "14,3", "15,3", "15,4", "15,6"
    ),
    example(
        sheets.business_days,
        "name price",
        "soba,400",
        "curry,450",
        "bento,None",
        "udon,390",
    ),
    example(
        sheets.sort_by_date,
        "position price",
        "1,400",
        "2,None",
        "3,450",
        "4,380",
        "5,390",
    ),
    example(
        sheets.next_week_menu,
        "week_start name price",
        "05-01,curry,450",
        "05-01,bento,None",
    ),
    example(
        sheets.snapshot_overwrite,
        "name price",
        "soba,400",
        "curry,450",
        "bento,None",
        "udon,380",
        "udon,390",
    ),
    example(
        sheets.weekday_fanout, "weekday name", "1,curry", "1,bento", "3,soba", "3,udon"
    ),
    example(orders.opt_in_orders, "user_name", "aki", "ben"),
    example(
        orders.unpivot_orders,
        "weekday dish",
        "1,curry",
        "2,",
        "3,udon",
        "4,None",
        "5,None",
        where="form_id = 1",
    ),
    example(
        orders.nonblank_choices,
        "form_id weekday dish",
        "1,1,curry",
        "1,3,udon",
        "2,1,curry",
        "2,2,typo",
    ),
    example(
        orders.day_date_lookup,
        "form_column menu_date",
        "menu_day1,05-01",
        "menu_day2,05-02",
    ),
    example(
        orders.format_dates,
        "iso_text display_text",
        "05-01,2023年05月01日 (Mon)",
        "05-02,2023年05月02日 (Tue)",
    ),
    example(
        orders.order_dates,
        "menu_date",
        "05-01",
        "05-02",
        "None",
        "None",
        "None",
        where="form_id = 1",
    ),
    example(
        order_counts, "choice entries", "curry,2", ",1", "typo,1", "udon,1", "None,5"
    ),
    example(
        orders.priced_summary,
        "menu_date dish price portions",
        "05-01,curry,450,2",
        "05-02,typo,None,1",
    ),
    example(
        orders.report_lines,
        "line",
        "2023年05月01日 (Mon) curry 450 2個",
        "2023年05月02日 (Tue) typo 1個",
    ),
]


@pytest.mark.parametrize(("job", "columns", "where", "expected"), EXAMPLES)
def test_step_returns_expected_rows(spark, office, job, columns, where, expected):
    rows = collect_sorted_rows(job(spark, office).filter(where), *columns)
    assert (
        sorted(
            ",".join(str(cell).removeprefix("2023-") for cell in row) for row in rows
        )
        == expected
    )


def test_report_payload_is_built_when_channel_is_missing(spark, office):
    [(channel, payload)] = collect_sorted_rows(
        orders.report_payloads(spark, office), "channel", "payload"
    )
    assert channel is None
    assert [
        (block["type"], *block["text"].values()) for block in json.loads(payload)
    ] == [
        ("header", "plain_text", "来週のお弁当は下記の通りです:point_down:"),
        ("section", "mrkdwn", "2023年05月01日 (Mon) curry 450 2個"),
        ("section", "mrkdwn", "2023年05月02日 (Tue) typo 1個"),
    ]
