"""Generate random tables that satisfy their key constraints but are otherwise full of edge cases.

All data, including the deliberately corrupted text and JSON, is synthetic.
"""

import json
from datetime import datetime, time, timedelta
from itertools import product
from random import Random

from mealgrid.operators.sheets import SHEET_COLUMNS
from tests.builders import (
    day,
    parse_timestamp,
    make_ocr_body,
    make_menu_words,
    make_word_rows,
)

SITES = [1, 1, 1, 2, 3, 4, -5]
DISHES = [
    "日替わり弁当",
    "チキンカレー弁当",
    "さば味噌煮セット",
    "Beef Stew",
    "𠮷野家風牛丼",
    "ｶﾚｰ",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "日替わり弁",
    "日替り弁当 ",
    "beefstew",
    "チキンカレ一弁当",
    'a,"b"\r\nc\\',
    "丼",
]
EDGE_CASE_PRICES = [
    "",
    "1,000",
    "４８０",
    "4.5",
    " 450",
    "450\n",
    "+450",
    "-5",
    "32768",
    "-32768",
    "007",
    "45O",
]
EDGE_CASE_DATES = [
    "",
    "2023-02-30",
    "2023-5-1",
    "2023/05/01",
    " 2023-05-01",
    "2023-05-01T09",
    "2023-05-01　",
    None,
]
TITLES = ["献立表", "献立表", "5月献立表", ""]
HEADINGS = [
    "5月1日",
    "05月01日",
    "4月27日",
    "4月24日",
    "12月25日",
    "2月29日",
    "５月1日",
    "5月1日|",
    "13月1日",
]

# Timestamps at and around the lookback window boundaries, plus one in New York's DST gap.
CREATION_TIMES = [
    "02-28 23:59:59",
    "03-01",
    "03-12 02:30",
    "03-12 23:59:59.999999",
    "03-13",
    "04-19",
    "04-20",
    "04-25 09:00",
    "04-27 23:59:59.999999",
    "04-28",
    "12-20",
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every table except the layouts."""
    rng = Random(seed)
    tables = {
        "sites": [
            (1, "meals", 'https://a.invalid/?q="1"'),
            (2, None, "https://b.invalid/"),
            (3, "", None),
            (4, "meals", ""),
            (9, "idle", "https://c.invalid/"),
        ],
        "holidays": [
            (day(text), None)
            for text in ("04-24", "04-29", "05-03", "05-04", "05-04", "05-05")
        ],
        "menu_files": _generate_catalog_rows(rng),
        "ocr_docs": _generate_delivery_rows(rng),
        "ocr_words": _generate_word_rows(rng),
        "menu_sheets": [
            row
            for file_id in range(99, 128)
            for row in _generate_sheet_rows(rng, file_id)
        ],
        "day_tabs": _tabs(rng),
        "order_forms": _generate_form_rows(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_inject_edge_case(rng, value, edge_cases, keep_probability=0.85):
    return value if rng.random() < keep_probability else rng.choice(edge_cases)


def _name(rng):
    return _maybe_inject_edge_case(rng, rng.choice(DISHES), EDGE_CASE_NAMES)


def _generate_price_text(rng):
    return _maybe_inject_edge_case(
        rng, rng.choice(["450", "480", "500"]), EDGE_CASE_PRICES
    )


def _generate_catalog_rows(rng):
    edge_case_filenames = ["a.PDF", "a.pdf (1)", "photo.jpg"]
    files = [
        (
            file_id,
            "pdf",
            _maybe_inject_edge_case(rng, "a.pdf", edge_case_filenames, 0.7),
        )
        for file_id in range(1, 41)
    ]
    files += [(file_id, "sheet", "202305") for file_id in range(100, 130)]
    return [
        (
            file_id,
            rng.choice(SITES),
            *folder_and_name,
            parse_timestamp(rng.choice(CREATION_TIMES)),
        )
        for file_id, *folder_and_name in files
    ]


def _scan(rng):
    day_positions = rng.sample(
        list(product(range(5), range(5))), rng.choice([0, 1, 6, 12])
    )
    is_clean = rng.random() < 0.3
    dishes = {
        (*position, slot): (
            _name(rng) or "",
            (
                500
                if is_clean
                else _maybe_inject_edge_case(rng, "", ["|", "||"])
                + _generate_price_text(rng)
            ),
        )
        for position in day_positions
        for slot in range(5)
        if is_clean or rng.random() < 0.9
    }
    dx, dy, tilt = _maybe_inject_edge_case(
        rng, (0, 0, 0), [(0.012, 0, 0), (-0.01, 0.011, 0), (0, 0, 0.02)], 0.7
    )
    words = [
        (page, text, round(x + dx, 3), round(y + dy + tilt * x, 3))
        for page, text, x, y in make_menu_words(
            rng.choice(HEADINGS[: 4 if is_clean else None]), dishes
        )
    ]
    noise_words = [
        (1, "|", 0.03, 0.187),
        (1, "edge", 0.03, 0.44),
        (1, "端", 0.02, 0.16),
    ]
    noise_words += [(1, "7", 1.5, -0.2), (3, "注", 0, 1)]
    return sorted(words + rng.sample(noise_words, 2), key=lambda word: word[0])


def _generate_word_rows(rng):
    scans = {
        file_id: [(1, TITLES[file_id % 4], 0.5, 0.07), *_scan(rng)]
        for file_id in range(0, 14)
    }
    scans |= {
        14: scans[1],
        15: [(1, "ab", 0.5, 0.05), (1, "c", 0.4, 0.1)],
        16: [(1, "a", 0.5, 0.5), (1, "bc", 0, 0)],
    }
    return [
        row
        for file_id, words in scans.items()
        for row in make_word_rows(
            file_id, words, rng.choice(SITES), step=1 + file_id % 3
        )
    ]


def _generate_delivery_rows(rng):
    sparse_words = [
        {},
        {
            "symbols": [{}, {"text": "x"}],
            "boundingBox": {"normalizedVertices": [{"y": 1}, {"x": 0.2}]},
        },
    ]
    sparse_pages = [{}, {"blocks": [{}, {"paragraphs": [{}, {"words": sparse_words}]}]}]
    annotated_responses = [
        {"fullTextAnnotation": annotation}
        for annotation in ({}, {"pages": sparse_pages})
    ]
    sparse_payload = {"responses": [{"error": {"code": 13}}, *annotated_responses]}
    valid_body = make_ocr_body(_scan(rng))
    bodies = [
        None,
        "",
        valid_body[:-7],
        valid_body + " x",
        "{}",
        '{"responses": []}',
        json.dumps(sparse_payload),
    ]
    bodies += [
        make_ocr_body(
            _scan(rng), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        for _ in range(20)
    ]
    delays = [timedelta(seconds=seconds) for seconds in (-0.5, 420, 420.9, 421, 90_000)]
    rows = [
        (
            file_id,
            rng.choice(SITES),
            parse_timestamp(rng.choice(CREATION_TIMES)) + rng.choice(delays),
            body,
        )
        for file_id, body in enumerate(bodies, 16)
    ]
    return rows + rng.choices(rows, k=8)


def _generate_sheet_rows(rng, file_id):
    start_date = day("04-17") + timedelta(weeks=rng.choice([0, 1, 1, 1, 3, 6]))
    offsets = (
        []
        if file_id % 10 == 0
        else {(day("04-27") - start_date).days % 14, *rng.sample(range(19), 7)}
    )
    rows = [
        _maybe_inject_edge_case(rng, list(SHEET_COLUMNS), [[], ["2023-04-27", "値段"]])
    ]
    for menu_date in (start_date + timedelta(days=offset) for offset in offsets):
        for _ in range(rng.randint(1, 3)):
            date_text = _maybe_inject_edge_case(
                rng,
                f"{menu_date}{_maybe_inject_edge_case(rng, '', [' 00:00:00', chr(9), chr(10)])}",
                EDGE_CASE_DATES,
                0.93,
            )
            weekday = _maybe_inject_edge_case(
                rng, str(menu_date.isoweekday()), ["0", "6", "01", "", "2"]
            )
            flags = [
                _maybe_inject_edge_case(
                    rng, rng.choice(["TRUE", "FALSE"]), ["true", "", None]
                )
                for _ in range(6)
            ]
            cells = [
                date_text,
                _name(rng),
                _generate_price_text(rng),
                weekday,
                *flags,
                "note",
            ]
            rows.append(cells[: _maybe_inject_edge_case(rng, 10, [0, 1, 3, 7, 11])])
    return [(file_id, row_no, cells) for row_no, cells in enumerate(rows, 1)]


def _tabs(rng):
    rows = []
    for site, week, weekday in product(
        sorted(set(SITES)), ["02-27", "03-13", "03-27", "04-17", "04-24"], range(1, 6)
    ):
        names = (
            DISHES[:5]
            if (week, site) in {("02-27", 1), ("02-27", 2), ("03-13", 2), ("03-13", 4)}
            else []
        )
        names = names or [_name(rng) for _ in range(rng.choice([0, 2, 3, 4]))]
        offset_days = _maybe_inject_edge_case(rng, 0, [-7, 1, -1])
        for row_no, name in enumerate(names, rng.choice([2, 3])):
            menu_date = day(week) + timedelta(
                days=weekday - 1 + _maybe_inject_edge_case(rng, offset_days, [30], 0.97)
            )
            price = _maybe_inject_edge_case(
                rng, rng.choice([450, 450, 480]), [None, 0, 45, 4500, 32767]
            )
            rows.append((site, day(week), weekday, row_no, menu_date, name, price))
    return rows


def _generate_form_rows(rng):
    weeks = [
        "02-27",
        "03-06",
        "03-13",
        "03-27",
        "04-17",
        "04-24",
        "04-25",
        "05-01",
        "05-01",
        "05-08",
    ]
    hours_from_deadline = [-15, -15, -12, -0.001, 0, 50.5]
    rows = []
    for form_id in range(400):
        week = day(rng.choice(weeks))
        saved_at = datetime.combine(week, time()) + timedelta(
            days=-3, hours=rng.choice(hours_from_deadline)
        )
        user = _maybe_inject_edge_case(
            rng, rng.choice(["aki", "ben", "cho", "dai"]), [None, "", "AKI", " "]
        )
        opt_in = _maybe_inject_edge_case(
            rng, "あり", ["なし", "なし", "あり ", "", None], 0.75
        )
        choices = [
            _maybe_inject_edge_case(rng, _name(rng), [None, ""], 0.7) for _ in range(5)
        ]
        rows.append(
            (form_id, rng.choice([*SITES, 8]), week, user, opt_in, *choices, saved_at)
        )
    return rows + rng.choices(rows, k=30) + [rows[0]] * 25
