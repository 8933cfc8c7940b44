"""Builders for test input rows. All names, links and texts built here are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import count, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mealgrid.operators.schedule import FLAG_COLUMNS
from mealgrid.operators.sheets import SHEET_COLUMNS
from mealgrid.sources.layouts import build_layout_rows
from mealgrid.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

TWO_PAGE_CORNERS = {
    (field, week, weekday, slot): (page, x0, y0)
    for layout, field, page, week, weekday, slot, x0, y0, _, _ in build_layout_rows()
    if layout == "two_page"
}


class DataFolder:
    """An appendable test data directory, initialized with the built-in layouts and otherwise empty tables."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._numbers = count()
        self.add(
            **{name: [] for name in SCHEMAS} | {"layout_boxes": build_layout_rows()}
        )

    def add(self, **tables: list[tuple]) -> str:
        """Append one Parquet file to each named table and return the directory path."""
        for name, rows in tables.items():
            fields = (field.split() for field in SCHEMAS[name].split(","))
            schema = pa.schema(
                (column, ARROW_TYPES[data_type]) for column, data_type in fields
            )
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
            pq.write_table(table, table_dir / f"part-{next(self._numbers)}.parquet")
        return self.path


def day(text: str) -> date:
    """Parse ``MM-dd`` as a date in 2023."""
    return date.fromisoformat(f"2023-{text}")


def parse_timestamp(text: str) -> datetime:
    """Parse ``MM-dd`` with an optional time of day as a timestamp in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def form(
    form_id, user, *choices, site=1, week="05-01", opt_in="あり", saved="04-27 10:00"
):
    """Build an order form row with daily choices starting on Monday."""
    return (
        form_id,
        site,
        day(week),
        user,
        opt_in,
        *(*choices, *[None] * 5)[:5],
        parse_timestamp(saved),
    )


def tab(weekday, dishes, site=1, week="05-01"):
    """Build the rows of one day tab from a mapping of dish names to prices."""
    menu_date = day(week) + timedelta(days=weekday - 1)
    return [
        (site, day(week), weekday, row_no, menu_date, *dish)
        for row_no, dish in enumerate(dishes.items(), 2)
    ]


def make_sheet_file_row(file_id, created_at, site=1):
    """Build a file catalog row for a sheet."""
    return (file_id, site, "sheet", "202305", parse_timestamp(created_at))


def make_pdf_file_row(file_id, created_at, site=1, name="menu.pdf"):
    """Build a file catalog row for a PDF."""
    return (file_id, site, "pdf", name, parse_timestamp(created_at))


def make_dish_cells(menu_date, name, price, *flags):
    """Build the cells of a valid sheet row with the given flags set to true."""
    flag_values = ["TRUE" if flag in flags else "FALSE" for flag in FLAG_COLUMNS]
    return [
        str(day(menu_date)),
        name,
        str(price),
        str(day(menu_date).isoweekday()),
        *flag_values,
    ]


def sheet(file_id, *rows):
    """Build a sheet with a valid header followed by the given rows of cells."""
    return [
        (file_id, row_no, cells)
        for row_no, cells in enumerate([list(SHEET_COLUMNS), *rows], 1)
    ]


def make_menu_words(heading, dishes):
    """Build ``(page, text, x, y)`` tuples for a two-page menu from ``{(week_no, day_no, slot): (name, price)}``."""
    words = [(1, heading, 0.09, 0.15)]
    for position, (name, price) in sorted(dishes.items()):
        for field, text in (("name", name), ("price", str(price))):
            page, x, y = TWO_PAGE_CORNERS[field, *position]
            words.append((page, text, round(x + 0.009, 3), round(y + 0.015, 3)))
    return words


def make_word_rows(file_id, words, site=1, step=1):
    """Build word archive rows from ``(page, text, x, y)`` tuples in reading order."""
    return [
        (file_id, site, page, index * step, text, x, y, 0.012)
        for index, (page, text, x, y) in enumerate(words)
    ]


def make_ocr_body(words, **json_options):
    """Build the OCR service's JSON body from ``(page, text, x, y)`` tuples, with one response per page."""

    def make_word_annotation(text, x, y):
        vertices = [
            {"x": x, "y": y - 0.01},
            {"x": x + 0.02, "y": y - 0.01},
            {"x": x + 0.02, "y": y},
            {"x": x, "y": y},
        ]
        return {
            "symbols": [{"text": symbol} for symbol in text],
            "boundingBox": {"normalizedVertices": vertices},
        }

    responses = []
    for _, page_words in groupby(words, key=lambda word: word[0]):
        blocks = [
            {
                "paragraphs": [
                    {"words": [make_word_annotation(*word[1:]) for word in page_words]}
                ]
            }
        ]
        responses.append({"fullTextAnnotation": {"pages": [{"blocks": blocks}]}})
    return json.dumps({"responses": responses}, **json_options)


def make_delivery_row(file_id, body, site=1, finished="04-25 09:05"):
    """Build a row for one delivery of raw OCR output."""
    return (file_id, site, parse_timestamp(finished), body)
