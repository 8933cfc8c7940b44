"""Compare the ragged CSV reader with Python's csv module. The files and their stray quotes are synthetic."""

import csv
import io
import random
from collections import defaultdict
from pathlib import Path

import pytest

from mealgrid.plans.sheets.load import sheet_scan
from mealgrid.sources import ragged_csv
from mealgrid.sources.ragged_csv import read_ragged_csv
from tests.checks import get_physical_plan, collect_sorted_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    ',"',
    '",',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "丼",
    " ",
    "\\",
    '5" pizza',
]


def python_rows(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def has_unclosed_quote(text):
    return python_rows(f"{text}\nend")[-1] != ["end"]


def random_text(seed, num_fragments):
    text = "".join(random.Random(seed).choices(CSV_FRAGMENTS, k=num_fragments))
    return text + '"' * has_unclosed_quote(text)


def read(session, folder, texts, block_bytes):
    """Write each text to a CSV file and return its parsed rows in order, asserting contiguous row numbers."""
    session = session.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for file_index, text in enumerate(texts):
        (folder / f"{file_index}.csv").write_text(text, encoding="utf-8", newline="")
    rows_by_file = defaultdict(list)
    for file, row_no, cells in collect_sorted_rows(
        read_ragged_csv(session, folder), "file", "row_no", "cells"
    ):
        rows_by_file[int(Path(file).stem)].append(cells)
        assert row_no == len(rows_by_file[int(Path(file).stem)])
    return [rows_by_file[file_index] for file_index in range(len(texts))]


@pytest.mark.parametrize(
    ("files", "pieces", "block_bytes"),
    [(400, 30, 2**20), (3, 500, 23)],
    ids=["whole", "split"],
)
def test_rows_match_python_csv_module(spark, tmp_path, files, pieces, block_bytes):
    texts = [random_text(seed, pieces - seed % 30) for seed in range(files)]
    assert read(spark, tmp_path, texts, block_bytes) == list(map(python_rows, texts))


def test_lines_are_scanned_across_arrow_batches_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    text = random_text(5, 600)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    (tmp_path / "1.csv").write_text(text, encoding="utf-8", newline="")
    assert [
        cells
        for _, cells in collect_sorted_rows(
            read_ragged_csv(session, tmp_path), "row_no", "cells"
        )
    ] == python_rows(text)
    assert "Exchange" not in get_physical_plan(
        ragged_csv._scan_within_blocks(ragged_csv._read_lines(session, tmp_path, "*"))
    )


def test_cell_can_span_many_blocks_and_contain_many_quotes(spark, tmp_path):
    cells = ["note", 'line "x",\r\n' * 300, '"' * 50_000, "end"]
    with io.StringIO() as buffer:
        csv.writer(buffer).writerows([["a"], cells, ["b"]])
        assert read(spark, tmp_path, ["\ufeff" + buffer.getvalue()], 2_000) == [
            [["a"], cells, ["b"]]
        ]


@pytest.mark.parametrize("block_bytes", [5, 2**20])
def test_unclosed_quote_does_not_consume_following_rows(spark, tmp_path, block_bytes):
    texts = ['h\n"two\nlines","open,1\nb,""\n\nc,3\n', '"open']
    assert read(spark, tmp_path, texts, block_bytes) == [
        [["h"], ["two\nlines", '"open', "1"], ["b", ""], [], ["c", "3"]],
        [['"open']],
    ]


def test_sheet_scan_preserves_all_rows_despite_stray_quotes(setting, tmp_path):
    session, data_dir = setting
    names = ['5" pizza', "丼", '"a,\nb"', '12" sub', '"big" one', '"unclosed', "麺"]
    (tmp_path / "7.csv").write_text(
        "date,name,price\n" + "".join(f"2023-05-01,{name},450\n" for name in names)
    )
    expected_names = [
        '5" pizza',
        "丼",
        "a,\nb",
        '12" sub',
        "big one",
        '"unclosed',
        "麺",
    ]
    result_df = sheet_scan(session, data_dir, export_dir=tmp_path)
    assert collect_sorted_rows(result_df, "row_no", "name", "price") == [
        (row_no, name, 450) for row_no, name in enumerate(expected_names, 2)
    ]
