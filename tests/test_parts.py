"""Tests for OCR output split into multiple files per PDF. The failed and truncated parts are synthetic."""

import json
import random

from mealgrid.operators.documents import flatten_documents
from mealgrid.operators.parts import assemble_documents
from mealgrid.plans.operations.create import create_menu
from mealgrid.plans.scans.assembly import assemble_menus
from mealgrid.plans.scans.raw import ocr_json_scan
from mealgrid.sources.ocr_files import read_delivery_folder
from mealgrid.sources.tables import Tables
from tests.builders import (
    day,
    make_delivery_row,
    make_ocr_body,
    make_pdf_file_row,
    make_menu_words,
)
from tests.checks import collect_sorted_rows

MENU = make_ocr_body(
    make_menu_words("5月1日", {(0, 0, 0): ("カレー", 480), (3, 1, 0): ("丼", 500)})
)
FIRST, SECOND = json.loads(MENU)["responses"]
ERROR_RESPONSE = {"error": {"code": 13}}


def write_ocr_files(folder, files):
    """Write each file from a list of OCR responses or a raw string, and return the folder."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        text = (
            content
            if isinstance(content, str)
            else json.dumps({"responses": content}, indent=1)
        )
        (folder / name).write_text(text)
    return folder


def test_split_and_overlapping_parts_yield_same_words_as_whole_document(
    setting, data, tmp_path
):
    session = setting[0]
    rng = random.Random(1)
    files = {}
    whole_docs = []

    def make_random_response():
        words = [
            (page, f"w{rng.random()}", rng.random(), 0.5)
            for page in (1, 1, 2)[: rng.randint(0, 3)]
        ]
        pages = [
            response["fullTextAnnotation"]["pages"][0]
            for response in json.loads(make_ocr_body(words))["responses"]
        ]
        return rng.choice(
            [
                ERROR_RESPONSE,
                *[{"fullTextAnnotation": {"pages": pages + [{}] * rng.randint(0, 1)}}]
                * 4,
            ]
        )

    for file_id in range(6):
        responses = [make_random_response() for _ in range(12)]
        whole_docs.append(
            make_delivery_row(file_id, json.dumps({"responses": responses}))
        )
        for part_size in rng.sample([1, 2, 5], 2):
            for start in range(0, 12, part_size):
                files[
                    f"file_id={file_id}/output-{start + 1}-to-{start + part_size}.json"
                ] = responses[start : start + part_size]

    assembly = assemble_documents(
        read_delivery_folder(session, write_ocr_files(tmp_path / "parts", files))
    )
    expected_df = flatten_documents(
        Tables(session, data.add(ocr_docs=whole_docs)).ocr_docs
    ).drop("site_id")
    assert collect_sorted_rows(
        assembly.words, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(assembly.documents()) == [
        (file_id, 12, 0, 0, "ok") for file_id in range(6)
    ]


def test_failed_unreadable_and_missing_parts_affect_only_their_own_document(
    spark, data, tmp_path, out
):
    files = {
        **{
            f"file_id=1/part={part_no}/a.json": [ERROR_RESPONSE]
            for part_no in range(1, 9)
        },
        "file_id=1/part=9/a.json": [FIRST],
        "file_id=1/part=9/again.json": [FIRST],
        "file_id=1/part=10/a.json": [SECOND],
        "file_id=2/output-1-to-2.json": [FIRST, ERROR_RESPONSE],
        "file_id=2/part=2/cut.json": MENU[:50],
        "file_id=2/part=2/retry.json": [SECOND],
        "file_id=3/part=1/a.json": [FIRST],
        "file_id=3/part=2/cut.json": MENU[:50],
        "file_id=4/part=2/a.json": [SECOND],
        "file_id=5/whole.json": MENU,
        "notes.json": "{}",
    }
    data.add(
        ocr_docs=[
            make_delivery_row(file_id, None, site=7) for file_id in (1, 1, 2, 3, 4)
        ]
    )
    menus = assemble_menus(
        spark, write_ocr_files(tmp_path / "parts", files), data.path, output_dir=out
    )
    assert collect_sorted_rows(
        menus.filter("slot = 0"),
        "file_id",
        "site_id",
        "parts",
        "menu_date",
        "name",
        "price",
    ) == [
        (1, 7, 10, day("05-01"), "カレー", 480),
        (1, 7, 10, day("05-23"), "丼", 500),
        (2, 7, 2, day("05-01"), "カレー", 480),
        (2, 7, 2, day("05-23"), "丼", 500),
        (3, 7, 2, day("05-01"), "カレー", 480),
        (4, 7, 1, None, "丼", 500),
        (5, None, 2, None, "カレー", 480),
        (5, None, 2, None, "丼", 500),
    ]
    assert spark.read.parquet(str(out / "assembled_menus")).count() == 40
    incomplete_df = spark.read.parquet(str(out / "incomplete_documents"))
    assert collect_sorted_rows(incomplete_df) == [
        (3, 2, 1, 0, "broken"),
        (4, 1, 0, 1, "incomplete"),
    ]


def test_create_menu_and_json_scan_treat_additional_files_as_parts_not_duplicates(
    setting, data, tmp_path, out
):
    session, _ = setting
    files = {
        "site_id=1/file_id=1/output-1-to-1.json": [FIRST],
        "site_id=1/file_id=1/output-2-to-2.json": [SECOND],
        "site_id=1/file_id=1/output-2-to-2 (1).json": [SECOND],
        "site_id=2/file_id=2/output-1-to-1.json": [FIRST],
        "site_id=2/file_id=2/output-2-to-2.json": "{",
        "site_id=3/file_id=3/output-2-to-2.json": [SECOND],
    }
    options = {
        "delivery_dir": write_ocr_files(tmp_path / "parts", files),
        "output_dir": out,
    }
    data.add(
        menu_files=[
            make_pdf_file_row(file_id, "04-25", site=file_id)
            for file_id in (1, 2, 3, 4)
        ]
    )

    menu = create_menu(session, data.path, layout="two_page", **options).filter(
        "slot = 0"
    )
    assert collect_sorted_rows(menu, "site_id", "menu_date", "name") == [
        (1, day("05-01"), "カレー"),
        (1, day("05-23"), "丼"),
    ]
    rejected_df = session.read.parquet(str(out / "rejected_pdfs"))
    assert collect_sorted_rows(rejected_df, "file_id", "reason") == [
        (2, "broken"),
        (3, "incomplete"),
        (4, "missing"),
    ]
    assert collect_sorted_rows(ocr_json_scan(session, data.path, **options)) == [
        (1, 1, 2, "ok", 2, 0, 2, 5),
        (2, 2, 1, "broken", None, None, None, None),
        (3, 3, 1, "ok", 1, 0, 1, 2),
    ]


def test_parts_with_embedded_ids_can_share_a_folder(spark, data, tmp_path):
    def make_part_json(file_id, part, response):
        return json.dumps(
            {"file_id": file_id, "part": part, "responses": [response]}, indent=1
        )

    files = {
        "a.json": make_part_json(1, 2, SECOND),
        "b.json": make_part_json(1, 1, FIRST),
        "again.json": make_part_json(1, 2, SECOND),
        "cut.json": make_part_json(1, 3, SECOND)[:80],
        "unlabelled.json": [FIRST],
        "file_id=2/a.json": make_part_json(9, 9, FIRST),
    }
    menus = assemble_menus(
        spark, write_ocr_files(tmp_path / "parts", files), data.path
    ).filter("name != ''")
    assert collect_sorted_rows(menus, "file_id", "parts", "name") == [
        (1, 3, "カレー"),
        (1, 3, "丼"),
        (2, 1, "カレー"),
    ]
