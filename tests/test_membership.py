"""Key sets answer exactly at any size, and the OCR bodies that they sift are not shuffled."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from mealgrid.operators import documents
from mealgrid.operators.membership import FILTER_BLOCKS_SETTING, BloomFilter, KeySet
from mealgrid.operators.skew import MAX_BROADCAST_ROWS_SETTING
from mealgrid.plans.operations.create import create_menu
from mealgrid.plans.scans import raw
from mealgrid.plans.scans.raw import flatten_words, ocr_json_scan
from mealgrid.plans.scans.steps import header_date, word_anchor, word_text
from mealgrid.sources.tables import Tables
from mealgrid.streaming.menus import incremental_ingest
from tests.builders import (
    DataFolder,
    make_delivery_row,
    make_ocr_body,
    make_pdf_file_row,
    make_menu_words,
)
from tests.checks import (
    assert_matches_spec,
    get_physical_plan,
    collect_sorted_rows,
    sum_scan_metric,
)


@pytest.fixture
def session(spark):
    """A session in which no key may be broadcast, and each stored file is a task of its own."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    return session


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """A stored file per core, with a new PDF, a repeat of the next one and of a hot one; and as many of old PDFs."""
    folder = DataFolder(tmp_path_factory.mktemp("archive"))
    cores = spark.sparkContext.defaultParallelism

    def scanned(file_id):
        return make_delivery_row(
            file_id,
            make_ocr_body(
                make_menu_words("5月1日", {(0, 0, 0): (f"dish {file_id}", 500)})
            ),
            site=file_id,
        )

    for number in range(1, cores + 1):
        folder.add(
            ocr_docs=[scanned(number), scanned(number + 1), scanned(0), scanned(0)]
        )
        folder.add(ocr_docs=[scanned(-number)])
    return folder.add(
        menu_files=[
            make_pdf_file_row(file_id, "04-25", site=file_id)
            for file_id in range(cores + 3)
        ]
    )


def test_a_filter_has_a_bounded_size_and_misses_no_key(session):
    bloom = BloomFilter.of(session.range(3_200), size=100, seed=0)
    hits = bloom.probe(session.range(100_000)).filter("_hit")
    assert bloom.blocks.count() == 100
    assert hits.filter("id < 3200").count() == 3_200 and hits.count() < 3_200 + 200


@pytest.mark.parametrize(
    ("blocks", "filters", "is_joined"),
    [(2**20, 1, False), (64, 2, False), (38, 3, False), (4, 3, True)],
)
def test_marks_are_exact_however_full_the_filters_are(
    session, blocks, filters, is_joined
):
    session.conf.set(FILTER_BLOCKS_SETTING, str(blocks))
    key = when(col("id") % 3 == 0, 0).when(col("id") > 10, col("id")).alias("key")
    listed = KeySet.of(
        session.range(-20, 60_000, 30).select(
            nullif("id", lit(-20)).cast("int").alias("key")
        )
    )
    marked = listed.mark(session.range(60_000).select("id", key), ["key"], "is_listed")

    assert collect_sorted_rows(marked, "id", "is_listed") == [
        (n, n > 10 and n % 30 == 10) for n in range(60_000)
    ]
    plan = get_physical_plan(marked)
    assert ("hashpartitioning" in plan) == is_joined
    assert plan.count("BroadcastHashJoin") == filters * (1 + is_joined)


@pytest.mark.parametrize(
    "job",
    [
        flatten_words,
        ocr_json_scan,
        word_text,
        word_anchor,
        header_date,
        create_menu,
        incremental_ingest,
    ],
    ids=lambda job: job.__name__,
)
def test_bodies_are_read_once_and_not_shuffled_when_no_key_may_be_broadcast(
    session, archive, monkeypatch, job
):
    plans = []

    def watched(step):
        return lambda bodies, *others: plans.append(
            get_physical_plan(bodies, "formatted")
        ) or step(bodies, *others)

    # Of the few PDFs that a menu is created from, some share a stored file.
    monkeypatch.setattr(
        documents, "has_few_splits", lambda scan: scan.rdd.getNumPartitions() < 2
    )
    monkeypatch.setattr(raw, "land_documents", watched(raw.land_documents))
    monkeypatch.setattr(
        documents, "parse_documents", watched(documents.parse_documents)
    )
    monkeypatch.setattr(
        "mealgrid.operators.extraction.parse_documents", documents.parse_documents
    )
    assert_matches_spec(job(session, archive).toArrow(), job.__name__, archive)

    assert "_block" in plans[0]
    for plan in plans:
        assert len(re.findall("ReadSchema: .*body", plan)) == 1
        assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job", [flatten_words, ocr_json_scan, create_menu], ids=lambda job: job.__name__
)
def test_overfull_filters_change_no_result(session, data, monkeypatch, job):
    monkeypatch.setattr(documents, "MOST_NAMED_FILES", 0)
    session.conf.set(FILTER_BLOCKS_SETTING, "1")
    body = make_ocr_body(make_menu_words("5月1日", {(0, 0, 0): ("丼", 500)}))
    data.add(
        ocr_docs=[make_delivery_row(number % 1_200, body) for number in range(1_800)],
        menu_files=[
            make_pdf_file_row(number, "04-25", site=number)
            for number in range(0, 1_300, 2)
        ],
    )
    assert_matches_spec(job(session, data.path).toArrow(), job.__name__, data.path)


def test_only_the_stored_files_that_hold_a_wanted_body_are_opened(session, archive):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    wanted = KeySet.of(session.createDataFrame([(-1,), (1,), (999,)], "file_id bigint"))
    found = documents.lookup_documents(wanted, Tables(session, archive).ocr_docs)
    assert sum_scan_metric(found, "numFiles", column="body") == 2
    assert [
        (file_id, body is None) for file_id, body in collect_sorted_rows(found)
    ] == [(-1, False), (1, False), (999, True)]
