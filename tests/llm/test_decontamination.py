"""Tests for benchmark decontamination, comparing Wu-Manber search with a brute-force sliding window."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mealgrid.llm.decontamination import Searcher, drop_contaminated, mark_contamination
from mealgrid.llm.queries import benchmark_overlap
from mealgrid.llm.words import ALPHANUMERIC, Words
from mealgrid.sources.literals import create_literal_df
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, prose, run_reference_sql, with_extra_columns

ITEM_SCHEMA = "item_id bigint, text string"
TEXTS = st.lists(st.lists(st.sampled_from("abc"), max_size=12), min_size=1, max_size=5)


def build_searcher(items, window_size):
    return Searcher.build(
        pa.table({"item_id": list(map(str, range(len(items)))), "text": items}),
        window_size,
    )


@given(TEXTS, TEXTS, st.integers(1, 5))
def test_search_matches_brute_force(items, texts, window_size):
    overlaps = (
        build_searcher(list(map(" ".join, items)), window_size)
        .overlaps(pa.array(map(" ".join, texts)))
        .to_pylist()
    )
    for words, overlap in zip(texts, overlaps, strict=True):
        expected_hits = {
            (str(item_id), text_start + offset)
            for item_id, item in enumerate(items)
            for length in [min(window_size, len(item))]
            for item_start in range(len(item) - length + 1)
            for text_start in range(len(words))
            if words[text_start : text_start + length]
            == item[item_start : item_start + length]
            for offset in range(length)
        }
        matched_positions = [
            pos
            for span in overlap["spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (overlap["n_words"], matched_positions) == (
            len(words),
            sorted({pos for _, pos in expected_hits}),
        )
        assert overlap["item_ids"] == sorted({item_id for item_id, _ in expected_hits})


def test_finds_passage_at_every_offset_and_skips_most_positions():
    item, filler = prose(1, 10), prose(2, 600).split()
    texts = pa.array(
        " ".join([*filler[:offset], item, *filler[offset:]]) for offset in range(600)
    )
    searcher = build_searcher([item], 10)
    assert searcher.overlaps(texts).field("spans").to_pylist() == [
        [{"start": offset, "end": offset + 10}] for offset in range(600)
    ]
    assert (
        len(searcher.tables[0].stops(Words.split(texts, ALPHANUMERIC).hashes())) < 1_000
    )


def test_sample_corpus_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_overlap(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(result_df) == run_reference_sql(
        sample_dir, "benchmark_overlap"
    )


@pytest.mark.parametrize(
    "bytes_per_scan", [10**6, 70], ids=["one scan", "several scans"]
)
def test_mark_contamination_handles_edge_cases(spark, bytes_per_scan):
    words = prose(1, 14).split()
    first = " ".join(words[:11])
    second = " ".join(words[3:])
    items = [
        (10, first),
        (9, second),
        (9, second),
        (None, "No Id"),
        (3, None),
        (4, "?!"),
        (5, "É"),
    ]
    texts = [None, "", ", ".join(words), "NO\nid", "é", f"{prose(2, 300_000)} {first}"]
    docs_df = with_extra_columns(
        documents(spark, texts), "overlap", "_digest", "item_id"
    )
    marked_df = mark_contamination(
        docs_df.union(docs_df),
        create_literal_df(spark, items, ITEM_SCHEMA),
        bytes_per_scan=bytes_per_scan,
    )
    expected = [
        (0, (0, [], [])),
        (1, (0, [], [])),
        (2, (14, [(0, 14)], ["10", "9"])),
        (3, (2, [(0, 2)], [])),
        (4, (1, [], [])),
        (5, (300_011, [(300_000, 300_011)], ["10"])),
    ]
    assert marked_df.columns == docs_df.columns
    assert collect_sorted_rows(marked_df, "doc_id", "overlap") == sorted(expected * 2)


def test_drop_contaminated_handles_empty_tables(spark):
    docs_df = with_extra_columns(documents(spark, ["a b", "c", None]), "_overlap")
    benchmark_df = create_literal_df(spark, [(1, "c")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "_overlap"
    ) == [(0, "extra"), (2, "extra")]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


@pytest.mark.parametrize(
    "bytes_per_scan", [10**6, 70], ids=["one scan", "several scans"]
)
def test_drop_contaminated_does_not_require_doc_id(strained_spark, bytes_per_scan):
    items = [(item_id, prose(item_id, 12)) for item_id in range(4)]
    docs_df = documents(
        strained_spark, [text for _, text in items] * 3 + ["clean"]
    ).select("text")
    benchmark_df = create_literal_df(
        strained_spark, items, "item_id bigint, text string"
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df, bytes_per_scan=bytes_per_scan)
    ) == [("clean",)]
