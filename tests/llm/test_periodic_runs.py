"""Test periodic run detection against a brute-force search over all periods and offsets. All texts are synthetic."""

import hashlib
import math
import random
import re
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealgrid.llm.periodic_runs import (
    GramIndex,
    find_runs,
    find_sequence_runs,
    summarize_runs,
)
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, prose, with_extra_columns


def brute_force_runs(words, min_words=12):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            start, *rest = positions
            span = words[start : start + len(rest) + 1 + period]
            if is_match and len(span) >= max(min_words, 2 * period):
                if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def expected_run_summary(doc_id, words):
    """Return the expected ``summarize_runs`` row for a tokenized document."""
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def found(symbols, min_words=12):
    return list(find_sequence_runs(np.array(symbols, np.int64), min_words))


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.builds(
        lambda a, repeats, b: a * repeats + b, inner, st.integers(1, 9), inner
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(NESTED_REPEATS, max_size=4), st.integers(2, 13))
def test_nested_repeats_match_brute_force(segments, min_words):
    symbols = [symbol for segment in segments for symbol in segment[:150]]
    assert found(symbols, min_words) == brute_force_runs(symbols, min_words)


@pytest.mark.parametrize("min_words", [2, 5])
def test_all_short_binary_sequences_match_brute_force(min_words):
    for symbols in product((0, 1), repeat=10):
        assert found(symbols, min_words) == brute_force_runs(symbols, min_words)


ADVERSARIAL_CASES = {
    "one word": lambda n: [0] * n,
    "one break": lambda n: [0] * (n // 2) + [1] + [0] * (n // 2),
    "out of step": lambda n: ([0, 1] * (n // 4) + [0]) * 2,
    "refrain": lambda n: [
        word for line in range(n // 8) for word in (*range(7), 7 + line)
    ],
    "fibonacci": fibonacci_word,
}


@pytest.mark.parametrize("shape", ADVERSARIAL_CASES)
def test_adversarial_inputs_match_brute_force_with_bounded_pair_count(
    shape, monkeypatch
):
    assert found(ADVERSARIAL_CASES[shape](500)) == brute_force_runs(
        ADVERSARIAL_CASES[shape](500)
    )

    original_pairs = GramIndex.pairs
    pair_counts = []
    size = 100_000

    def pairs_spy(index, lags):
        positions, distances = original_pairs(index, lags)
        pair_counts.append(len(positions))
        return positions, distances

    monkeypatch.setattr(GramIndex, "pairs", pairs_spy)
    found(ADVERSARIAL_CASES[shape](size))
    assert sum(pair_counts) < 2 * size * math.log2(size)


def test_summaries_match_brute_force(spark):
    rng = random.Random(3)

    def generate_text(seed):
        repeats = [
            prose(rng.randrange(4), rng.randint(1, 15)).split() * rng.randint(1, 13)
            for _ in range(seed % 4)
        ]
        words = [
            word for repeat in repeats for word in repeat[: rng.randint(1, 90)]
        ] * rng.randint(1, 2)
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t ", "\r\n", "\v\f"]) for word in words
        )

    texts = [generate_text(seed) for seed in range(200)]
    assert collect_sorted_rows(summarize_runs(documents(spark, texts))) == [
        expected_run_summary(n, split(text)) for n, text in enumerate(texts)
    ]


def test_collapsing_keeps_one_period_and_preserves_surrounding_text(spark):
    text = " Née\tà\n\n" + "buy it now " * 6 + "buy it\nThe end. "
    [row] = find_runs(documents(spark, [text])).collect()
    assert [tuple(run) for run in row.runs] == [(2, 13, 2)]
    assert row.collapsed == " Née\tà\n\nbuy it now\nThe end. "


def test_runs_do_not_cross_document_boundaries(spark):
    texts = ["a " * 11, "a " * 11, "a " * 12, "a " * 12, "a A " * 5 + "a a"]
    assert collect_sorted_rows(
        find_runs(documents(spark, texts).coalesce(1)), "doc_id", "runs"
    ) == [(n, [(0, 12, 1)] * (n in (2, 3))) for n in range(5)]


def test_handles_edge_case_rows(spark):
    prefix = prose(1, 100_000)
    docs = documents(spark, [None, "", " \n", f"{prefix} {prefix} x" + " x" * 300_000])
    docs = with_extra_columns(
        docs.union(docs.limit(1)), "runs", "collapsed", "_found", "longest", "start"
    )
    runs_df = find_runs(docs)
    assert (
        runs_df.columns == docs.columns
        and collect_sorted_rows(runs_df, "_found", "`a.b`") == [("extra", "extra")] * 5
    )
    assert collect_sorted_rows(runs_df, "doc_id", "runs", "collapsed") == [
        *[(0, [], None)] * 2,
        (1, [], ""),
        (2, [], " \n"),
        (3, [(0, 200_000, 100_000), (200_000, 300_001, 1)], f"{prefix} x"),
    ]
    assert collect_sorted_rows(summarize_runs(docs.filter("doc_id < 3"))) == [
        expected_run_summary(n, []) for n in (0, 0, 1, 2)
    ]
    assert summarize_runs(docs.limit(0)).collect() == []


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        summarize_runs(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
