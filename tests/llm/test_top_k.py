"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random
from operator import mul

import pytest

from mealgrid.llm.queries import nearest_vectors
from mealgrid.llm.top_k import quantize, top_k_search
from mealgrid.sources.literals import create_literal_df
from tests.checks import collect_sorted_rows
from tests.llm.corpus import run_reference_sql, with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "largest", [1, 1000, 500_000_000], ids=["mostly ties", "usual", "beyond doubles"]
)
def test_matches_brute_force_with_duplicate_vectors(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) if n % 3 else largest for _ in range(4)])
        for n in range(-50, 400)
    ]
    queries = create_literal_df(spark, rows[::20], VECTOR_SCHEMA)
    candidates = create_literal_df(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k_search(queries, candidates, 7, block_bytes=30_000)
    ) == list(brute_force_top_k(rows[::20], rows, 7))


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(nearest_vectors(spark, sample_dir)) == run_reference_sql(
        sample_dir, "nearest_vectors"
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[-0.0001, 0.5], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = create_literal_df(
        spark, enumerate(vectors), "vec_id int, x array<float>"
    ).select(quantize("x", 1024))
    assert [vector for (vector,) in quantized_df.collect()] == [
        [-1, 512],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows(strained_spark):
    valid_rows = [(1, [2, 1]), (2, []), (3, [0, 0]), (4, [-1] * 5_000)]
    rows = [*valid_rows, (1, [2, 1]), (None, [9, 9]), (5, None), (6, [9, None])]
    vectors = with_extra_columns(
        create_literal_df(strained_spark, rows, VECTOR_SCHEMA),
        "score",
        "rank",
        "query_id",
    )
    assert collect_sorted_rows(top_k_search(vectors, vectors, 10)) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )
    assert top_k_search(vectors.limit(0), vectors, 10).collect() == []
    assert top_k_search(vectors, vectors.limit(0), 10).collect() == []


def test_raises_on_score_overflow(spark):
    vectors = create_literal_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(OverflowError):
        top_k_search(vectors, vectors, 1)


@pytest.mark.parametrize(
    "vectors",
    [
        [[2_048_000_000, 0], [1024, 0], [0, 1024]],
        [[2**63 - 1, 0], [1, 1], [0, -(2**63)], [-1, 0]],
        [[2**40, 2**40], [2**40, 1 - 2**40], [3, 4]],
    ],
    ids=["one large vector", "the ends of a long", "products that cancel"],
)
def test_supports_large_components_when_scores_fit_in_int64(spark, vectors):
    rows = list(enumerate(vectors))
    df = create_literal_df(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(top_k_search(df, df, 2)) == list(
        brute_force_top_k(rows, rows, 2)
    )
