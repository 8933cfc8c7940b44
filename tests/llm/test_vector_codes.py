"""Test product quantization against a reference Lloyd's algorithm that uses arbitrary-precision Python integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import AnalysisException
from pyspark.sql.functions import asc_nulls_last

from mealgrid.llm import vector_codes
from mealgrid.llm.queries import compressed_vectors
from mealgrid.llm.vector_codes import (
    Codebooks,
    nearest_entries,
    read_compressed,
    train_codebooks,
    write_compressed,
)
from mealgrid.sources.literals import create_literal_df
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import run_reference_sql, with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right, strict=True))


def brute_force_quantize(vectors, parts=4, entries=256, passes=4):
    """Return the codebooks and each vector's code and reconstruction error. ``vectors`` must be sorted by ID."""

    def find_nearest(subvector, codebook):
        return min(
            (distance(subvector, centroid), index)
            for index, centroid in enumerate(codebook)
        )

    subvector_dim = math.ceil(max(map(len, vectors)) / parts)
    codebooks, assignments = [], []
    for part in range(parts):
        subvectors = [
            (vector + [0] * parts * subvector_dim)[
                part * subvector_dim : (part + 1) * subvector_dim
            ]
            for vector in vectors
        ]
        codebook = subvectors[:entries]
        for _ in range(passes):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]


def run_quantization(df, **train_kwargs):
    codebooks = train_codebooks(df, **train_kwargs)
    encoded_df = df.select(
        "vec_id", "vector", codebooks.encode("vector").alias("packed")
    )
    encoded_df = encoded_df.orderBy(asc_nulls_last("vec_id"), "vector")
    return codebooks.entries.tolist(), [
        row.packed and tuple(row.packed) for row in encoded_df.collect()
    ]


@given(st.sampled_from([3, 15_000, 40_000, 2**31, 2**63 - 1]), st.data())
def test_nearest_entry_distances_are_exact_at_any_magnitude(bound, data):
    subvectors, centroids = (
        data.draw(arrays(np.int64, (n, 3), elements=st.integers(-bound, bound)))
        for n in (9, 4)
    )
    distances = [
        [distance(subvector, centroid) for centroid in centroids.tolist()]
        for subvector in subvectors.tolist()
    ]
    assert list(zip(*nearest_entries(subvectors, centroids))) == [
        (row.index(min(row)), min(row)) for row in distances
    ]


@pytest.mark.parametrize("bound", [2, 500], ids=["ties", "spread"])
def test_codes_match_brute_force_regardless_of_partitioning_and_block_size(
    spark, monkeypatch, bound
):
    rng = random.Random(bound)
    vectors = [[rng.randint(-bound, bound) for _ in range(8)] for _ in range(200)] + [
        [1] * 8
    ] * 100
    df = create_literal_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    expected = brute_force_quantize(vectors, entries=16)
    assert run_quantization(df.coalesce(1), entries=16) == expected
    monkeypatch.setattr(vector_codes, "BLOCK_NUMBERS", 300)
    assert run_quantization(df.repartition(5), entries=16) == expected


def test_means_round_down_and_empty_clusters_keep_their_centroid(spark):
    df = create_literal_df(spark, enumerate([[-1], [-1], [-2]]), VECTOR_SCHEMA)
    codebooks, encoded = run_quantization(df, parts=1, entries=2, passes=1)
    assert codebooks == [[[-2], [-1]]]
    assert encoded == [(b"\1", 0), (b"\1", 0), (b"\0", 0)]


def test_error_equals_reconstruction_distance_and_plan_has_no_shuffle(spark):
    rng = random.Random(1)
    df = create_literal_df(
        spark,
        [(n, [rng.randint(-99, 99) for _ in range(12)]) for n in range(80)],
        VECTOR_SCHEMA,
    )
    codebooks = train_codebooks(df, parts=3, entries=8)
    encoded_df = df.withColumn("packed", codebooks.encode("vector"))
    decoded_df = encoded_df.select(
        "vector", codebooks.decode("packed.code"), "packed.error"
    )
    assert all(
        distance(vector, decoded) == error
        for vector, decoded, error in decoded_df.collect()
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_codes_decode_to_null(spark):
    codes = [b"\1\0", None, b"", b"\0", b"\0\2", b"\0\0\0", b"\0\1"]
    df = create_literal_df(
        spark, enumerate(codes), "vec_id bigint, code binary"
    ).coalesce(1)
    decoded_df = df.select(
        "vec_id",
        Codebooks(np.arange(8).reshape(2, 2, 2)).decode("code").alias("vector"),
    )
    assert [vector for _, vector in collect_sorted_rows(decoded_df)] == [
        [2, 3, 4, 5],
        *[None] * 5,
        [0, 1, 6, 7],
    ]


def test_compressed_round_trip_returns_nearest_centroids_and_preserves_columns(
    spark, tmp_path
):
    rng = random.Random(6)
    vectors = [[rng.randint(-99, 99) for _ in range(8)] for _ in range(60)]
    df = with_extra_columns(
        create_literal_df(spark, enumerate([*vectors, None, [1, None]]), VECTOR_SCHEMA),
        "code",
        "shape",
    )
    write_compressed(df, train_codebooks(df, entries=8), str(tmp_path))

    codebooks, encoded = brute_force_quantize(vectors, entries=8)
    expected_vectors = [
        [x for codebook, index in zip(codebooks, code) for x in codebook[index]]
        for code, _ in encoded
    ]
    decoded_df = read_compressed(spark, str(tmp_path))
    assert decoded_df.columns == df.columns
    assert collect_sorted_rows(decoded_df, "vec_id", "vector") == list(
        enumerate([*expected_vectors, None, None])
    )

    empty_df = df.limit(0)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_compressed(empty_df, train_codebooks(empty_df), str(tmp_path))
    write_compressed(empty_df, train_codebooks(empty_df), str(tmp_path / "empty"))
    assert read_compressed(spark, str(tmp_path / "empty")).collect() == []


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, []),
        (2, [5, 5, 5, 5, 5]),
        (2, [7]),
        (3, [1, 2]),
        (3, [1, 2]),
        (4, [*range(3_001)]),
        (None, [9, 9]),
    ]
    df = with_extra_columns(
        create_literal_df(
            spark, [(-2, None), (-1, [1, None]), *valid_rows], VECTOR_SCHEMA
        ),
        "code",
        "error",
        "total",
    )
    codebooks, encoded = brute_force_quantize(
        [vector for _, vector in valid_rows], entries=3
    )
    assert run_quantization(df, entries=3) == (codebooks, [None, None, *encoded])
    assert run_quantization(df.limit(0)) == ([[]] * 4, [])
    assert run_quantization(df.filter("vec_id = 1")) == ([[[]]] * 4, [(bytes(4), 0)])
    with pytest.raises(ValueError):
        train_codebooks(df, entries=257)


def test_large_components_get_exact_codes_and_error_is_null_only_on_overflow(spark):
    vectors = [
        [0, 0],
        [2**62, -(2**62)],
        [2**62, 2**62],
        [2**62 + 1, -(2**62)],
        [2**62 + 5, -(2**62)],
    ]
    codebooks, encoded = brute_force_quantize(vectors, parts=1, entries=2)
    expected = [(code, error if error < 2**63 else None) for code, error in encoded]
    assert {error is None for _, error in expected} == {True, False}
    assert run_quantization(
        create_literal_df(spark, enumerate(vectors), VECTOR_SCHEMA), parts=1, entries=2
    ) == (codebooks, expected)


def test_job_drops_invalid_vectors_and_sums_errors_by_label(strained_spark, tmp_path):
    rng = random.Random(2)
    valid_rows = [
        (
            n,
            [rng.randint(-999, 999) / 4096 for _ in range(4)],
            rng.choice([None, 0, 0, 7]),
        )
        for n in range(300)
    ]
    invalid_rows = [
        (-n, vector, 0)
        for n, vector in enumerate(
            [None, [None] * 4, [math.nan] * 4, [-math.inf] * 4], 1
        )
    ]
    df = create_literal_df(
        strained_spark,
        invalid_rows + valid_rows[::-1],
        "vec_id bigint, embedding array<float>, label int",
    )
    with_extra_columns(df, "vector", "packed", "code").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    codebooks, encoded = brute_force_quantize(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    expected = [
        (n, code.hex(), error, error_by_label[label], digest)
        for (n, _, label), (code, error) in zip(valid_rows, encoded)
    ]
    assert (
        collect_sorted_rows(compressed_vectors(strained_spark, str(tmp_path)))
        == expected
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        compressed_vectors(spark, sample_dir)
    ) == run_reference_sql(sample_dir, "compressed_vectors")
