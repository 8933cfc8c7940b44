"""Tests for byte-buffer tokenization, word hashing and salted joins."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from mealgrid.llm.frames import adaptive_lookup, join_group_summary
from mealgrid.llm.words import ALPHANUMERIC, Words, iter_chunk_slices
from tests.checks import collect_sorted_rows


@given(st.lists(st.none() | st.text("aB1 _.\né語\x00", max_size=40), max_size=6))
def test_tokenization_matches_regex(texts):
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC)
    tokens = words.spelling(np.arange(words.first[-1])).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes(), strict=True)))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_ngrams_do_not_cross_text_boundaries():
    text_indices, word_indices, hashes = Words.split(
        pa.array(["a b c d", "", "b c", "b c d", "b c"]), ALPHANUMERIC
    ).grams(3)
    assert (text_indices.tolist(), word_indices.tolist()) == (
        [0, 0, 2, 3, 4],
        [0, 1, 4, 6, 9],
    )
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3


def test_chunk_slices_cover_all_rows_within_size_limit():
    chunks = list(iter_chunk_slices(pa.array([None] * 10_000 + ["x" * 3_000_000, "y"])))
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(10_002)
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 4096


def test_hot_key_is_fully_aggregated_and_joined_across_partitions(strained_spark):
    df = strained_spark.range(400).withColumn("key", least(col("id"), lit(2)))
    joined_df = join_group_summary(
        df, "key", "id", count("*").alias("size"), having=col("size") > 1
    )
    rows = collect_sorted_rows(
        joined_df.select("id", "size", spark_partition_id().alias("task"))
    )
    assert [row[:2] for row in rows] == [(row_id, 398) for row_id in range(2, 400)]
    assert len({partition_id for *_, partition_id in rows}) > 1


def test_adaptive_lookup_returns_same_rows_with_and_without_broadcast(
    spark, strained_spark
):
    for session in (spark, strained_spark):
        df = session.sql(
            "VALUES (1, 'a'), (2, 'a'), (3, 'b'), (4, NULL) AS rows(id, key)"
        )
        lookup_df = session.sql("VALUES ('a', 7), ('c', 8) AS lookup(key, value)")
        assert collect_sorted_rows(
            adaptive_lookup(df, lookup_df, "key", "id"), "id", "value"
        ) == [(1, 7), (2, 7), (3, None), (4, None)]
