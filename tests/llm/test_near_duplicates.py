"""Tests comparing MinHash signatures with theory and near-duplicate clusters with a brute-force reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mealgrid.llm.bag_minhash import (
    Bags,
    compute_signatures,
    compute_paired_similarities,
    compute_similarity_matrix,
)
from mealgrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from mealgrid.llm.queries import duplicate_classes
from mealgrid.sources.literals import create_literal_df
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, prose, with_extra_columns


def shingle_bag(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    bags, cluster_ids = list(map(shingle_bag, texts)), list(range(len(texts)))
    sizes = [bag.total() for bag in bags]
    for a, b in combinations(range(len(texts)), 2):
        if (
            0.8 <= sizes[a] / sizes[b] <= 1.25
            and cluster_ids[a] != cluster_ids[b]
            and jaccard(bags[a], bags[b]) >= 0.8
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({"a": 1, "b": 1}, {"a": 1, "c": 1}),
        ({"a": 3}, {"a": 7}),
        ({"a": 900, "b": 20}, {"a": 1100, "b": 5, "c": 70}),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard(left, right):
    def bag_to_text(bag, trial):
        return " ".join(f"{word}{trial}" for word in Counter(bag).elements())

    signatures = [
        compute_signatures(
            Bags.of(pa.array([bag_to_text(bag, trial) for trial in range(200)]), 1), 128
        )
        for bag in (left, right)
    ]
    agreement = (signatures[0] == signatures[1]).mean(axis=1)
    expected = jaccard(Counter(left), Counter(right))
    assert agreement.mean() == pytest.approx(expected, abs=0.01)
    assert agreement.std() == pytest.approx(
        (expected * (1 - expected) / 128) ** 0.5, rel=0.2
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["one", prose(1, 3000), None, prose(2, 40)])
    batch_signatures = compute_signatures(Bags.of(texts, 5), 64)
    assert (
        batch_signatures
        == [
            compute_signatures(Bags.of(texts[row : row + 1], 5), 64)[0]
            for row in range(4)
        ]
    ).all()


def test_similarity_counts_repeated_shingles():
    texts = [
        "a b " * 10,
        "a b " * 30,
        prose(1, 50),
        replace_random_words(prose(1, 50), 2, 1),
        "a",
    ]
    bags = Bags.of(pa.array(texts), 5)
    expected = np.array(
        [[jaccard(shingle_bag(a), shingle_bag(b)) for b in texts] for a in texts]
    )
    assert (compute_similarity_matrix(bags, bags) == expected).all()
    rotated_bags = Bags.of(pa.array(texts[1:] + texts[:1]), 5)
    assert (
        compute_paired_similarities(bags, rotated_bags)
        == np.roll(expected, -1, 1).diagonal()
    ).all()


def test_clusters_match_brute_force_with_skewed_buckets(strained_spark):
    passage, base_text = prose(1, 60), prose(2, 150)
    shared_prefix_texts = [
        f"{passage} {prose(100 + i, 3 + i % 40)}" for i in range(120)
    ]
    edited_variants = [
        replace_random_words(base_text, i, 2 + i % 3) for i in range(150)
    ]
    sliding_window_texts = [
        " ".join(prose(3, 400).split()[8 * i :][:100]) for i in range(30)
    ]
    texts = (
        shared_prefix_texts[::-1]
        + edited_variants
        + sliding_window_texts
        + [base_text.upper()[:200]] * 20
    )
    clusters_df = cluster_near_duplicates(
        documents(strained_spark, texts).repartition(5),
        SimilarityConfig(tile_shingles=30_000),
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(texts)
    ]
    assert collect_sorted_rows(duplicate_classes(spark, sample_dir)) == expected


def test_drop_near_duplicates_handles_edge_cases(spark):
    long_text = prose(1, 200_000)
    words = prose(2, 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    texts = [
        None,
        None,
        "",
        "",
        "Hi there",
        "hi\nTHERE",
        long_text,
        f"{long_text} more",
        " ".join(words),
    ]
    rows = [
        *enumerate([*texts, at_threshold, below_threshold]),
        (4, "Hi there"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string"),
        "class_id",
        "pivot",
        "digest",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "extra") for doc_id in (None, 0, 1, 2, 4, 6, 8, 10)
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_drops_duplicates_without_shuffling_text_above_broadcast_limit(strained_spark):
    texts = [prose(i % 4, 40) for i in range(10)]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(
            documents(strained_spark, texts), "_hit", "_passed", "_is_listed"
        )
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "_hit") == [
        (doc_id, "extra") for doc_id in range(4)
    ]
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
