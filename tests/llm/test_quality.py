"""Test the quality classifier on held-out documents."""

import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from mealgrid.llm import quality
from mealgrid.llm.quality import filter_by_quality_score, train_classifier
from mealgrid.llm.queries import fit_quality_model, quality_scores
from mealgrid.sources.literals import create_literal_df
from tests.checks import collect_sorted_rows
from tests.llm.corpus import documents, prose, with_extra_columns

LABEL_SCHEMA = "doc_id bigint, quality int"


def made_up_text(number):
    """Generate synthetic text. Every third text is low quality: one repeated word or symbol-heavy prose."""
    low_quality_texts = [
        f"{prose(number, 1)} " * 60,
        prose(number, 60).replace(" ", "$$ "),
    ]
    return prose(number, 60) if number % 3 else low_quality_texts[number % 2]


@pytest.fixture(scope="module")
def training(spark):
    labels = create_literal_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)], LABEL_SCHEMA
    )
    return documents(spark, map(made_up_text, range(90))), labels


@pytest.fixture(scope="module")
def model(training):
    return train_classifier(*training)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = dict(
        scored_df.filter("held_out").groupBy("quality").agg(avg(is_correct)).collect()
    )
    assert min(recalls[0], recalls[1]) >= 0.97


def hash_pair(first, second):
    value = (first * 0xD6E8FEB86659FD93 + second + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


@cache
def word_hash(word):
    chunks = (
        int.from_bytes(word[offset : offset + 8].rjust(8, b"\0"), "little")
        for offset in range(0, len(word), 8)
    )
    return (
        sum(
            hash_pair(index + (len(word) << 32), chunk)
            for index, chunk in enumerate(chunks)
        )
        % 2**64
    )


@cache
def gram_bucket(gram):
    value = (int.from_bytes(gram, "little") * 0x9E3779B1 + len(gram)) % 2**32
    return (value ^ value >> 15) * 0x85EBCA6B % 2**32 >> 32 - quality.BUCKET_BITS


def reference_score(text, model):
    """Score a text by hashing each feature individually, averaging the embeddings and applying softmax."""
    normalized = (
        text.encode().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)) + b" " * 3
    )
    hashes = [word_hash(word) for word in normalized.split()]
    bigram_hashes = [
        0 if first == second else hash_pair(first, second)
        for first, second in zip([0, *hashes], hashes)
    ]
    word_buckets = [
        value >> 64 - quality.BUCKET_BITS for value in hashes + bigram_hashes
    ]
    starts = [i for i, byte in enumerate(normalized) if byte != ord(" ")]
    ngram_buckets = [
        gram_bucket(normalized[i : i + length])
        for i in starts
        for length in quality.CHAR_NGRAM_SIZES
    ]

    total = quality.WORD_WEIGHT * model.embeddings[word_buckets].sum(
        0, float
    ) + model.embeddings[ngram_buckets].sum(0, float)
    mean = total / (
        quality.WORD_WEIGHT * len(word_buckets) + len(ngram_buckets) + quality.SMOOTHING
    )
    exp_logits = np.exp(mean @ model.weights + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_job_matches_reference_scores(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels)
    scores = [
        (doc_id, reference_score(text, model))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert collect_sorted_rows(quality_scores(spark, sample_dir)) == [
        (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            pytest.approx(score, abs=1e-5),
            int(score >= 0.7),
        )
        for doc_id, score in scores
    ]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr(
        "if(crc32(cast(doc_id as string)) % 4 = 2, 1 - quality, quality)"
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, sample_dir))


def test_filter_drops_unseen_low_quality_text_and_preserves_columns(spark, model):
    docs = with_extra_columns(
        documents(spark, map(made_up_text, range(300, 330))), "score", "quality"
    )
    filtered_df = filter_by_quality_score(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(30) if doc_id % 3
    ]


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    spam_with_clean_prefix = f"{prose(1, 2_000)} {'spam ' * 400_000}"
    docs = documents(
        spark, [None, "", " \n", spam_with_clean_prefix, "ka", "$$", "ka"]
    ).coalesce(1)
    null, empty, blank, spam, original, _, duplicate = (
        row[0] for row in docs.select(model.score("text")).collect()
    )
    assert 0 <= null == empty == blank <= 1 and spam < 0.1 and original == duplicate


def test_training_is_unaffected_by_bad_labels_duplicates_and_partitioning(
    spark, training, model
):
    docs, labels = training
    bad_labels = create_literal_df(
        spark, [(1, None), (2, 7), (None, 0), (999, 0), (0, 1)], LABEL_SCHEMA
    )
    retrained = train_classifier(
        with_extra_columns(docs.union(docs), "quality").repartition(5),
        labels.union(bad_labels),
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 10}])
def test_scores_default_to_high_quality_without_training_examples(training, bound):
    docs, labels = training
    scores = (
        docs.select(train_classifier(docs, labels, **bound).score("text"))
        .distinct()
        .collect()
    )
    assert [score for (score,) in scores] == [pytest.approx(0.9)]


def test_empty_tables_and_texts(spark, training):
    for docs in (documents(spark, []), documents(spark, [None, ""])):
        assert (
            filter_by_quality_score(
                docs, train_classifier(docs, training[1]), 0.0
            ).count()
            == docs.count()
        )
