"""A fastText-style quality classifier using subword embeddings (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).

Word unigrams, word bigrams and character n-grams are hashed to rows of an embedding table. These are mean-pooled
into a text vector, which a softmax layer maps to probabilities for labels 0 and 1. Both layers are trained
with stochastic gradient descent on a bounded sample. Scoring then reads each full text in a single pass,
without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from mealgrid.llm.words import (
    SPACE,
    SPACE_SEPARATED,
    Words,
    combine_hashes,
    make_text_udf,
)
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import materialize_table

BUCKET_BITS = 18
CHAR_NGRAM_SIZES = (2, 3, 4)
# All bigrams of a repeated word share this bucket, so repetition is detected even for unseen words.
REPEAT_BUCKET = 0
# Pooling weight of a word unigram or bigram, equal to the total for a short word's character n-grams.
WORD_WEIGHT = 6.0
# Number of zero vectors added to the mean, which shrinks very short texts towards the prior.
SMOOTHING = 200.0
# Initial class probabilities: texts are assumed to be high quality before training.
PRIOR = (0.1, 0.9)
MIN_TRAINING_STEPS = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: the embedding table and the softmax layer's weights and bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null, empty and blank texts use only the bias."""
        # The layer is linear, so tasks need only each bucket's log-odds contribution, not its embedding.
        bucket_logits = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        intercept = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            sums = np.zeros(len(texts))
            total_weights = np.full(len(texts), SMOOTHING)
            for buckets, offsets, weight in features(texts):
                counts = np.diff(offsets)
                sums[counts > 0] += weight * np.add.reduceat(
                    bucket_logits[buckets], offsets[:-1][counts > 0], dtype=float
                )
                total_weights += weight * counts
            return pa.array(np.exp(-np.logaddexp(0, -intercept - sums / total_weights)))

        return make_text_udf(predict_proba, "double")(text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 5_000,
    max_bytes: int = 24 * 1024**2,
    embedding_dim: int = 8,
    epochs: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the ``text`` of ``docs`` and the ``quality`` (0 or 1) of ``labels``, joined on ``doc_id``.

    Training samples full texts by id hash, up to ``max_rows`` rows and ``max_bytes`` bytes. Rows with a null id
    or a label other than 0 or 1 (including null) are ignored. Duplicate documents count once, with their lowest
    label. A null text is treated as empty. With no labelled rows, every text scores 0.9. Other columns are
    ignored, and the model does not depend on the partitioning.
    """
    texts, targets = _sample_training_data(docs, labels, max_rows, max_bytes, seed)
    return _fit_sgd(
        _featurize_texts(texts),
        targets,
        embedding_dim,
        epochs,
        learning_rate,
        np.random.default_rng(seed),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` scores at least ``threshold``."""
    return docs.filter(model.score("text") >= threshold)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield the flattened hash buckets, per-text offsets and pooling weight for each feature type."""
    words = Words.split(texts, SPACE_SEPARATED)
    hashes = words.hashes()
    previous = np.roll(hashes, 1)
    previous[words.first[:-1][words.counts > 0]] = 0
    bigrams = np.where(
        hashes == previous,
        REPEAT_BUCKET,
        combine_hashes([previous, hashes]) >> (64 - BUCKET_BITS),
    )
    yield hashes >> (64 - BUCKET_BITS), words.first, WORD_WEIGHT
    yield bigrams, words.first, WORD_WEIGHT

    # A UTF-8 byte n-gram starts at every byte of a word and is padded with spaces at the end of the text.
    positions = np.flatnonzero(words.data != SPACE)
    offsets = np.searchsorted(positions, words.text_starts)
    padded = np.insert(words.data, np.repeat(words.text_starts[1:], 2), SPACE)
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))[
        padded[:-3] != SPACE
    ]
    for length in CHAR_NGRAM_SIZES:
        ngram_hashes = (four_grams & np.uint32(256**length - 1)) * np.uint32(
            0x9E3779B1
        ) + np.uint32(length)
        yield (ngram_hashes ^ ngram_hashes >> 15) * np.uint32(0x85EBCA6B) >> (
            32 - BUCKET_BITS
        ), offsets, 1.0


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[pa.Array, list]:
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    valid_labels = labels.select("doc_id", col("quality").try_cast("int")).filter(
        col("quality").isin(0, 1)
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    candidates = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sort_keys).limit(max_rows)), "doc_id"
    )
    candidates = materialize_table(
        candidates.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    )

    selected_ids, remaining_bytes = [], max_bytes
    for doc_id, size in (
        candidates.select("doc_id", octet_length("text")).orderBy(*sort_keys).collect()
    ):
        if (size or 0) <= remaining_bytes:
            selected_ids.append((doc_id,))
            remaining_bytes -= size or 0
    ids = create_literal_df(
        docs.sparkSession, selected_ids, candidates.select("doc_id").schema
    )
    sample = (
        candidates.join(broadcast(ids), "doc_id", "semi").toArrow().sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["quality"].to_pylist()


def _featurize_texts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return feature bags as views of two buffers which, unlike many small arrays, are released to the OS when freed."""
    buckets, feature_weights, offsets = bytearray(), bytearray(), [0]
    for row in range(len(texts)):
        row_buckets, row_weights = _build_feature_bag(texts[row : row + 1])
        buckets += row_buckets.tobytes()
        feature_weights += row_weights.tobytes()
        offsets.append(offsets[-1] + len(row_buckets))
    buckets, feature_weights = np.frombuffer(buckets, np.int32), np.frombuffer(
        feature_weights, np.float32
    )
    return [
        (buckets[start:end], feature_weights[start:end])
        for start, end in pairwise(offsets)
    ]


def _build_feature_bag(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct hash buckets and their normalized pooling weights."""
    groups = list(features(text))
    buckets, inverse = np.unique(
        np.concatenate([ids.astype(np.int32) for ids, _, _ in groups]),
        return_inverse=True,
    )
    weights = np.bincount(
        inverse,
        np.concatenate([np.full(len(ids), weight) for ids, _, weight in groups]),
    )
    return buckets, (weights / (weights.sum() + SMOOTHING)).astype(np.float32)


def _fit_sgd(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: Sequence[int],
    embedding_dim: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    embeddings = np.zeros((2**BUCKET_BITS, embedding_dim), np.float32)
    weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    bias = np.log(PRIOR, dtype=np.float32)
    if not examples:
        return QualityModel(embeddings, weights, bias)

    # Feature weights are small, so scale up embedding updates until a typical text's mean moves by the gradient.
    update_scale = 1 / max(
        float(
            np.median(
                [feature_weights @ feature_weights for _, feature_weights in examples]
            )
        ),
        1e-4,
    )
    effective_epochs = max(epochs, math.ceil(MIN_TRAINING_STEPS / len(examples)))
    training_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(effective_epochs)]
    )
    for step, example_index in enumerate(training_order):
        buckets, feature_weights = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = feature_weights @ vectors
        logits = mean @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[example_index]] -= 1
        error *= learning_rate * (1 - step / len(training_order))
        embeddings[buckets] = vectors - np.outer(
            feature_weights, update_scale * (weights @ error)
        )
        weights -= np.outer(mean, error) / (1 + mean @ mean)
        bias -= error
    return QualityModel(embeddings, weights, bias)
