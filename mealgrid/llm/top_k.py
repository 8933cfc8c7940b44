"""Exact top-k search by inner product, with distributed histogram selection.

Scores are neither stored nor sorted. Each pass recomputes them for a block of queries against all
candidates and counts them into bins. The merged histogram identifies the bin containing each query's k-th
score, and the next pass subdivides that bin. Once the bin width reaches one, the k-th score is known,
and a final pass keeps the candidates that score at least that high.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from mealgrid.llm.words import expand_group_indices
from mealgrid.operators.ranking import top_n_per_group
from mealgrid.sources.storage import materialize_table

BINS = 256
# Target size of a query block sent to every task: its vector components and histogram bins, at 8 bytes each.
BLOCK_BYTES = 32 * 1024**2
# Number of scores a task holds in memory at a time.
TILE_SCORES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or a component is null or non-finite."""
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties go to the
    lower id, and each task emits at most ``k`` candidates per query regardless of the number of ties.

    Rows with a null id, vector or component are dropped. Ids are deduplicated, keeping the greatest
    vector. Shorter vectors are zero-padded. Either input may be empty, and other columns are ignored.
    Raises ``OverflowError`` only if the score of a query-candidate pair does not fit in a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _materialize_valid_vectors(queries)
    candidates = _materialize_valid_vectors(candidates)
    query_count, dim, query_norm = _compute_vector_stats(queries)
    _, _, norm = _compute_vector_stats(candidates)
    may_overflow = query_norm * norm >= 2**62

    num_blocks = max(1, math.ceil(query_count * (dim + BINS) * 8 / block_bytes))
    results = []
    for block_index in range(num_blocks):
        table = queries.filter(
            pmod(xxhash64("vec_id"), lit(num_blocks)) == block_index
        ).toArrow()
        # Floating-point multiplication is much faster, and is exact while all sums stay below 2^53.
        vectors = _to_matrix(
            table["vector"].combine_chunks(),
            dim,
            float if query_norm * norm < 2**52 else np.int64,
        )
        block = QueryBlock(table["vec_id"].to_numpy(), vectors, k)
        if (
            may_overflow
            and not candidates.mapInArrow(block.overflowing, "query_id long").isEmpty()
        ):
            raise OverflowError(
                "an inner product does not fit a long; quantize with a smaller scale"
            )
        results.append(
            materialize_table(
                _select_top_k(
                    block, candidates, _compute_kth_scores(block, candidates, norm)
                )
            )
        )
    files = [path for result in results for path in result.inputFiles()]
    return queries.sparkSession.read.schema(results[0].schema).parquet(*files)


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries that fits in each task's memory, with its per-partition scoring operations."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int

    def histogram(
        self, batches: Batches, low: np.ndarray, bin_width: np.ndarray
    ) -> Batches:
        """Count each query's scores into ``BINS`` bins starting at ``low``, plus one bin for higher scores."""
        counts = np.zeros((len(self.ids), BINS + 1), np.int64)
        for query, _, score in self._scores_from(batches, low):
            bins = np.minimum(
                (score - low[query]).view(np.uint64) // bin_width[query], BINS
            ).view(np.int64)
            np.add.at(counts.reshape(-1), query * (BINS + 1) + bins, 1)
        # The global k-th score is at least this task's local one, so lower bins can be pruned.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query, bins = np.nonzero((counts > 0) & (counts_above < self.k))
        yield pa.record_batch(
            [query, bins, counts[query, bins]], ["query", "bin", "scores"]
        )

    def reaching(self, batches: Batches, kth_scores: np.ndarray) -> Batches:
        """Yield up to k candidates per query that score at least its k-th score, breaking ties by lower id."""
        top_k = np.empty((3, 0), np.int64)
        for matches in self._scores_from(batches, kth_scores):
            top_k = np.concatenate([top_k, matches], axis=1)
            query, vec_id, score = top_k
            _, rank = expand_group_indices(np.bincount(query))
            top_k = top_k[:, np.lexsort([vec_id, -score, query])[rank < self.k]]
        yield pa.record_batch(
            [self.ids[top_k[0]], top_k[1], top_k[2]], ["query_id", "vec_id", "score"]
        )

    def overflowing(self, batches: Batches) -> Batches:
        """Yield the first query whose score overflows a long. Scores that fit are exact even if partial sums wrap."""
        for ids, matrix in self._tiles(batches):
            may_overflow = (
                np.abs(self.vectors.astype(float)) @ np.abs(matrix.astype(float)).T
                >= 2**62
            )
            for query, row in zip(
                *np.nonzero(may_overflow & (self.ids[:, None] != ids)), strict=True
            ):
                if (
                    not -(2**63)
                    <= self.vectors[query].astype(object) @ matrix[row].astype(object)
                    < 2**63
                ):
                    yield pa.record_batch([self.ids[query : query + 1]], ["query_id"])
                    return

    def _scores_from(
        self, batches: Batches, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score each tile, yielding query index, candidate id and score for pairs at or above ``min_scores``."""
        for ids, matrix in self._tiles(batches):
            scores = (self.vectors @ matrix.T).astype(np.int64)
            query, row = np.nonzero(
                (scores >= min_scores[:, None]) & (self.ids[:, None] != ids)
            )
            yield query, ids[row], scores[query, row]

    def _tiles(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tile_rows = max(1, TILE_SCORES // max(*self.vectors.shape, 1))
        for tile in (
            batch.slice(start, tile_rows)
            for batch in batches
            for start in range(0, len(batch), tile_rows)
        ):
            yield tile["vec_id"].to_numpy(), _to_matrix(
                tile["vector"], self.vectors.shape[1], self.vectors.dtype
            )


def _compute_kth_scores(
    block: QueryBlock, candidates: DataFrame, max_norm: float
) -> np.ndarray:
    """Return each query's k-th highest score, or a lower bound on its scores if it has fewer than k candidates."""
    norms = np.linalg.norm(block.vectors, axis=1) * max_norm * (1 + 1e-9)
    # Use Python integers because the score range may not fit in a long.
    bound = np.array([min(int(norm) + 1, 2**63) for norm in norms], object)
    low, span = -bound, 2 * bound + 1
    cumulative_count = F.sum(F.sum("scores")).over(
        Window.partitionBy("query").orderBy(desc("bin"))
    )
    while (span > 1).any():
        span = -(-span // BINS)
        build_histogram = partial(
            block.histogram, low=low.astype(np.int64), bin_width=span.astype(np.uint64)
        )
        kth_bins = (
            candidates.mapInArrow(build_histogram, "query long, bin long, scores long")
            .groupBy("query", "bin")
            .agg(cumulative_count.alias("from_top"))
            .filter(col("from_top") >= block.k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
            .toArrow()
        )
        query = kth_bins["query"].to_numpy()
        low[query] += span[query] * kth_bins["bin"].to_numpy().astype(object)
    return low.astype(np.int64)


def _select_top_k(
    block: QueryBlock, candidates: DataFrame, kth_scores: np.ndarray
) -> DataFrame:
    filter_candidates = partial(block.reaching, kth_scores=kth_scores)
    matches = candidates.mapInArrow(
        filter_candidates, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], block.k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _materialize_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize_table(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_dim, max_norm = df.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return count, max_dim or 0, max_norm or 0.0


def _to_matrix(vectors: pa.ListArray, dim: int, dtype: type) -> np.ndarray:
    row, column = expand_group_indices(vectors.value_lengths().to_numpy())
    in_bounds = column < dim
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix
