"""Compress integer vectors to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

Quantized vectors have few distinct values per dimension, so each task dictionary-encodes every dimension of a block
of vectors and builds a lookup table of squared differences from each value to every codebook entry (centroid). The
distances from a subvector to all centroids are the sum of one table row per dimension, indexed by dictionary code.
There is no per-vector multiplication, and all arithmetic is exact, so results do not depend on partitioning.

Vectors are never shuffled. During training, each task emits one partial sum per codebook component.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    size,
    when,
)

from mealgrid.llm.words import expand_group_indices
from mealgrid.sources.literals import create_literal_df

# A centroid index must fit in one byte.
MAX_CODEBOOK_ENTRIES = 256
# Approximate number of components and distances a task holds in memory. Also bounds its lookup table size.
BLOCK_NUMBERS = 1 << 22
# Number of vectors per table lookup, small enough for the gathered rows to stay in the CPU cache.
TILE_ROWS = 128


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subvector, indexed as ``entries[subvector, centroid, dimension]``."""

    entries: np.ndarray

    def encode(self, vector: Column | str) -> Column:
        """Encode a vector as a struct of ``code`` (nearest centroid indices, a byte each) and squared ``error``.

        Ties resolve to the lower index. Short vectors are zero-padded, and components beyond the codebooks' width
        are ignored. The struct is null if the vector or any component is null, or the codebooks are empty. Only
        ``error`` is null if the squared distance overflows 63 bits.
        """
        encode_udf = arrow_udf(
            lambda vectors: self._encode(vectors), "struct<code: binary, error: bigint>"
        )
        return when(
            has_no_nulls(vector) & lit(self.entries.shape[1] > 0), encode_udf(vector)
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector. Return null if the code is null, has the wrong length or has an invalid index."""
        return arrow_udf(lambda codes: self._decode(codes), "array<bigint>")(code)

    def refined(self, vectors_df: DataFrame) -> "Codebooks":
        """Update each centroid to the floored mean of its assigned subvectors. Empty clusters keep their centroid."""
        sums_df = vectors_df.mapInArrow(
            self._sum_by_entry, "component bigint, total decimal(38, 0), members bigint"
        )
        totals = (
            sums_df.groupBy("component").agg(F.sum("total"), F.sum("members")).toArrow()
        )
        centroids = self.entries.copy()
        for component, total, count in zip(*totals.to_pydict().values(), strict=True):
            centroids.flat[component] = int(total) // count
        return Codebooks(centroids)

    def _sum_by_entry(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(self.entries.shape, object)
        cluster_sizes = np.zeros(self.entries.shape, np.int64)
        for block in (
            block for batch in batches for block in self._blocks(batch["vector"])
        ):
            for subspace, (subvectors, centroids) in enumerate(
                zip(block, self.entries, strict=True)
            ):
                nearest, _ = nearest_entries(subvectors, centroids)
                order = np.argsort(nearest)
                nonempty, starts, counts = np.unique(
                    nearest[order], return_index=True, return_counts=True
                )
                dtype = _select_exact_dtype(len(subvectors) * _max_abs(subvectors))
                totals[subspace, nonempty] += np.add.reduceat(
                    subvectors[order], starts, dtype=dtype
                ).astype(object)
                cluster_sizes[subspace, nonempty] += counts[:, None]
        nonempty = np.flatnonzero(cluster_sizes)
        columns = [
            nonempty,
            pa.array(totals.flat[nonempty], pa.decimal128(38, 0)),
            cluster_sizes.flat[nonempty],
        ]
        yield pa.record_batch(columns, ["component", "total", "members"])

    def _encode(self, vectors: pa.ListArray) -> pa.StructArray:
        indices = np.zeros((len(vectors), len(self.entries)), np.uint8)
        errors = np.zeros(len(vectors), object)
        rows = slice(0, 0)
        for block in self._blocks(vectors) if self.entries.size else ():
            rows = slice(rows.stop, rows.stop + block.shape[1])
            for subspace, (nearest, distances) in enumerate(
                map(nearest_entries, block, self.entries)
            ):
                indices[rows, subspace] = nearest
                errors[rows] += distances
        codes = pa.array([code.tobytes() for code in indices], pa.binary())
        errors = pa.array(np.where(errors < 2**63, errors, None), pa.int64())
        return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    def _decode(self, codes: pa.BinaryArray) -> pa.ListArray:
        num_subvectors, num_centroids, width = self.entries.shape
        is_valid = pc.binary_length(codes).fill_null(0).to_numpy() == num_subvectors
        indices = np.frombuffer(
            b"".join(codes.filter(is_valid).to_pylist()), np.uint8
        ).reshape(-1, num_subvectors)
        is_valid[is_valid] = in_range = (
            indices.max(axis=1).astype(np.int64) < num_centroids
        )
        components = self.entries[np.arange(num_subvectors), indices[in_range]].ravel()
        offsets = np.append(0, np.cumsum(is_valid)) * num_subvectors * width
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), components, mask=pa.array(~is_valid)
        )

    def _blocks(self, vectors: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the vectors in bounded-size blocks, indexed as ``[subvector, row, dimension]``."""
        num_subvectors, num_centroids, width = self.entries.shape
        block_rows = math.ceil(BLOCK_NUMBERS / (num_subvectors * width + num_centroids))
        for start in range(0, len(vectors), block_rows):
            chunk = vectors.slice(start, block_rows)
            row, column = expand_group_indices(
                chunk.value_lengths().fill_null(0).to_numpy()
            )
            in_bounds = column < num_subvectors * width
            matrix = np.zeros((len(chunk), num_subvectors * width), np.int64)
            matrix[row[in_bounds], column[in_bounds]] = (
                chunk.flatten().fill_null(0).to_numpy()[in_bounds]
            )
            yield matrix.reshape(len(chunk), num_subvectors, width).swapaxes(0, 1)


def has_no_nulls(vector: Column | str) -> Column:
    """Return whether the vector and all its components are non-null."""
    return isnotnull(vector) & (array_size(array_compact(vector)) == array_size(vector))


def train_codebooks(
    df: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    passes: int = 4,
) -> Codebooks:
    """Train codebooks on all rows of ``vec_id`` and integer ``vector``, with ``passes`` of Lloyd's algorithm (k-means).

    Centroids are initialized from the vectors with the lowest ids, so an input with fewer rows than ``entries`` yields
    smaller codebooks, and an empty input yields empty ones. Null ids sort last, and ties are broken by vector.
    Duplicate rows all count. Null vectors and vectors with a null component are skipped. All vectors are zero-padded
    to the maximum length, and then to a multiple of ``parts``. Other columns are ignored.

    ``df`` is scanned once per pass, so it should be materialized.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"parts must be positive, and entries from 1 to {MAX_CODEBOOK_ENTRIES}"
        )
    df = df.select("vec_id", col("vector").cast("array<bigint>")).filter(
        has_no_nulls("vector")
    )
    seeds = df.orderBy(asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    width = math.ceil((df.agg(F.max(size("vector"))).first()[0] or 0) / parts)
    padded = np.array(
        [seed.vector + [0] * (parts * width - len(seed.vector)) for seed in seeds],
        np.int64,
    )

    codebooks = Codebooks(padded.reshape(len(seeds), parts, width).swapaxes(0, 1))
    for _ in range(passes if padded.size else 0):
        codebooks = codebooks.refined(df.select("vector"))
    return codebooks


def write_compressed(df: DataFrame, codebooks: Codebooks, path: str) -> None:
    """Write all rows to ``path/codes`` with ``vector`` replaced by its code, and the codebooks to ``path/codebooks``.

    Neither path may already exist. The codebooks are written last, so a partial write cannot be read. Vectors that
    cannot be encoded are stored as null. Duplicate rows and other columns are kept, and empty input gives empty output.
    """
    codes = codebooks.encode(col("vector").cast("array<bigint>"))["code"]
    df.withColumn("vector", codes).write.parquet(f"{path}/codes")
    codebook_rows = [(list(codebooks.entries.shape), codebooks.entries.ravel())]
    codebooks_df = create_literal_df(
        df.sparkSession, codebook_rows, "shape array<int>, components array<bigint>"
    )
    codebooks_df.write.parquet(f"{path}/codebooks")


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read the codebooks written by :func:`write_compressed`, so new vectors can be encoded consistently."""
    shape, components = spark.read.parquet(f"{path}/codebooks").first()
    return Codebooks(np.array(components, np.int64).reshape(shape))


def read_compressed(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by :func:`write_compressed`, reconstructing each ``vector`` from its code."""
    return spark.read.parquet(f"{path}/codes").withColumn(
        "vector", read_codebooks(spark, path).decode("vector")
    )


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest row of ``entries`` for each row of ``parts``.

    Differences are capped so that their sum of squares fits in 32 bits. The result is exact when the nearest centroid
    is within the cap. Only the remaining rows are retried with a wider dtype, so outliers do not slow down the rest.
    """
    indices = np.zeros(len(parts), np.int64)
    distances = np.zeros(len(parts), object)
    pending = np.arange(len(parts))
    for bits in (31, 63, 255):
        if len(pending):
            cap = math.isqrt((2**bits - 1) // parts.shape[1])
            capped = _capped_distances(parts[pending], entries, cap)
            indices[pending], distances[pending] = (
                capped.argmin(axis=1),
                capped.min(axis=1).tolist(),
            )
            pending = pending[distances[pending] >= cap**2]
    return indices, distances


def _capped_distances(parts: np.ndarray, entries: np.ndarray, cap: int) -> np.ndarray:
    """Compute squared subvector-to-centroid distances, clipping each per-dimension difference to ``cap``."""
    distances = np.zeros(
        (len(parts), len(entries)), _select_exact_dtype(parts.shape[1] * cap**2)
    )
    for values, centroid_values in zip(parts.T, entries.T, strict=True):
        dictionary, codes = np.unique(values, return_inverse=True)
        dtype = _select_exact_dtype(
            max_diff := _max_abs(dictionary) + _max_abs(centroid_values)
        )
        differences = np.abs(
            dictionary.astype(dtype)[:, None] - centroid_values.astype(dtype)
        )
        lookup_table = np.square(
            np.minimum(differences, min(cap, max_diff)).astype(
                distances.dtype, copy=False
            )
        )
        for start in range(0, len(parts), TILE_ROWS):
            distances[start : start + TILE_ROWS] += lookup_table[
                codes[start : start + TILE_ROWS]
            ]
    return distances


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min(initial=0)), int(values.max(initial=0)))


def _select_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that represents all integers up to ``bound`` exactly."""
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object
