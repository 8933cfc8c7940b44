"""Exact similarity and BagMinHash signatures (Ertl, KDD 2018) for bags (multisets) of word shingles.

A shingle's weight is its occurrence count, so weights are discrete levels: 1, 2, 3 and so on. Each
level of each shingle has a Poisson process, seeded only by the shingle, whose points are assigned to
random signature components. Each component keeps the earliest point across all levels present in the
bag. Two bags match on a component if and only if that point comes from a level they share, which happens
with probability equal to their weighted Jaccard similarity.

Levels are not enumerated individually. One process represents a range of levels and is split in two
only while its next point is early enough to affect the signature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mealgrid.llm.words import SPACE_SEPARATED, Words, expand_group_indices, splitmix64

NUM_LEVELS = 2**32
SHINGLE_BITS = 48
SHINGLE_MASK = 2**SHINGLE_BITS - 1
LOW_32_BITS_MASK = 2**32 - 1
NO_POINT_SENTINEL = np.uint64(2**64 - 1)

# Maximum number of elements in either operand of a matrix multiplication.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Bags:
    """The distinct shingles of up to 65,536 texts, with their counts, sorted by text index."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Tokenize on whitespace and count shingles. Text shorter than a shingle yields one; blank text yields none."""
        text_idx, _, hashes = Words.split(texts, SPACE_SEPARATED).grams(shingle_size)
        keys, counts = np.unique(_pack_keys(text_idx, hashes), return_counts=True)
        return cls(
            _unpack_text_index(keys),
            keys & SHINGLE_MASK,
            counts,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a text index and hash per shingle occurrence, reducing bag intersection to set intersection."""
        entry_idx, occurrence_idx = expand_group_indices(self.weight)
        return self.text[entry_idx], splitmix64(
            splitmix64(self.shingle[entry_idx]) + occurrence_idx.astype(np.uint64)
        )


def compute_paired_similarities(left: Bags, right: Bags) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each left bag with the right bag at the same index."""
    keys = np.sort(
        np.concatenate(
            [_pack_keys(*left.occurrences()), _pack_keys(*right.occurrences())]
        )
    )
    overlap = np.bincount(
        _unpack_text_index(keys[1:][keys[1:] == keys[:-1]]), minlength=len(left.sizes)
    )
    return overlap / np.maximum(left.sizes + right.sizes - overlap, 1)


def compute_similarity_matrix(left: Bags, right: Bags) -> np.ndarray:
    """Compute the weighted Jaccard similarity of every left-right pair by multiplying binary incidence matrices."""
    occurrences = [left.occurrences(), right.occurrences()]
    common_hashes = np.intersect1d(occurrences[0][1], occurrences[1][1])
    shape = len(left.sizes), len(right.sizes)
    chunk_size = MAX_MATRIX_CELLS // max(*shape, 1)

    def build_incidence_matrix(
        text_idx: np.ndarray, hashes: np.ndarray, num_rows: int, columns: np.ndarray
    ) -> np.ndarray:
        in_range = (hashes >= columns[0]) & (hashes <= columns[-1])
        column_idx = np.searchsorted(columns, hashes[in_range])
        is_match = columns[column_idx] == hashes[in_range]
        matrix = np.zeros((num_rows, len(columns)), np.float32)
        matrix[text_idx[in_range][is_match], column_idx[is_match]] = 1
        return matrix

    overlap = np.zeros(shape)
    for start in range(0, len(common_hashes), chunk_size):
        columns = common_hashes[start : start + chunk_size]
        overlap += (
            build_incidence_matrix(*occurrences[0], shape[0], columns)
            @ build_incidence_matrix(*occurrences[1], shape[1], columns).T
        )
    return overlap / np.maximum(left.sizes[:, None] + right.sizes - overlap, 1)


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute a signature of ``num_components`` hashes for each bag.

    Each hash identifies a point, so it is unaffected by rounding of the point's arrival time.
    """
    min_points = np.full((len(bags.sizes), num_components), NO_POINT_SENTINEL)
    # Most bags fill every component within this horizon. The rest are retried with the horizon doubled.
    horizon = (
        num_components * (math.log(num_components) + 2) / np.maximum(bags.sizes, 1)
    )
    pending = bags.sizes > 0
    while pending.any():
        for text_idx, time, draw in _generate_points(
            *_init_level_processes(bags, pending, horizon), horizon
        ):
            component = ((draw & LOW_32_BITS_MASK) * num_components >> 32).astype(
                np.int64
            )
            point = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | (draw ^ draw >> 32) & LOW_32_BITS_MASK
            )
            np.minimum.at(
                min_points.reshape(-1), text_idx * num_components + component, point
            )
        pending &= (min_points == NO_POINT_SENTINEL).any(axis=1)
        horizon *= 2
    return min_points & LOW_32_BITS_MASK


def _init_level_processes(
    bags: Bags, bag_mask: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, arrival time and random state of each level whose first point is within the horizon."""
    entry_idx = np.flatnonzero(bag_mask[bags.text])
    draw = splitmix64(bags.shingle[entry_idx])
    low, high, time = (
        np.zeros(len(entry_idx), np.int64),
        np.full(len(entry_idx), NUM_LEVELS),
        _to_exponential(draw) / NUM_LEVELS,
    )
    leaves = []
    while len(entry_idx):
        # Most weights are small, so keep the tree shallow for them: split at 1, 2, 4, ... before bisecting.
        split = np.minimum(np.maximum(2 * low, 1), (low + high) >> 1)
        split_draw = splitmix64(draw ^ split.astype(np.uint64) << 32)
        lower_inherits = _to_uniform(split_draw) * (high - low) < split - low

        # One subrange inherits the point, with probability proportional to its rate. The other draws a new
        # waiting time starting from that point.
        new_draw = splitmix64(split_draw)
        wait_time = _to_exponential(new_draw)
        subranges = []
        for start, end, inherits in (
            (low, split, lower_inherits),
            (split, high, ~lower_inherits),
        ):
            next_time = np.where(inherits, time, time + wait_time / (end - start))
            active_idx = np.flatnonzero(
                (start < bags.weight[entry_idx])
                & (next_time <= horizon[bags.text[entry_idx]])
            )
            subranges.append(
                [
                    array[active_idx]
                    for array in (
                        entry_idx,
                        start,
                        end,
                        next_time,
                        np.where(inherits, draw, new_draw),
                    )
                ]
            )
        entry_idx, low, high, time, draw = map(
            np.concatenate, zip(*subranges, strict=True)
        )

        is_leaf = high - low == 1
        leaves.append((bags.text[entry_idx[is_leaf]], time[is_leaf], draw[is_leaf]))
        entry_idx, low, high, time, draw = (
            array[~is_leaf] for array in (entry_idx, low, high, time, draw)
        )
    return tuple(map(np.concatenate, zip(*leaves, strict=True)))


def _generate_points(
    text_idx: np.ndarray, time: np.ndarray, seed: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple]:
    """Yield all points of the per-level processes up to the horizon, sampled in batches that double in size."""
    yield text_idx, time, seed
    num_drawn = 1
    while len(text_idx):
        draws = splitmix64(
            seed + np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None]
        )
        times = time + np.cumsum(_to_exponential(draws), axis=0)
        in_horizon = times <= horizon[text_idx]
        yield np.broadcast_to(text_idx, in_horizon.shape)[in_horizon], times[
            in_horizon
        ], draws[in_horizon]
        text_idx = text_idx[in_horizon[-1]]
        time = times[-1, in_horizon[-1]]
        seed = seed[in_horizon[-1]]
        num_drawn *= 2


def _to_uniform(draw: np.ndarray) -> np.ndarray:
    return ((draw >> 32).view(np.int64) + 0.5) * 2.0**-32


def _to_exponential(draw: np.ndarray) -> np.ndarray:
    return -np.log(_to_uniform(draw))


def _pack_keys(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_idx.astype(np.uint64) << SHINGLE_BITS | hashes & SHINGLE_MASK


def _unpack_text_index(keys: np.ndarray) -> np.ndarray:
    return (keys >> SHINGLE_BITS).astype(np.int64)
