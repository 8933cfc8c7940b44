"""Detect benchmark contamination in documents using word-level Wu-Manber search (Wu and Manber, 1994).

The search patterns are the sliding *windows* (word n-grams) of the benchmark items. The search hashes the
block of words where a window would end. If no window ends in that block, a shift table gives the distance
to skip. Otherwise the block's hash bucket gives the candidate windows, which are verified by exact comparison.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching
therefore ignores ASCII case, punctuation and line breaks.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from mealgrid.llm.frames import get_unused_column_name
from mealgrid.llm.words import (
    ALPHANUMERIC,
    Words,
    combine_hashes,
    expand_group_indices,
    group_values_by_row,
    make_text_udf,
)
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.storage import materialize_table

BLOCK_WORDS = 2
# Words scanned per cursor. Many cursors advance through the text together so that shifts can be vectorized.
CURSOR_WORDS = 256
# Bytes of benchmark text searched for per scan. Every task holds the search tables, which are about 10x this size.
BYTES_PER_SCAN = 8 * 1024**2

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def mark_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    bytes_per_scan: int = BYTES_PER_SCAN,
    name: str = "overlap",
) -> DataFrame:
    """Add a struct column ``name`` describing where each ``text`` matches a benchmark window.

    ``n_words``   word count of the text
    ``spans``     maximal ranges of matched words, with zero-based ``start`` and exclusive ``end``
    ``item_ids``  distinct IDs of the items with a matching window, as sorted strings

    ``benchmark`` has columns ``item_id`` and ``text``. An item shorter than a window counts as one window. A
    benchmark larger than ``bytes_per_scan`` is split into shards, one scan each; otherwise nothing is shuffled.

    Null or empty text has no words and no matches, and long text is never truncated. An item with a null ID
    contributes spans but is omitted from ``item_ids``. Duplicate rows get identical results, either input may be
    empty, and an existing column ``name`` is replaced.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    num_shards = max(1, math.ceil(total_bytes / bytes_per_scan))

    def search_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).distinct()
        return make_text_udf(
            Searcher.build(shard_df.toArrow(), window_words).overlaps, OVERLAP_SCHEMA
        )("text")

    marked_df = docs_df.withColumn(name, search_shard(0))
    if num_shards == 1:
        return marked_df

    digest_col = get_unused_column_name(marked_df, "digest")
    extra_col = get_unused_column_name(marked_df, "more")
    text_digest = sha2("text", 256).alias(digest_col)

    def materialize_matches(shard: int) -> DataFrame:
        matches = F.filter(
            array(search_shard(shard)), lambda overlap: size(overlap.spans) > 0
        )
        return materialize_table(
            docs_df.select(text_digest, explode(matches).alias(extra_col))
        )

    extra_matches_df = (
        reduce(DataFrame.union, map(materialize_matches, range(1, num_shards)))
        .groupBy(digest_col)
        .agg(collect_set(extra_col).alias(extra_col))
    )
    joined_df = lookup_join(
        marked_df.select("*", text_digest), extra_matches_df, [digest_col], "left"
    )
    merged_overlap = when(col(extra_col).isNull(), col(name)).otherwise(
        _merge_overlaps(array_append(extra_col, col(name)))
    )
    return joined_df.withColumn(name, merged_overlap).drop(digest_col, extra_col)


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, for which :func:`mark_contamination` finds no matches."""
    overlap_col = get_unused_column_name(docs_df, "overlap")
    marked_df = mark_contamination(docs_df, benchmark, name=overlap_col, **options)
    return marked_df.filter(size(col(overlap_col).spans) == 0).drop(overlap_col)


@dataclass(frozen=True)
class WindowTable:
    """Wu-Manber tables for the distinct windows of a given length.

    Windows are sorted by ``keys``: the bucket of their last block, then a hash of their prefix. Window
    ``w`` starts at benchmark word ``first_word[w]`` and occurs in ``items[item_bounds[w]:item_bounds[w + 1]]``.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    first_word: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, words: Words, item_mask: np.ndarray, length: int) -> "WindowTable":
        """Index the windows of the items selected by ``item_mask``."""
        item_indices, offsets = expand_group_indices(
            np.where(item_mask, words.counts - length + 1, 0)
        )
        starts = words.first[item_indices] + offsets
        hashes = words.hashes()

        block_size = min(BLOCK_WORDS, length)
        shifts = np.full(
            8 * len(starts) + 4096, min(length - block_size + 1, 255), np.uint8
        )
        for distance in reversed(range(shifts[0])):
            shifts[
                _compute_block_buckets(
                    hashes, starts + length - distance, block_size, len(shifts)
                )
            ] = distance

        word_codes = (
            words.spelling(np.arange(len(hashes)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        encoded_windows = np.lib.stride_tricks.sliding_window_view(word_codes, length)[
            starts
        ]
        keys = _compute_window_keys(hashes, starts, length, len(shifts))
        order = np.lexsort([*encoded_windows.T, keys])
        group_starts = np.flatnonzero(
            np.append(True, np.diff(encoded_windows[order], axis=0).any(axis=1))
        )
        unique_indices = order[group_starts]
        return cls(
            length,
            shifts,
            keys[unique_indices],
            starts[unique_indices],
            np.append(group_starts, len(order)),
            item_indices[order],
        )

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start word index of every candidate match that the shift table cannot rule out."""
        ends = np.arange(self.length, len(hashes) + 1, CURSOR_WORDS)
        limits = np.minimum(ends + CURSOR_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shift = self.shifts[
                _compute_block_buckets(
                    hashes, ends, min(BLOCK_WORDS, self.length), len(self.shifts)
                )
            ]
            candidate_ends.append(ends[shift == 0])
            ends = ends + np.maximum(shift, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends) - self.length

    def occurrences(
        self, words: Words, hashes: np.ndarray, benchmark: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of every exact match."""
        starts = self.stops(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = _compute_window_keys(hashes, starts, self.length, len(self.shifts))
        lower_bounds = np.searchsorted(self.keys, keys)
        candidate_indices, key_offsets = expand_group_indices(
            np.searchsorted(self.keys, keys, side="right") - lower_bounds
        )
        starts = starts[candidate_indices]
        windows = lower_bounds[candidate_indices] + key_offsets
        for offset in range(self.length):
            expected = benchmark.spelling(self.first_word[windows] + offset)
            is_match = pc.equal(words.spelling(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows


@dataclass(frozen=True)
class Searcher:
    """Search index over benchmark items. Short items get separate tables so they don't limit other items' shifts."""

    benchmark: Words
    tables: list[WindowTable]
    sorted_ids: pa.Array
    id_ranks: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, window_words: int) -> "Searcher":
        """Index a table of ``item_id`` and ``text``."""
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words)
        tables = [
            WindowTable.build(words, lengths == length, length)
            for length in set(lengths.tolist()) - {0}
        ]
        sorted_ids = items["item_id"].unique().drop_null().sort()
        return cls(
            words,
            tables,
            sorted_ids,
            pc.index_in(items["item_id"], sorted_ids).fill_null(-1).to_numpy(),
        )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return each text's overlap with the benchmark items as an ``OVERLAP_SCHEMA`` struct."""
        words = Words.split(texts, ALPHANUMERIC)
        hashes = words.hashes()
        # Word w of text t maps to index w + t. The padding after each text terminates its last span.
        is_match = np.zeros(len(hashes) + len(texts), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            starts, windows = table.occurrences(words, hashes, self.benchmark)
            text_indices = words.text_of(starts)
            for offset in range(table.length):
                is_match[starts + text_indices + offset] = True
            text_indices, windows = np.unique(
                np.column_stack([text_indices, windows]), axis=0
            ).T
            match_indices, item_offsets = expand_group_indices(
                table.item_bounds[windows + 1] - table.item_bounds[windows]
            )
            ranks = self.id_ranks[
                table.items[table.item_bounds[windows[match_indices]] + item_offsets]
            ]
            text_item_pairs.append(
                np.column_stack([text_indices[match_indices], ranks])[ranks >= 0]
            )

        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
        )
        text_offsets = words.first + np.arange(len(texts) + 1)
        text_indices = np.searchsorted(text_offsets, span_starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [
                span_starts - text_offsets[text_indices],
                span_ends - text_offsets[text_indices],
            ],
            ["start", "end"],
        )
        item_text_indices, ranks = np.unique(np.concatenate(text_item_pairs), axis=0).T
        item_ids = group_values_by_row(
            item_text_indices, self.sorted_ids.take(ranks), len(texts)
        )
        columns = [
            words.counts,
            group_values_by_row(text_indices, spans, len(texts)),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _compute_block_buckets(
    hashes: np.ndarray, ends: np.ndarray, block_size: int, num_buckets: int
) -> np.ndarray:
    return (
        combine_hashes(hashes[ends - offset] for offset in range(block_size, 0, -1))
        % num_buckets
    )


def _compute_window_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, num_buckets: int
) -> np.ndarray:
    block_size = min(BLOCK_WORDS, length)
    prefix_hashes = combine_hashes(
        hashes[starts + offset] for offset in range(max(length - block_size, 1))
    )
    return (
        _compute_block_buckets(hashes, starts + length, block_size, num_buckets) << 32
        | prefix_hashes >> 32
    )


def _merge_overlaps(overlaps: Column) -> Column:
    """One overlap from those that several scans found in the same text."""
    spans = flatten(overlaps.spans)

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = struct(
            last_span.start.alias("start"),
            greatest(last_span.end, span.end).alias("end"),
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(span.start <= last_span.end, merged_spans).otherwise(
            array_append(acc, span)
        )

    return struct(
        overlaps[0].n_words.alias("n_words"),
        aggregate(sort_array(spans), array().cast(SPANS_SCHEMA), merge_span).alias(
            "spans"
        ),
        sort_array(array_distinct(flatten(overlaps.item_ids))).alias("item_ids"),
    )
