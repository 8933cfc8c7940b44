"""Seed-and-extend detection of periodic word runs (tandem repeats), as seen in generation loops and spam.

A *run* is a word span with smallest period q that is at least 2q and ``min_words`` long and cannot be extended in
either direction. It matches itself at *lag* q for at least ``max(q, min_words - q)`` words.

1. Index the k-grams that repeat within a text, where k is the overlap a run guarantees: half of ``min_words``
   for the shortest lags, doubling each time the lag doubles.
2. Pair the occurrences of a k-gram whose distance is in that lag range. Each pair is a *seed* on its lag's diagonal.
3. Extend the seeds from left to right, tracking how far each diagonal is covered. Each run is extended only once,
   skipping its later seeds and the multiples of its period.

Words are compared exactly, without hashing. A text of n words has O(n log n) seeds in the worst case.
Each text is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from mealgrid.llm.frames import get_unused_column_name
from mealgrid.llm.words import (
    SPACE_SEPARATED,
    Words,
    expand_group_indices,
    group_values_by_row,
    make_text_udf,
)

MIN_WORDS = 12
RUN_FIELDS = ("start", "length", "period")
RUN_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def find_runs(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed``, computed from each row's full ``text``, replacing any columns with those names.

    ``runs``       ``start`` (zero-based word index), ``length`` and ``period``, ordered by start, then period
    ``collapsed``  the text with each run's words after its first period removed, along with their leading whitespace

    Tokenization splits on ASCII whitespace and is case-sensitive. Runs may overlap or nest. A null text has no runs
    and stays null. Task memory scales with the longest text. Duplicate rows are preserved, empty input gives empty
    output, and other columns pass through.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    temp_col = get_unused_column_name(docs, "found")
    result = make_text_udf(
        partial(_find_runs_in_chunk, min_words=min_words), RUN_RESULT_SCHEMA
    )(make_valid_utf8("text"))
    output_cols = {
        "runs": col(temp_col)["runs"],
        "collapsed": coalesce(col(temp_col)["collapsed"], "text"),
    }
    return docs.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def summarize_runs(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Return a fixed-size summary of the :func:`find_runs` output for each row of ``doc_id`` and ``text``.

    ``n_runs``            the number of runs
    ``start``, ``length``, ``period``, ``exponent_milli``
                          the longest run, and its length in thousandths of its period; null if there are no runs.
                          Ties are broken by lowest start, then period
    ``runs_sha256``       the digest of one ``start,length,period`` line per run
    ``collapsed_sha256``  the digest of the remaining words, joined by single spaces

    A null or empty text has no runs, and both digests are those of the empty string. Other columns are ignored.
    """
    sort_keys = transform(
        "runs", lambda run: struct(-run.length, run.start, run.period, run.alias("run"))
    )
    doc_runs = find_runs(docs.select("doc_id", "text"), min_words=min_words).withColumn(
        "longest", array_min(sort_keys).run
    )
    lines = transform(
        "runs",
        lambda run: concat(concat_ws(",", *(run[f] for f in RUN_FIELDS)), lit("\n")),
    )
    normalized_text = trim(
        regexp_replace(coalesce("collapsed", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return doc_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


@dataclass(frozen=True)
class GramIndex:
    """Index of the k-grams of ``length`` words that occur more than once.

    ``places`` holds their start positions, sorted by k-gram and then position. ``names`` holds an id for every word
    position; two positions share an id if and only if the same k-gram starts at both.
    """

    length: int
    places: np.ndarray
    names: np.ndarray

    @classmethod
    def of(
        cls, length: int, positions: np.ndarray, keys: np.ndarray, word_count: int
    ) -> "GramIndex":
        """Index the k-grams identified by ``keys``. Their ``positions`` must be ascending within each key."""
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[order[is_repeated]]
        gram_ids = ~np.arange(word_count)
        gram_ids[positions] = np.cumsum(is_boundary[:-1][is_repeated]) - 1
        return cls(length, positions, gram_ids)

    def lengthened(self, length: int) -> "GramIndex":
        """Index longer k-grams by prefix doubling. Each is keyed by two covering k-grams, which must both repeat."""
        index, word_count = self, len(self.names)
        while shift := min(index.length, length - index.length):
            positions = index.places[index.places + shift < word_count]
            positions = positions[index.names[positions + shift] >= 0]
            keys = index.names[positions] * word_count + index.names[positions + shift]
            index = GramIndex.of(index.length + shift, positions, keys, word_count)
        return index

    def pairs(self, lags: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and lag of equal k-gram pairs within ``lags``, including the first pair of every match.

        A k-gram that mostly overlaps its previous occurrence only continues a repeat. If both in a pair do, an earlier
        pair lies on the same diagonal. So each pair must include a *head*, and any k-gram has few heads in range.
        """
        # Offset positions by k-gram id so that different k-grams are further apart than any lag.
        coords = self.names[self.places] * (len(self.names) + lags.stop) + self.places
        is_head = np.diff(coords, prepend=-lags.stop) > self.length // 2

        def find_pairs_in_range(
            left_mask: np.ndarray, right_coords: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            start, end = (
                np.searchsorted(right_coords, coords[left_mask] + lag)
                for lag in (lags.start, lags.stop)
            )
            left, offset = expand_group_indices(end - start)
            return (
                self.places[left_mask][left],
                right_coords[start[left] + offset] - coords[left_mask][left],
            )

        pair_batches = find_pairs_in_range(is_head, coords), find_pairs_in_range(
            ~is_head, coords[is_head]
        )
        positions, distances = np.concatenate(pair_batches, axis=1)
        return positions, distances


def find_sequence_runs(
    token_ids: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for each run in a sequence of non-negative ids, by start and then period."""
    covered_until: dict[int, int] = {}
    for start, lag, match_length in _find_seed_matches(token_ids, min_words):
        if start >= covered_until.get(lag, 0):
            length = lag + _extend_match(token_ids, start, lag, match_length)
            yield start, length, lag
            covered_until.update(
                (multiple, start + length - multiple)
                for multiple in range(lag, length - lag + 1, lag)
            )


def _find_seed_matches(
    token_ids: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Return position, lag and known match length for seeds long enough to form a run, by position and then lag."""
    unigrams = GramIndex.of(1, np.arange(len(token_ids)), token_ids, len(token_ids))
    index = unigrams.lengthened((min_words + 1) // 2)
    min_lag = 1
    seed_batches = [np.empty((3, 0), np.int64)]
    while len(index.places):
        positions, lags = index.pairs(range(min_lag, 2 * index.length))
        seeds = np.stack([positions, lags, np.maximum(lags, min_words - lags)])
        positions, lags, required_lengths = seeds = seeds[
            :, seeds.sum(axis=0) <= len(token_ids)
        ]
        # The required match is shorter than two k-grams, so the seed and the last k-gram cover all of it.
        last_gram_starts = positions + required_lengths - index.length
        seed_batches.append(
            seeds[
                :, index.names[last_gram_starts] == index.names[last_gram_starts + lags]
            ]
        )
        min_lag = 2 * index.length
        index = index.lengthened(min_lag)
    seeds = np.concatenate(seed_batches, axis=1)
    return zip(*map(memoryview, seeds[:, np.lexsort(seeds[::-1])]), strict=True)


def _extend_match(
    token_ids: np.ndarray, start: int, lag: int, match_length: int
) -> int:
    """Return the common prefix length at ``start`` and ``start + lag``. Steps double, so cost scales with the match."""
    step = 16
    while True:
        shifted = token_ids[
            start + lag + match_length : start + lag + match_length + step
        ]
        is_equal = np.append(
            shifted
            == token_ids[start + match_length : start + match_length + len(shifted)],
            False,
        )
        match_length += (extension := int(is_equal.argmin()))
        if extension < step:
            return match_length
        step *= 2


def _find_runs_in_chunk(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return the runs and collapsed text for each text in a chunk. The collapsed text is null if unchanged."""
    words = Words.split(texts, SPACE_SEPARATED)
    encoded = words.spelling(np.arange(len(words.starts))).dictionary_encode()
    # Give each text a disjoint range of token ids so that matches cannot cross text boundaries.
    token_ids = (
        np.repeat(np.arange(len(texts)), words.counts) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    starts, lengths, periods = (
        np.array([*find_sequence_runs(token_ids, min_words)], np.int64).reshape(-1, 3).T
    )

    run_rows = words.text_of(starts)
    runs = pa.StructArray.from_arrays(
        [starts - words.first[run_rows], lengths, periods], RUN_FIELDS
    )
    spans = (
        words.ends[np.stack([starts + periods, starts + lengths], axis=1) - 1]
        - words.text_starts[run_rows, None]
    )
    collapsed = [None] * len(texts)
    for row, first, count in zip(
        *np.unique(run_rows, return_index=True, return_counts=True), strict=True
    ):
        collapsed[row] = _remove_spans(
            texts[row].as_buffer().to_pybytes(), spans[first : first + count].tolist()
        )
    columns = [
        group_values_by_row(run_rows, runs, len(texts)),
        pa.array(collapsed, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    segments, position = [], 0
    for start, end in sorted(spans):
        segments.append(text[position:start])
        position = max(position, end)
    return b"".join([*segments, text[position:]])
