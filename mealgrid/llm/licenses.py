"""Find license texts and notices in documents, even where they are reflowed or lightly edited.

Each template is fingerprinted by winnowing its word trigram hashes (Schleimer, Wilkerson and Aiken,
SIGMOD 2003), and the fingerprints are stored in an inverted index. Any six consecutive words shared by a document
and a template contain a fingerprint. A hit gives a candidate template and its expected start position. The template
is aligned with the text only there, using banded Smith-Waterman around that diagonal.

A template may have required words and a wildcard, for example between "under" and a license name. Both are
enforced during alignment. Wildcard templates are indexed by license name, even if it is shorter than a trigram.

The corpus is scanned once, with no shuffle.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mealgrid.llm.license_templates import LicenseTemplate, build_standard_templates
from mealgrid.llm.words import (
    ALPHANUMERIC,
    SPACE,
    Words,
    combine_hashes,
    expand_group_indices,
    group_values_by_row,
    make_text_udf,
)

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
# Maximum distance, in words, between an alignment and its seed diagonal. For templates without a wildcard, the
# band is also capped at a third of the template length, so that consecutive copies are matched separately.
MAX_BAND = 24
# Limit the total size because templates are shipped to every task.
MAX_TEMPLATE_BYTES = 16 * 1024**2
CANDIDATE_BATCH_SIZE = 4096

# Each alignment cell packs score, match count and start offset into one integer, so a maximum propagates all three.
FIELD_BITS = 18
FIELD_MASK = 2**FIELD_BITS - 1
ONE_WORD = 1 << FIELD_BITS
ONE_POINT = 1 << 2 * FIELD_BITS
# The FORBIDDEN penalty outweighs any number of matches.
MATCH = 2
MISMATCH = -1
GAP = -1
FORBIDDEN = -(2**FIELD_BITS)

OPEN_FOR_WORDS, OPEN_FOR_NAMES = "<...>", "<|>"
# Words that <...> skips without penalty, modifiers that would imply another license there, and words that join names.
LINKING_WORDS = "the a an term terms condition conditions provisions and or of in either both following set out forth"
MODIFIER_WORDS = (
    "lesser library affero modified non not no other than except unlike without"
)
JOINING_WORDS = "and or with only later exception"
# Match a negation directly before a notice, and a suffix that extends its license name into a longer one.
NEGATION_PATTERN = re.compile(
    rb"(?:\b(?:[Nn]ot|NOT|never|no longer)|n't)[\s*#/]+(?:(?!only)[a-z]+[\s*#/]+){0,2}[a-z]\Z"
)
NAME_CONTINUATION_PATTERN = re.compile(rb"-(?!only|or-later)\w")

MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)

# Maps a template word index and an array of text positions to a value for each position.
AlignmentRule = Callable[[int, np.ndarray], np.ndarray | int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_coverage: float = 0.7,
    name: str = "licenses",
) -> DataFrame:
    """Add an array column ``name`` with the license matches in each ``text``, ordered by position.

    ``license``       the template's license
    ``coverage``      the fraction of template words matched by the alignment; at least ``min_coverage``
    ``start, end``    the zero-based span in code points, with ``end`` exclusive

    Case, punctuation and line breaks are ignored, and texts are never truncated. Overlapping matches are resolved
    by highest score, then highest coverage, then template order. Notices may share a prefix, as in
    "MIT OR GPL-3.0". Negated notices, such as "not licensed under", are not reported.

    Null or empty text yields an empty array. Duplicate rows get identical results, empty input yields empty output,
    and an existing column ``name`` is replaced.
    """
    index = TemplateIndex.build(
        build_standard_templates() if templates is None else templates, min_coverage
    )
    return docs.withColumn(name, make_text_udf(index.matches, MATCHES_SCHEMA)("text"))


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes, min(window_size, len(hashes))
    )
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: np.ndarray,
    words: np.ndarray,
    diagonals: np.ndarray,
    bounds: np.ndarray,
    band: int,
    required: Collection[int] = (),
    can_match: AlignmentRule = lambda row, positions: True,
    gap_penalty: AlignmentRule = lambda row, positions: GAP,
) -> np.ndarray:
    """Find the best local alignment of ``template`` within ``band`` of each diagonal and within its ``bounds``.

    The template's ``required`` words must match. Returns four rows: score (0 if there is no alignment), match count,
    first word index and last word index. Vectorized across diagonals, one template word at a time.
    """
    offsets = np.arange(2 * band + 1)
    unreachable = FORBIDDEN * ONE_POINT
    origins = diagonals - band
    first_required = min(required, default=np.inf)
    last_required = max(required, default=0)
    cells = np.full((len(diagonals), len(offsets) + 1), unreachable)
    best, best_end = np.zeros((2, len(diagonals)), np.int64)
    for row, expected in enumerate(template):
        positions = origins[:, None] + row + offsets
        is_match = (
            (words.take(positions, mode="clip") == expected)
            & (positions >= bounds[:, :1])
            & (positions < bounds[:, 1:])
        )
        previous = cells[:, :-1]
        if row <= first_required:
            previous = np.where(previous >= ONE_POINT, previous, row + offsets)
        mismatch, gap = (FORBIDDEN, FORBIDDEN) if row in required else (MISMATCH, GAP)
        diagonal_scores = previous + np.where(
            is_match & can_match(row, positions),
            MATCH * ONE_POINT + ONE_WORD,
            mismatch * ONE_POINT,
        )
        scores = np.maximum(
            np.maximum(diagonal_scores, cells[:, 1:] + gap * ONE_POINT), unreachable
        )
        # Skipping text words accumulates gap penalties along the row, so the recurrence reduces to a running maximum.
        cumulative_penalty = (
            np.cumsum(
                np.broadcast_to(gap_penalty(row, positions), positions.shape), axis=1
            )
            * ONE_POINT
        )
        cells[:, :-1] = (
            np.maximum.accumulate(scores - cumulative_penalty, axis=1)
            + cumulative_penalty
        )
        if row >= last_required:
            best_end = np.where(
                cells.max(axis=1) > best, row + cells.argmax(axis=1), best_end
            )
            best = np.maximum(best, cells.max(axis=1))
    match_counts = best // ONE_WORD & FIELD_MASK
    best_start = best & FIELD_MASK
    return np.stack(
        [best // ONE_POINT, match_counts, origins + best_start, origins + best_end]
    )


def _hash_words(text: str) -> np.ndarray:
    return Words.split(pa.array([text]), ALPHANUMERIC).hashes()


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    count = max(len(hashes) - ngram_size + 1, 0)
    return combine_hashes(
        hashes[offset : offset + count] for offset in range(ngram_size)
    )


@dataclass(frozen=True)
class Wording:
    """A template's word hashes, ``required`` indices and optional wildcard (``opening``) before word ``name_start``."""

    words: np.ndarray
    required: frozenset[int]
    opening: str
    name_start: int

    @classmethod
    def parse(cls, text: str) -> "Wording":
        """Parse template text using the markers documented in :class:`LicenseTemplate`."""
        prefix, wildcard, name = (
            *re.split(r"(<\.\.\.>|<\|>)", text, maxsplit=1),
            "",
            "",
        )[:3]
        segments = [
            _hash_words(segment)
            for segment in (*re.split(r"\{\{(.*?)\}\}", prefix, flags=re.DOTALL), name)
        ]
        words, (segment_ids, _) = np.concatenate(segments), expand_group_indices(
            np.array([len(segment) for segment in segments])
        )
        name_start = len(words) - len(segments[-1]) if wildcard else 0
        if not bool(wildcard) <= name_start < len(words):
            raise ValueError(
                f"a template needs words, also on both sides of an open place: {text!r}"
            )
        return cls(
            words,
            frozenset(np.flatnonzero(segment_ids % 2).tolist()),
            wildcard,
            name_start,
        )

    @property
    def band(self) -> int:
        """The maximum distance, in words, between an alignment and its diagonal."""
        return MAX_BAND if self.opening else min(MAX_BAND, len(self.words) // 3)


@dataclass(frozen=True)
class Chunk:
    """A batch of tokenized texts with word hashes, plus ``raw`` bytes at the same offsets for punctuation checks."""

    words: Words
    hashes: np.ndarray
    raw: bytes

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunk":
        """Split the texts into words."""
        words = Words.split(texts, ALPHANUMERIC)
        return cls(
            words,
            words.hashes(),
            b" ".join([*texts.cast(pa.binary()).fill_null(b"").to_pylist(), b""]),
        )

    def bytes_after(self, positions: np.ndarray) -> np.ndarray:
        """Return the two bytes after each of the given words, stacked along a new first axis."""
        ends = self.words.edges.take(2 * positions + 1, mode="clip")
        return np.frombuffer(self.raw, np.uint8).take([ends, ends + 1], mode="clip")

    def is_disowned(self, first_word: int, last_word: int) -> bool:
        """Check whether the notice in this word span is negated, or its license name is a prefix of a longer one."""
        words = self.words
        context_start = words.starts[
            max(first_word - 4, words.first[words.text_of(first_word)])
        ]
        is_negated = NEGATION_PATTERN.search(
            self.raw[context_start : words.starts[first_word] + 1]
        )
        return bool(
            is_negated
            or NAME_CONTINUATION_PATTERN.match(self.raw, words.ends[last_word])
        )


@dataclass(frozen=True)
class TemplateIndex:
    """Parsed templates and, per n-gram size, an inverted index from sorted fingerprints to template and word offset.

    ``costs`` maps each wildcard type to its penalty-free words and its forbidden words; None forbids all other words.
    """

    licenses: pa.Array
    wordings: list[Wording]
    fingerprints: dict[int, np.ndarray]
    costs: dict[str, tuple[np.ndarray, np.ndarray | None]]
    min_coverage: float

    @classmethod
    def build(
        cls, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> "TemplateIndex":
        """Build the index from the templates' winnowed fingerprints."""
        wordings = [Wording.parse(text) for _, text in templates]
        max_words = max((len(wording.words) for wording in wordings), default=0)
        if (
            not 0 < max_words * MATCH < FIELD_MASK
            or sum(len(text) for _, text in templates) > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                "there are no templates, or they are too large for one scan"
            )

        entries_by_size: dict[int, list] = {}
        for template_id, wording in enumerate(wordings):
            indexed_words = wording.words[wording.name_start :]
            ngrams = _hash_ngrams(
                indexed_words, ngram_size := min(NGRAM_SIZE, len(indexed_words))
            )
            new_entries = (
                (int(ngrams[i]), template_id, wording.name_start + i)
                for i in winnow(ngrams, WINNOW_WINDOW).tolist()
            )
            entries_by_size.setdefault(ngram_size, []).extend(new_entries)
        fingerprints = {
            size: np.array(sorted(entries), np.uint64).T
            for size, entries in entries_by_size.items()
        }

        name_hashes = (
            wording.words[wording.name_start :]
            for wording in wordings
            if wording.opening == OPEN_FOR_NAMES
        )
        costs = {
            OPEN_FOR_WORDS: (_hash_words(LINKING_WORDS), _hash_words(MODIFIER_WORDS)),
            OPEN_FOR_NAMES: (
                np.unique(np.concatenate([_hash_words(JOINING_WORDS), *name_hashes])),
                None,
            ),
        }
        licenses = pa.array([license for license, _ in templates], pa.string())
        return cls(licenses, wordings, fingerprints, costs, min_coverage)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text, conforming to ``MATCHES_SCHEMA``."""
        chunk = Chunk.of(texts)
        words = chunk.words
        is_matched = np.zeros(words.first[-1], bool)
        accepted = []
        for _, unmatched_fraction, template_id, first_word, last_word in sorted(
            self._alignments(chunk)
        ):
            wording = self.wordings[template_id]
            exclusive_span = slice(
                (
                    last_word + 1 + wording.name_start - len(wording.words)
                    if wording.opening
                    else first_word
                ),
                last_word + 1,
            )
            if not is_matched[exclusive_span].any() and not (
                wording.opening and chunk.is_disowned(first_word, last_word)
            ):
                is_matched[exclusive_span] = True
                accepted.append(
                    (first_word, last_word, template_id, 1 - unmatched_fraction)
                )

        match_rows = np.array(sorted(accepted), float).reshape(-1, 4)
        first_word, last_word, template_id = match_rows[:, :3].T.astype(np.int64)
        text_ids = words.text_of(first_word)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_start = to_code_point_offsets(words.text_starts[text_ids])
        start = to_code_point_offsets(words.starts[first_word]) - text_start
        end = to_code_point_offsets(words.ends[last_word]) - text_start
        columns = [self.licenses.take(template_id), match_rows[:, 3], start, end]
        matches = pa.StructArray.from_arrays(
            columns, ["license", "coverage", "start", "end"]
        )
        return group_values_by_row(text_ids, matches, len(texts))

    def _candidates(self, chunk: Chunk) -> np.ndarray:
        """Return distinct (template id, text id, expected start word) rows, sorted by template id.

        Every n-gram in the texts is looked up, so templates shorter than a winnowing window are also found.
        """
        candidates = []
        for ngram_size, (fingerprints, *postings) in self.fingerprints.items():
            ngrams, (template_ids, offsets) = _hash_ngrams(
                chunk.hashes, ngram_size
            ), np.array(postings, np.int64)
            probes = np.flatnonzero(
                np.isin(ngrams >> 44, fingerprints >> 44, kind="table")
            )
            lower_bounds = np.searchsorted(fingerprints, ngrams[probes])
            probe_ids, hit_offsets = expand_group_indices(
                np.searchsorted(fingerprints, ngrams[probes], side="right")
                - lower_bounds
            )
            entry_ids = lower_bounds[probe_ids] + hit_offsets
            positions = probes[probe_ids]
            candidates.append(
                np.column_stack(
                    [
                        template_ids[entry_ids],
                        chunk.words.text_of(positions),
                        positions - offsets[entry_ids],
                    ]
                )
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def _alignments(self, chunk: Chunk) -> Iterator[tuple]:
        """Yield (-score, unmatched fraction, template id, first word, last word) for each qualifying alignment."""
        candidates = self._candidates(chunk)
        _, group_offsets = expand_group_indices(np.bincount(candidates[:, 0]))
        for batch in np.split(
            candidates, np.flatnonzero(group_offsets % CANDIDATE_BATCH_SIZE == 0)
        )[1:]:
            template_id, (_, text_ids, diagonals) = int(batch[0, 0]), batch.T
            num_words = len(self.wordings[template_id].words)
            bounds = np.column_stack(
                [chunk.words.first[text_ids], chunk.words.first[text_ids + 1]]
            )
            alignments = self._aligned(
                self.wordings[template_id], chunk, diagonals, bounds
            )
            scores, match_counts = alignments[:2]
            for score, count, *span in alignments[
                :, (scores > 0) & (match_counts >= self.min_coverage * num_words)
            ].T.tolist():
                yield -score, 1 - count / num_words, template_id, *span

    def _aligned(
        self, wording: Wording, chunk: Chunk, diagonals: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        prefix_end = wording.name_start - 1

        def can_match(row: int, positions: np.ndarray) -> np.ndarray | bool:
            if row == prefix_end and wording.opening == OPEN_FOR_NAMES:
                return np.isin(chunk.bytes_after(positions), list(b":=")).any(axis=0)
            # Anchor the license name to its seed diagonal so that multiple names in one band are each matched.
            return (
                positions == diagonals[:, None] + row
                if wording.opening and row > prefix_end
                else True
            )

        def compute_gap_penalty(row: int, positions: np.ndarray) -> np.ndarray | int:
            if row != prefix_end:
                return FORBIDDEN if {row, row + 1} <= wording.required else GAP
            skipped, (penalty_free, forbidden) = (
                chunk.hashes.take(positions, mode="clip"),
                self.costs[wording.opening],
            )
            if forbidden is None:
                return np.where(np.isin(skipped, penalty_free), 0, FORBIDDEN)
            delimiter, next_byte = chunk.bytes_after(positions)
            ends_clause = np.isin(delimiter, list(b".,;:!?")) & (next_byte <= SPACE)
            return np.select(
                [
                    np.isin(skipped, penalty_free),
                    ends_clause | np.isin(skipped, forbidden),
                ],
                [0, FORBIDDEN],
                GAP,
            )

        rules = wording.required, can_match, compute_gap_penalty
        return align_in_band(
            wording.words, chunk.hashes, diagonals, bounds, wording.band, *rules
        )
