"""Vectorized word tokenization and hashing of text chunks, operating directly on Arrow byte buffers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# A task's working memory scales with this chunk size or the longest text, whichever is larger.
CHUNK_BYTES = 1 << 20
# Per-row overhead added when sizing chunks, which limits a chunk of tiny texts to 4,096 rows.
ROW_BYTES = 256

SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# Split on ASCII whitespace.
SPACE_SEPARATED = _build_translation_table(b" \t\n\v\f\r", fold_case=False)
# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to text columns in bounded chunks, without splitting any text."""

    def apply_in_chunks(*columns):
        return pa.concat_arrays(
            [
                func(*(texts[rows] for texts in columns))
                for rows in iter_chunk_slices(*columns)
            ]
        )

    text_udf = arrow_udf(apply_in_chunks, result_type)
    return lambda *texts: text_udf(
        *(
            (col(text) if isinstance(text, str) else text).cast("string")
            for text in texts
        )
    )


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices that split the text columns into chunks of about ``CHUNK_BYTES``."""
    sizes = ROW_BYTES + sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers to well-distributed hashes with one SplitMix64 step."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on their order."""
    combined, *remaining = hash_arrays
    for hashes in remaining:
        combined = combined * np.uint64(0xD6E8FEB86659FD93) + hashes
    return splitmix64(combined)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and zero-based position in its group, given contiguous group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def group_values_by_row(
    row_idx: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_idx`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(row_count + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch. Null texts have no words.

    ``data`` holds the concatenated bytes, with every separator replaced by a space and a space after each
    text. Text ``t`` starts at byte ``text_starts[t]`` and at word ``first[t]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts with the ``SPACE_SEPARATED`` or ``ALPHANUMERIC`` translation table."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        text_starts = np.append(0, np.cumsum(pc.binary_length(delimited).to_numpy()))
        raw_bytes = (
            delimited.buffers()[2][: text_starts[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        data = np.frombuffer(
            raw_bytes.translate(translation_table) + b" " * 8, np.uint8
        )
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_idx, side="right") - 1

    def spelling(self, word_idx: np.ndarray) -> pa.Array:
        """Return the bytes of each given word."""
        buffers = [
            None,
            pa.py_buffer(np.append(self.edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_separators.take(2 * word_idx)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        lengths = self.ends - self.starts
        word_idx, block_idx = expand_group_indices((lengths + 7) // 8)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = 8 * np.maximum(8 * (block_idx + 1) - lengths[word_idx], 0).astype(
            np.uint64
        )
        blocks = uint64_view[self.starts[word_idx] + 8 * block_idx] << excess_bits
        salts = (block_idx + (lengths[word_idx] << 32)).astype(np.uint64)
        return np.add.reduceat(
            combine_hashes([salts, blocks]), np.flatnonzero(block_idx == 0)
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's text index, first word index and hash. A text of 1 to ``n`` words yields one n-gram."""
        text_idx, position = expand_group_indices(self.counts)
        padded_idx = np.arange(len(text_idx)) + text_idx * n
        padded = np.zeros(len(text_idx) + (len(self.counts) + 1) * n, np.uint64)
        padded[padded_idx] = self.hashes()
        hashes = combine_hashes(
            padded[offset : len(padded) - n + offset] for offset in range(n)
        )
        word_idx = np.flatnonzero(
            (position + n <= self.counts[text_idx]) | (position == 0)
        )
        return text_idx[word_idx], word_idx, hashes[padded_idx[word_idx]]
