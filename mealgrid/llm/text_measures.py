"""Word, symbol and repetition counts over a full text, as built-in column expressions.

All metrics are computed within the row, in O(n log n) time for n words, so no shuffle is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from mealgrid.llm.frames import let

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def compute_text_metrics(
    text: Column | str, window_words: int = WINDOW_WORDS
) -> Column:
    """Return a struct of text metrics. Words are split on ASCII whitespace, and null text is treated as empty.

    ``n_words``         number of words
    ``word_chars``      number of code points in those words
    ``n_symbols``       number of characters that are in ``SYMBOLS``
    ``n_lines``         number of non-blank lines, split on line feeds
    ``n_dup_lines``     number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``  number of words covered by any window of ``window_words`` words that occurs more than once
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_covered_words(
                _find_repeated_windows(words, window_words), window_words
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _find_repeated_windows(words: Column, width: int) -> Column:
    """Return the start offsets of windows that occur more than once, in ascending order.

    A hash prefilter rules out most texts. For the rest, each window is serialized with its offset appended, then
    sorted so that duplicates are adjacent. Equality depends only on the words, so hash collisions are harmless.
    """

    def serialize_window(word: Column, start: Column) -> Column:
        return concat_ws(
            " ",
            word,
            *(get(words, start + offset) for offset in range(1, width)),
            start,
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def start_if_repeated(entry: Column, index: Column) -> Column:
            window = concat(substring_index(entry, " ", width), lit(" "))
            is_duplicate = get(entries, index - 1).startswith(window) | get(
                entries, index + 1
            ).startswith(window)
            return when(is_duplicate, substring_index(entry, " ", -1).cast("int"))

        return sort_array(array_compact(transform(entries, start_if_repeated)))

    windows = F.slice(
        transform(words, serialize_window), 1, greatest(size(words) - width + 1, lit(0))
    )
    may_repeat = size(array_distinct(_window_hashes(words, width))) < size(words)
    return when(may_repeat, let(sort_array(windows), find_duplicate_starts)).otherwise(
        array()
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the ``width``-word window starting at each word by combining the hashes of two half-width windows."""
    if width == 1:
        return words

    def combine_halves(hashes: Column) -> Column:
        return transform(
            hashes,
            lambda left_hash, start: xxhash64(
                left_hash, get(hashes, start + width // 2)
            ),
        )

    return let(_window_hashes(words, width - width // 2), combine_halves)


def _count_covered_words(starts: Column, width: int) -> Column:
    """Count the words in the union of the windows beginning at ``starts``, which must be in ascending order."""

    def add_window(acc: Column, start: Column) -> Column:
        word_count = acc.words + least(start + width - acc.end, lit(width))
        return struct(word_count.alias("words"), (start + width).alias("end"))

    return aggregate(
        starts, struct(lit(0).alias("words"), lit(0).alias("end")), add_window
    ).words
