"""Exact nearest-neighbor join on names, with a maximum edit distance of two.

If a known name is split into three segments, two edits leave at least one intact and near its original position
(Li et al., *Pass-Join*, VLDB 2011), so candidates come from an equi-join with segments as blocking keys. A segment
shared by many names would make that join quadratic. Names in these oversized blocks are matched on their remaining
text instead: by its segments if it is long, and otherwise by its variants with up to two characters deleted
(Bocek et al., *FastSS*, 2007).
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    substring,
    xxhash64,
    zip_with,
)

from mealgrid.operators.ranking import first_row_per_group
from mealgrid.sources.storage import materialize, materialize_table

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# A block is oversized if more than this many names share its segment.
BLOCK_SIZE_THRESHOLD = 200

# Deletion variants grow quadratically with length, so longer remainders are segmented again.
SHORT_REMAINDER_LENGTH = 24


def match_nearest_names(
    texts: DataFrame,
    known_names: DataFrame,
    scope_keys: Sequence[str],
    max_block_size: int = BLOCK_SIZE_THRESHOLD,
) -> DataFrame:
    """Add the closest ``matched_name`` and its ``distance``. Both are null if no name is within two edits.

    For each value of ``scope_keys``, ``texts`` must be unique on ``text``, and ``known_names`` must be unique on
    ``name`` and include ``uses``. Ties are broken by highest ``uses``, then by code point
    order. ``max_block_size`` affects only the join strategy, never the result.
    """
    texts = materialize(texts)
    known_names = materialize(known_names.select(*scope_keys, "name", "uses"))
    join_keys = [*scope_keys, "text"]
    candidates = reduce(
        DataFrame.unionByName,
        _candidates(texts.select(*join_keys), known_names, scope_keys, max_block_size),
    )
    scored = candidates.withColumn("distance", levenshtein("text", "name", MAX_EDITS))
    best_matches = first_row_per_group(
        scored.filter(col("distance") >= 0),
        join_keys,
        ["distance", *_most_used_first()],
    )
    return texts.join(
        best_matches.select(*join_keys, col("name").alias("matched_name"), "distance"),
        join_keys,
        "left",
    )


def _most_used_first() -> list[Column]:
    return [desc("uses"), asc("name")]


def _candidates(
    texts: DataFrame,
    known_names: DataFrame,
    scope_keys: Sequence[str],
    max_block_size: int,
) -> Iterator[DataFrame]:
    """Yield candidate pairs covering every best match. A match requires the same ``group`` and a matching ``rest``."""
    block_key = xxhash64(lit(0), *scope_keys)
    texts = texts.withColumns({"group": block_key, "rest": col("text")})
    known_names = known_names.withColumns({"group": block_key, "rest": col("name")})
    while True:
        probes, index = _build_probe_segments(texts), _build_index_segments(known_names)
        oversized_blocks = materialize(
            index.groupBy("group")
            .count()
            .filter(col("count") > max_block_size)
            .select("group")
        )
        yield _join_candidates(
            probes,
            index.join(oversized_blocks, "group", "left_anti"),
            scope_keys,
            ["group"],
        )
        if oversized_blocks.isEmpty():
            return

        affix_lengths = materialize(
            _common_affix_lengths(index.join(oversized_blocks, "group", "left_semi"))
        )
        trimmed_text = substring(
            "rest", col("head") + 1, length("rest") - col("head") - col("tail")
        )
        texts, known_names = (
            materialize_table(
                df.join(affix_lengths, "group")
                .withColumn("rest", trimmed_text)
                .drop("head", "tail")
                .distinct()
            )
            for df in (probes, index)
        )
        yield _find_deletion_candidates(
            *(df.filter("is_short").drop("is_short") for df in (texts, known_names)),
            scope_keys,
        )
        texts, known_names = (
            df.filter("not is_short").drop("is_short") for df in (texts, known_names)
        )


def _common_affix_lengths(index: DataFrame) -> DataFrame:
    """Return each group's common prefix (``head``) and suffix (``tail``) lengths, and whether the text between is short.

    Trimming the same number of characters from the same end of two strings never increases their edit distance.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        return greatest(
            array_position(zip_with(min_chars, max_chars, lambda a, b: a == b), False)
            - 1,
            lit(0),
        )

    prefix_length = common_prefix_length(col("rest")).cast("int")
    suffix_length = common_prefix_length(reverse("rest")).cast("int")
    is_short = (
        F.max(length("rest")) - prefix_length - suffix_length <= SHORT_REMAINDER_LENGTH
    )
    return index.groupBy("group").agg(
        prefix_length.alias("head"),
        suffix_length.alias("tail"),
        is_short.alias("is_short"),
    )


def _join_candidates(
    texts: DataFrame,
    known_names: DataFrame,
    scope_keys: Sequence[str],
    block_keys: Sequence[str],
) -> DataFrame:
    return texts.join(known_names, [*scope_keys, *block_keys]).select(
        *scope_keys, "text", "name", "uses"
    )


def _extract_segment(
    df: DataFrame, name_length: Column, shift: Column | int = 0
) -> DataFrame:
    """Hash segment ``number`` into ``group`` and remove it from ``rest``, locating it by ``name_length`` and ``shift``."""
    segment_index = col("number")
    start, end = (
        floor(boundary * name_length / NUM_SEGMENTS).cast("int") + shift
        for boundary in (segment_index, segment_index + 1)
    )
    block_key = xxhash64(
        "group", name_length, segment_index, substring("rest", start + 1, end - start)
    )
    return df.withColumns(
        {
            "group": block_key,
            "rest": concat(left("rest", start), substr("rest", end + 1)),
        }
    )


def _build_index_segments(known_names: DataFrame) -> DataFrame:
    exploded = known_names.withColumn("number", explode(lit(list(range(NUM_SEGMENTS)))))
    return _extract_segment(exploded, length("rest")).select(*known_names.columns)


def _build_probe_segments(texts: DataFrame) -> DataFrame:
    """Generate every segment a text could share with a name within two edits. ``extra`` is their length difference."""
    # At least one intact segment has no more edits than segments before it, and likewise after it.
    probe_structs = [
        f"struct({length_diff} AS extra, {segment_index} AS number, {shift} AS shift)"
        for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
        for segment_index in range(NUM_SEGMENTS)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment_index
    ]
    exploded = texts.selectExpr("*", f"inline(array({', '.join(probe_structs)}))")
    return _extract_segment(
        exploded, length("rest") - col("extra"), col("shift")
    ).select(*texts.columns)


def _find_deletion_candidates(
    texts: DataFrame, known_names: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    position_cols = ["first", "second"]
    # Names that differ only at the deleted positions have the same alignment, so keep only the top-ranked one.
    name_variants = first_row_per_group(
        _generate_deletion_variants(known_names),
        [*scope_keys, "group", "remainder", *position_cols],
        _most_used_first(),
    )
    # Runs of repeated characters produce duplicate variants, so deduplicate before joining.
    join_inputs = (
        df.drop("rest", *position_cols).distinct()
        for df in (_generate_deletion_variants(texts), name_variants)
    )
    return _join_candidates(*join_inputs, scope_keys, ["group", "remainder"]).distinct()


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate each ``remainder`` by deleting positions ``first`` < ``second`` from ``rest``; 0 means no deletion."""
    text = col("rest")
    first_pos = col("first")
    second_pos = col("second")

    def delete_char(source: Column, position: Column) -> Column:
        return concat(left(source, position - 1), substr(source, position + 1))

    return (
        df.withColumn("second", explode(sequence(lit(0), length(text))))
        .withColumn(
            "first", explode(sequence(lit(0), greatest(second_pos - 1, lit(0))))
        )
        .withColumn("remainder", delete_char(delete_char(text, second_pos), first_pos))
    )
