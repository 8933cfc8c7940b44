"""Parse raw OCR output, one JSON body per document, into words with positions.

A body is a thousand times larger than its IDs, so the *deliveries* to parse are selected using only the IDs. Bodies
are then read once and filtered without a shuffle, regardless of the number of duplicates or requested files.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    min_by,
    posexplode_outer,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from mealgrid.operators.membership import KeySet
from mealgrid.operators.skew import has_few_splits, spread

# The subset of the OCR response schema that is read. The parser skips all other fields.
WORD_TYPE = """struct<
    symbols: array<struct<text: string>>,
    boundingBox: struct<normalizedVertices: array<struct<x: double, y: double>>>
>"""
PAGE_TYPE = f"struct<blocks: array<struct<paragraphs: array<struct<words: array<{WORD_TYPE}>>>>>>"
RESPONSES_TYPE = f"array<struct<fullTextAnnotation: struct<pages: array<{PAGE_TYPE}>>>>"

# Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, each body is
# wrapped as the first element of an array, and is valid only if the second element is the appended sentinel.
# The array and the sentinel use a random field name, so a body cannot spoof them.
SENTINEL_FIELD = f"mark_{uuid.uuid4().hex}"
FRAME_START = f'{{"{SENTINEL_FIELD}":['
FRAME_END = f',{{"{SENTINEL_FIELD}":true}}]}}'
ENVELOPE_SCHEMA = f"{SENTINEL_FIELD} array<struct<responses: {RESPONSES_TYPE}, {SENTINEL_FIELD}: boolean>>, _unparsed string"
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

MOST_NAMED_FILES = 100_000


def document_key(deliveries: DataFrame) -> list[str]:
    """Return the deduplication key columns. For files read from a folder, the key also includes ``part``."""
    return [column for column in ("file_id", "part") if column in deliveries.columns]


def deduplicate_documents(
    deliveries: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return one delivery per document, excluding any ``file_id`` already in ``known``.

    The key set holds only duplicated and known documents, with one entry each that identifies the delivery to keep.
    """
    keys = document_key(deliveries)
    delivery_id = col("delivery_id")
    counts = deliveries.groupBy(*keys).agg(
        count("*").alias("deliveries"), F.min(delivery_id).alias("delivery_id")
    )
    if known is not None:
        counts = counts.join(
            known.select("file_id", lit(True).alias("is_known")).distinct(),
            "file_id",
            "left",
        )
        counts = counts.withColumn("delivery_id", when(isnull("is_known"), delivery_id))
    duplicate_keys = KeySet.of(
        counts.filter((col("deliveries") > 1) | delivery_id.isNull()).select(
            *keys, delivery_id
        )
    )

    flagged = duplicate_keys.mark(
        duplicate_keys.mark(deliveries, keys, "is_repeated"),
        [*keys, "delivery_id"],
        "is_kept",
    )
    documents = flagged.filter(~col("is_repeated") | col("is_kept"))
    return _repartition_for_parsing(
        documents.drop("is_repeated", "is_kept", "delivery_id", "stored_in"), deliveries
    )


def lookup_documents(file_ids: KeySet, deliveries: DataFrame) -> DataFrame:
    """Return each ``file_id`` in ``file_ids`` with its ``body``, which is null if the file was never delivered."""
    first_delivery_aggs = F.min("delivery_id").alias("delivery_id"), min_by(
        "stored_in", "delivery_id"
    ).alias("stored_in")
    candidates = file_ids.filter(deliveries, ["file_id"]).unionByName(
        file_ids.keys, allowMissingColumns=True
    )
    selected = KeySet.of(candidates.groupBy("file_id").agg(*first_delivery_aggs))

    source_df = filter_by_source_files(selected.keys, deliveries)
    delivered = selected.filter(source_df, ["file_id", "delivery_id"]).select(
        "file_id", "body"
    )
    undelivered = selected.keys.filter(isnull("delivery_id")).select("file_id")
    return _repartition_for_parsing(
        delivered.unionByName(undelivered, allowMissingColumns=True), source_df
    )


def filter_by_source_files(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter deliveries to the source files listed in the ``stored_in`` column of ``df``.

    If there are few enough files for an ``IN`` predicate, all other files in the table are pruned from the scan.
    """
    files = df.select("stored_in").dropna().distinct()
    collected_files = (
        files.limit(MOST_NAMED_FILES + 1).toArrow()["stored_in"].to_pylist()
    )
    if len(collected_files) > MOST_NAMED_FILES:
        return KeySet.of(files).filter(deliveries, ["stored_in"])
    return deliveries.filter(
        f"stored_in IN ({', '.join(map(str, collected_files))})"
        if collected_files
        else "false"
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``responses``, ``pages`` (each an array of words) and ``status``.

    The status is ``missing`` for a null body, ``broken`` for malformed JSON, ``no_text`` if the body
    contains no words, and ``ok`` otherwise. Missing arrays are treated as empty.
    """
    envelope = concat(lit(FRAME_START), col("body"), lit(FRAME_END))
    # Use a generator to parse once per row. As a plain column, the parse would be inlined into every filter.
    parsed = documents.select(
        "*",
        inline_outer(array(from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS))),
    )

    # from_json also flags type mismatches as corrupt, so recheck its failures with the variant parser.
    has_sentinel = when(
        col("_unparsed").isNull(), get(SENTINEL_FIELD, 1)[SENTINEL_FIELD]
    ).otherwise(
        try_variant_get(
            try_parse_json(envelope),
            f"$.{SENTINEL_FIELD}[1].{SENTINEL_FIELD}",
            "boolean",
        )
    )
    responses = when(
        has_sentinel, coalesce(get(SENTINEL_FIELD, 0)["responses"], array())
    )
    status = (
        when(col("body").isNull(), "missing")
        .when(col("responses").isNull(), "broken")
        .when(word_count(col("pages")) == 0, "no_text")
        .otherwise("ok")
    )
    return (
        parsed.select(*documents.columns, responses.alias("responses"))
        .withColumn(
            "pages", when(col("responses").isNotNull(), extract_pages(col("responses")))
        )
        .withColumn("status", status)
    )


def extract_pages(responses: Column) -> Column:
    """Extract the pages from an array of parsed responses, each as an array of words."""
    return transform(
        _concat_lists(responses["fullTextAnnotation"]["pages"]), _extract_page_words
    )


def word_count(pages: Column) -> Column:
    """Count the words in an array of parsed pages."""
    return aggregate(pages, lit(0), lambda total, words: total + size(words))


def explode_words(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed documents into one row per word, with ``passthrough_cols``, position, text, anchor and height.

    A document without words yields one row with a null ``word_seq``, so that callers can account for
    it in the same pass.
    """
    page_numbers = transform(
        "pages", lambda words, index: array_repeat(index + 1, size(words))
    )
    flattened = parsed.select(
        *passthrough_cols,
        flatten(page_numbers).alias("page"),
        flatten("pages").alias("word"),
    )
    words = flattened.select(
        *passthrough_cols,
        posexplode_outer(arrays_zip("page", "word")).alias("word_seq", "entry"),
    )

    word = col("entry.word")
    xs, ys = (word["boundingBox"]["normalizedVertices"][axis] for axis in "xy")
    bottom = greatest(array_max(ys), _zero_if_omitted(ys))
    box_height = bottom - least(array_min(ys), _zero_if_omitted(ys))
    return words.select(
        *passthrough_cols,
        col("entry.page").alias("page"),
        "word_seq",
        concat_ws("", word["symbols"]["text"]).alias("text"),
        least(array_min(xs), _zero_if_omitted(xs)).alias("left_bottom_x"),
        bottom.alias("left_bottom_y"),
        box_height.alias("box_height"),
        floor(box_height).try_cast("int").alias("height"),
    )


def flatten_documents(deliveries: DataFrame) -> DataFrame:
    """Return the words of every parseable document, using the word archive schema."""
    words = explode_words(
        parse_documents(deduplicate_documents(deliveries)), "file_id", "site_id"
    )
    return words.filter(col("word_seq").isNotNull())


def _repartition_for_parsing(documents: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition the documents if their source has too few input splits to parse on all cores."""
    return spread(documents, ["file_id"]) if has_few_splits(source_df) else documents


def _concat_lists(arrays: Column) -> Column:
    return coalesce(flatten(array_compact(arrays)), array())


def _extract_page_words(page: Column) -> Column:
    return _concat_lists(_concat_lists(page["blocks"]["paragraphs"])["words"])


def _zero_if_omitted(coordinates: Column) -> Column:
    """Return 0 if any vertex lacks this coordinate, otherwise null. The OCR service omits zero coordinates."""
    # NaN never occurs in the data, so array_contains returns null exactly when the array contains a null.
    has_null = (
        coordinates.isNotNull() & array_contains(coordinates, float("nan")).isNull()
    )
    return when(has_null, 0.0)
