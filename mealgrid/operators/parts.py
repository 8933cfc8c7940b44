"""Reassemble multi-part OCR output into documents in page order.

Each file contains one or more responses, and its ``part`` is the number of the first. Files are parsed without a shuffle.
Deduplication and page offsets are then computed from one narrow metadata row per response.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from mealgrid.operators.documents import (
    extract_pages,
    parse_documents,
    explode_words,
    word_count,
)
from mealgrid.operators.extraction import aggregate_scans
from mealgrid.operators.layout import join_words_to_boxes
from mealgrid.operators.ranking import first_row_per_group, add_running_total
from mealgrid.operators.skew import (
    broadcast_if_small,
    repartition_unless_skewed,
    find_hot_keys,
)
from mealgrid.sources.storage import materialize, materialize_table

RESPONSE_COPY_KEYS = ["file_id", "number", "delivery_id"]


@dataclass(frozen=True)
class AssembledDocuments:
    """The words and response metadata of reassembled documents.

    ``words`` has the word archive's schema, with page numbers and reading order continuing across responses.
    ``responses`` has one row per ``file_id`` and ``number``, with ``is_readable``, ``page_count`` and ``word_count``.
    """

    words: DataFrame
    responses: DataFrame

    def documents(self) -> DataFrame:
        """Return the counts of ``parts``, ``unreadable_parts`` among them, and ``missing_parts`` per ``file_id``.

        Each response counts as one part. A missing part is detected only if a later one arrived. ``status`` is
        ``broken`` if a part is unreadable, else ``incomplete`` if one is missing, else ``no_text`` or ``ok``.
        """
        num_parts = F.count("*")
        num_unreadable = count_if(~col("is_readable"))
        num_missing = greatest(F.max("number") - num_parts, lit(0))
        status = when(num_unreadable > 0, "broken").when(num_missing > 0, "incomplete")
        counts = {
            "parts": num_parts,
            "unreadable_parts": num_unreadable,
            "missing_parts": num_missing,
        }
        return self.responses.groupBy("file_id").agg(
            *(count.cast("int").alias(name) for name, count in counts.items()),
            status.when(F.sum("word_count") == 0, "no_text")
            .otherwise("ok")
            .alias("status"),
        )

    def scans(self, boxes: DataFrame) -> DataFrame:
        """Return :meth:`documents` joined with the scan results for each document's available pages."""
        hot_keys = find_hot_keys(self.responses, ["file_id"], "word_count")
        scans = aggregate_scans(
            repartition_unless_skewed(
                join_words_to_boxes(self.words, boxes), ["file_id"], hot_keys
            ),
            "file_id",
        )
        null_defaults = {
            "heading": coalesce("heading", lit("")),
            "dishes": coalesce("dishes", array()),
        }
        return (
            self.documents().join(scans, "file_id", "left").withColumns(null_defaults)
        )


def assemble_documents(parts: DataFrame) -> AssembledDocuments:
    """Assemble documents from part files (``file_id``, ``part``, ``delivery_id``, ``body``) received in any order.

    Responses with the same number are duplicates, even if their files were split differently. The readable copy with
    the most words is kept, so a retry supersedes a failure. Failed responses and unreadable files have no pages.
    """
    parsed = parse_documents(parts.select("file_id", "part", "delivery_id", "body"))
    responses = parsed.select(
        "*", posexplode_outer("responses").alias("index", "response")
    ).select(
        "file_id",
        (col("part").cast("bigint") + coalesce("index", lit(0))).alias("number"),
        "delivery_id",
        isnotnull("responses").alias("is_readable"),
        extract_pages(array("response")).alias("pages"),
    )
    count_cols = {"page_count": size("pages"), "word_count": word_count(col("pages"))}
    words = materialize_table(
        explode_words(
            responses.withColumns(count_cols),
            *RESPONSE_COPY_KEYS,
            "is_readable",
            *count_cols,
        )
    )

    response_metadata = words.filter(coalesce("word_seq", lit(0)) == 0).select(
        *RESPONSE_COPY_KEYS, "is_readable", *count_cols
    )
    dedup_order = [
        *map(desc, ["is_readable", "word_count", "page_count"]),
        "delivery_id",
    ]
    deduped_responses = offsets = materialize(
        first_row_per_group(response_metadata, ["file_id", "number"], dedup_order)
    )
    hot_keys = find_hot_keys(deduped_responses, ["file_id"])
    for count_col in count_cols:
        offsets = add_running_total(
            offsets,
            ["file_id"],
            ["number"],
            col(count_col),
            f"{count_col}_so_far",
            hot_keys,
        )
    offsets = broadcast_if_small(materialize(offsets.drop("is_readable", *count_cols)))

    renumbered_cols = {
        column: (col(column) + col(f"{count_col}_so_far") - col(count_col)).cast("int")
        for column, count_col in zip(("page", "word_seq"), count_cols, strict=True)
    }
    assembled_words = (
        words.filter(isnotnull("word_seq"))
        .join(offsets, RESPONSE_COPY_KEYS)
        .withColumns(renumbered_cols)
    )
    return AssembledDocuments(
        assembled_words.select(
            "file_id", *words.drop(*deduped_responses.columns).columns
        ),
        deduped_responses,
    )
