"""Extract a month's dishes and prices from the positioned words of a scanned menu.

A *scan* is one row per document, containing its ``heading`` and an array of ``dishes`` with their raw
OCR text. The layout limits that array to 25 days of five dishes each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from mealgrid.functions.cells import is_non_empty, parse_price, strip_ocr_border
from mealgrid.functions.dates import grid_date, parse_heading_date
from mealgrid.operators.documents import parse_documents, explode_words
from mealgrid.operators.layout import join_words_to_boxes, text_in_reading_order
from mealgrid.operators.schedule import FLAG_COLUMNS, add_calendar
from mealgrid.operators.skew import ROWS_PER_TASK, find_hot_keys, repartition_by_size
from mealgrid.sources.storage import materialize

DISHES_PER_DAY = 5
GRID_POSITION = ["week_no", "day_no", "slot"]
MENU_SCHEMA = (
    "site_id bigint, file_id bigint, period string, menu_date date, slot int, name string, "
    "price smallint, weekday int, "
    + ", ".join(f"{column} boolean" for column in FLAG_COLUMNS.values())
)
MENU_COLUMNS = [field.split()[0] for field in MENU_SCHEMA.split(",")]


def aggregate_scans(words_with_boxes: DataFrame, *document_cols: str) -> DataFrame:
    """Aggregate words into one scan per ``document_cols`` group, even if none of its words matched a box.

    A day is open if the probe box over its top dish contains text. Open days get a dish in every slot,
    readable or not. Words are aggregated by day and then by document; neither step shuffles if the
    input is already partitioned by document.
    """
    field = col("field")

    def collect_words(field_name: str) -> Column:
        return sort_array(
            collect_list(when(field == field_name, struct("word_seq", "slot", "text")))
        )

    def build_dish(slot: Column) -> Column:
        name, price = (
            array_join(
                F.filter(words_col, lambda word: word["slot"] == slot)["text"], ""
            )
            for words_col in ("name_words", "price_words")
        )
        return struct(
            "week_no",
            "day_no",
            slot.alias("slot"),
            name.alias("name"),
            price.alias("price_text"),
        )

    days = words_with_boxes.groupBy(*document_cols, "week_no", "day_no").agg(
        text_in_reading_order(field == "header").alias("heading"),
        bool_or((field == "probe") & is_non_empty("text")).alias("is_open"),
        collect_words("name").alias("name_words"),
        collect_words("price").alias("price_words"),
    )
    dishes = when(
        col("is_open"), transform(lit(list(range(DISHES_PER_DAY))), build_dish)
    )
    return days.groupBy(*document_cols).agg(
        F.max("heading").alias("heading"), flatten(collect_list(dishes)).alias("dishes")
    )


def archived_scans(words: DataFrame, boxes: DataFrame, *variant: str) -> DataFrame:
    """Build one scan per ``file_id`` in a word table and per value of the boxes' ``variant`` columns.

    Only words that match a box are shuffled. One placeholder row per document replaces the unmatched words.
    """
    word_counts = materialize(words.groupBy("file_id").count())
    words_with_boxes = join_words_to_boxes(words, boxes).unionByName(
        word_counts.select("file_id"), allowMissingColumns=True
    )
    total_words, max_words = (
        count or 0 for count in word_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if not find_hot_keys(word_counts, ["file_id"], "count", at_most=max_words):
        words_with_boxes = repartition_by_size(
            words_with_boxes, ["file_id"], total_words, ROWS_PER_TASK
        )
    return aggregate_scans(words_with_boxes, "file_id", *variant)


def parse_delivered_scans(documents: DataFrame, boxes: DataFrame) -> DataFrame:
    """Parse deduplicated raw documents, replacing each ``body`` with its scan and ``status``."""
    document_cols = [*documents.drop("body").columns, "status"]
    words = explode_words(parse_documents(documents), *document_cols)
    return aggregate_scans(join_words_to_boxes(words, boxes, "left"), *document_cols)


def add_start_date(
    scans: DataFrame, reference_date: Column, year_rule: str = "next_month"
) -> DataFrame:
    """Add ``start_date`` by parsing the heading and inferring its missing year from ``reference_date``."""
    return scans.withColumn(
        "start_date", parse_heading_date(col("heading"), reference_date, year_rule)
    )


def add_start_date_from_upload(
    scans: DataFrame, files: DataFrame, year_rule: str = "next_month"
) -> DataFrame:
    """Add ``site_id``, ``created_at`` and the ``start_date`` as of the upload date; null if not in the catalog."""
    uploads = scans.join(
        files.select("file_id", "site_id", "created_at"), "file_id", "left"
    )
    return add_start_date(uploads, to_date("created_at"), year_rule)


def explode_dishes(scans: DataFrame) -> DataFrame:
    """Return one row per dish, with the scan's columns, grid position, ``name``, ``price_text`` and ``price``."""
    dishes = scans.select("*", inline("dishes")).drop("dishes")
    dishes = dishes.withColumns(
        {
            text_col: strip_ocr_border(col(text_col))
            for text_col in ("name", "price_text")
        }
    )
    return dishes.withColumn("price", parse_price(col("price_text")))


def explode_dated_dishes(scans: DataFrame) -> DataFrame:
    """Apply :func:`explode_dishes` and add ``menu_date``, which is null if the scan has no ``start_date``."""
    return explode_dishes(scans).withColumn(
        "menu_date", grid_date("start_date", col("week_no"), col("day_no"))
    )


def build_scheduled_menus(
    scans: DataFrame, holidays: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the dishes from scans that have a ``start_date``, enriched with each day's operation calendar."""
    dishes = explode_dated_dishes(scans.filter(col("start_date").isNotNull()))
    return add_calendar(dishes, holidays).select(*MENU_COLUMNS, *extra_cols)


def classify_scans(scans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first rejection ``reason`` for each delivered, dated scan, or null if it produces a menu."""
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("start_date").isNull(), "bad_heading")
        .when(size("dishes") == 0, "no_open_day")
    )
    return scans.select(
        "site_id", "file_id", "heading", reason.alias("reason"), *extra_cols
    )
