"""Correct scan misalignment and OCR errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from mealgrid.functions.cells import is_non_empty, strip_ocr_border
from mealgrid.functions.dates import heading_by_nearest_year
from mealgrid.operators import extraction
from mealgrid.operators.calibration import find_best_shifts, quantize_boxes, shift_words
from mealgrid.operators.layout import (
    PAGE_REGIONS,
    TWO_PAGE_LAYOUT,
    extract_box_texts,
    get_layout_boxes,
    extract_headings,
    text_in_reading_order,
)
from mealgrid.operators.matching import match_nearest_names
from mealgrid.operators.tabs import filter_named_rows
from mealgrid.plans.scans.extract import EXTRACTED_COLUMNS
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def layout_calibration(
    spark: SparkSession, data_dir: str, *, layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Find the shift per scan, in thousandths of the page, that aligns the most numbers with price boxes."""
    tables = Tables(spark, data_dir)
    return find_best_shifts(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout, "price")
    )


def calibrated_menu(
    spark: SparkSession, data_dir: str, *, layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Extract each scan's menu after applying its best shift, recovering prices from misaligned scans.

    Heading dates use the nearest-year rule, falling back to the unshifted heading if the shifted one cannot
    be parsed. The output schema matches ``extract_menu``.
    """
    tables = Tables(spark, data_dir)
    words = shift_words(
        tables.ocr_words,
        materialize(layout_calibration(spark, data_dir, layout=layout)),
    )
    scans = extraction.archived_scans(
        words, quantize_boxes(get_layout_boxes(tables.layout_boxes, layout))
    )
    unshifted = extract_headings(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout, "header")
    )
    joined = scans.join(unshifted.withColumnRenamed("heading", "unshifted"), "file_id")

    start_date = coalesce(
        "start_date", heading_by_nearest_year(col("unshifted"), to_date("created_at"))
    )
    dated_scans = extraction.add_start_date_from_upload(
        joined, tables.menu_files, "nearest"
    ).withColumn("start_date", start_date)
    return extraction.explode_dated_dishes(dated_scans).select(*EXTRACTED_COLUMNS)


def scan_consensus_menu(
    spark: SparkSession, data_dir: str, *, layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Merge scans of the same printed menu, taking the most frequent name and price at each grid position.

    Scans are grouped by title and heading, regardless of site. A day is included if any scan contains it, which
    fills in missing pages. Empty names and unparseable prices are excluded from the vote. Ties resolve to the
    first name in code point order and to the lowest price.
    """
    tables = Tables(spark, data_dir)
    in_title = (col("page") == 1) & col("left_bottom_y").between(
        PAGE_REGIONS["title"].y0, PAGE_REGIONS["title"].y1
    )
    titles = (
        tables.ocr_words.filter(in_title)
        .groupBy("file_id")
        .agg(text_in_reading_order().alias("title"))
    )
    scans = extraction.archived_scans(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout)
    ).join(titles, "file_id")
    dishes = extraction.explode_dishes(
        scans.filter(is_non_empty("title") & is_non_empty("heading"))
    )

    # Explode each dish into a name-only row and a price-only row so that one aggregation counts both.
    group_keys = ["title", "heading", *extraction.GRID_POSITION]
    is_name_vote = col("on_name")
    votes = col("count")
    candidates = when(is_name_vote & is_non_empty("name"), col("name")), when(
        ~is_name_vote, col("price")
    )
    vote_rows = dishes.withColumn("on_name", explode(lit([True, False])))
    vote_counts = vote_rows.groupBy(
        *group_keys,
        "on_name",
        candidates[0].alias("name"),
        candidates[1].alias("price"),
    ).count()

    def build_mode_aggregates(column: str) -> list[Column]:
        valid_votes = when(isnotnull(column), votes)
        mode = F.min(when(valid_votes > 0, struct(-votes, column)))[column]
        return [
            mode.alias(column),
            coalesce(F.max(valid_votes), lit(0)).alias(f"{column}_votes"),
        ]

    return vote_counts.groupBy(*group_keys).agg(
        F.sum(when(is_name_vote, votes)).alias("scans"),
        *build_mode_aggregates("name"),
        *build_mode_aggregates("price"),
    )


def ocr_name_matching(
    spark: SparkSession, data_dir: str, *, layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Fuzzy-match each scanned dish name to its site's closest published name, within an edit distance of two."""
    tables = Tables(spark, data_dir)
    texts = extract_box_texts(
        tables.ocr_words,
        get_layout_boxes(tables.layout_boxes, layout, "name"),
        "site_id",
    )
    names = texts.withColumn("text", strip_ocr_border(col("text"))).filter(
        is_non_empty("text")
    )
    scanned_names = names.groupBy("site_id", "text").agg(count("*").alias("boxes"))
    published_names = (
        filter_named_rows(tables.day_tabs)
        .groupBy("site_id", "name")
        .agg(count("*").alias("uses"))
    )
    return match_nearest_names(
        scanned_names, published_names, ["site_id"]
    ).withColumnRenamed("text", "scanned_name")
