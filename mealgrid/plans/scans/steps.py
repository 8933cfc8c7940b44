"""Expose each intermediate step from upload to extracted menu as a separate table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date

from mealgrid import defaults
from mealgrid.functions import cells
from mealgrid.functions.dates import get_week_start
from mealgrid.operators import catalog, extraction
from mealgrid.operators.documents import deduplicate_documents, flatten_documents
from mealgrid.operators.layout import (
    BOX_KEYS,
    PAGE_REGIONS,
    STANDARD_LAYOUT,
    Region,
    extract_box_texts,
    get_layout_boxes,
    join_words_to_regions,
)
from mealgrid.plans.operations.create import write_sheets
from mealgrid.plans.scans.extract import SCANNED_DISH_KEYS, load_archived_scans
from mealgrid.sources.outputs import prepare_output_dir
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def latest_files(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return a run's input files: the latest PDF and two latest sheets among each site's recent uploads."""
    files = Tables(spark, data_dir).menu_files
    return catalog.get_latest_pdfs(files, run_date).unionByName(
        catalog.get_latest_sheets(files, run_date)
    )


def word_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each word in the raw OCR output, concatenated from its symbols."""
    return flatten_documents(Tables(spark, data_dir).ocr_docs).select(
        "file_id", "word_seq", "text"
    )


def word_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor and height of each word in the raw OCR output, derived from its bounding polygon."""
    return flatten_documents(Tables(spark, data_dir).ocr_docs).drop("site_id", "text")


def region_filter(
    spark: SparkSession, data_dir: str, *, regions: Mapping[str, Region] = PAGE_REGIONS
) -> DataFrame:
    """Return the individual words within each named page region."""
    words = join_words_to_regions(Tables(spark, data_dir).ocr_words, regions)
    return words.select("file_id", "page", "region", "word_seq", "text")


def open_days(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Return each scan's open days (those with a non-empty probe box) and their probe text."""
    probes = _load_box_texts(Tables(spark, data_dir), layout, "probe").filter(
        cells.is_non_empty("text")
    )
    return probes.select(
        "file_id", "week_no", "day_no", col("text").alias("probe_text")
    )


def strip_rule(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Return name and price box text before and after stripping the cell border that OCR reads as ``|``."""
    texts = _load_box_texts(Tables(spark, data_dir), layout, "name", "price")
    return texts.select(
        "file_id",
        *BOX_KEYS,
        "text",
        cells.strip_ocr_border(col("text")).alias("stripped_text")
    )


def cells_to_rows(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Pair the name and price boxes of each open day into five rows, before dates are assigned."""
    tables = Tables(spark, data_dir)
    scans = extraction.archived_scans(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout)
    )
    return extraction.explode_dishes(scans).select(
        *SCANNED_DISH_KEYS, "name", "price_text"
    )


def header_date(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: str = STANDARD_LAYOUT,
    year_rule: str = "next_month"
) -> DataFrame:
    """Return each raw OCR document's heading and its start date, resolved relative to the OCR completion date."""
    tables = Tables(spark, data_dir)
    header_boxes = get_layout_boxes(tables.layout_boxes, layout, "header")
    scans = extraction.parse_delivered_scans(
        deduplicate_documents(tables.ocr_docs), header_boxes
    )
    dated_scans = extraction.add_start_date(scans, to_date("finished_at"), year_rule)
    return dated_scans.select("file_id", "heading", "start_date")


def date_offsets(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Return the date of each open grid position and the lead time in days from upload to its week start.

    A lead time of about a year indicates that the heading was resolved to the wrong year.
    """
    tables = Tables(spark, data_dir)
    scans = extraction.archived_scans(
        tables.ocr_words,
        get_layout_boxes(tables.layout_boxes, layout, "header", "probe"),
    )
    days = extraction.explode_dated_dishes(
        extraction.add_start_date_from_upload(scans, tables.menu_files)
    ).filter(col("slot") == 0)
    lead_days = datediff(get_week_start("menu_date"), to_date("created_at"))
    return days.select(
        "file_id", "week_no", "day_no", "menu_date", lead_days.alias("lead_days")
    )


def monthly_csv_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: str = STANDARD_LAYOUT,
    output_dir: str | None = None
) -> DataFrame:
    """Write the scheduled menu of every dated scan in the archive to ``archive_menus`` in sheet CSV format."""
    tables = Tables(spark, data_dir)
    menus = extraction.build_scheduled_menus(
        materialize(load_archived_scans(tables, layout)), tables.holidays
    )
    return write_sheets(menus, prepare_output_dir(spark, output_dir) / "archive_menus")


def _load_box_texts(tables: Tables, layout: str, *fields: str) -> DataFrame:
    return extract_box_texts(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout, *fields)
    )
