"""Jobs that group the words on scanned pages into regions, layout boxes and text lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from mealgrid.operators.layout import (
    BOX_KEYS,
    PAGE_REGIONS,
    STANDARD_LAYOUT,
    Region,
    get_layout_boxes,
    join_words_to_boxes,
    text_in_reading_order,
    join_words_to_regions,
)
from mealgrid.operators.text_lines import build_text_lines
from mealgrid.sources.tables import Tables


def region_text(
    spark: SparkSession, data_dir: str, *, regions: Mapping[str, Region] = PAGE_REGIONS
) -> DataFrame:
    """Extract the text in named rectangular regions, such as title and footer, from every scanned page.

    Returns one row per page and region, with ``''`` for empty regions.
    """
    words = Tables(spark, data_dir).ocr_words
    region_keys = ["file_id", "page", "region"]
    page_regions = (
        words.select("file_id", "page")
        .distinct()
        .withColumn("region", explode(lit(list(regions))))
    )
    words_by_region = join_words_to_regions(words, regions).groupBy(*region_keys)
    contents = words_by_region.agg(
        count("*").alias("word_count"), text_in_reading_order().alias("text")
    )
    return page_regions.join(contents, region_keys, "left").fillna(
        {"word_count": 0, "text": ""}
    )


def region_join(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Join every scanned word to each layout box that contains it."""
    tables = Tables(spark, data_dir)
    assigned_words = join_words_to_boxes(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout)
    )
    return assigned_words.select("file_id", "word_seq", *BOX_KEYS, "text")


def ocr_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each page's text lines from word positions.

    Lines are built by chaining adjacent words, so they can follow the slope of a tilted scan.
    """
    return build_text_lines(Tables(spark, data_dir).ocr_words)
