"""Readers for the input tables, with explicit schemas.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from mealgrid.sources.storage import Location

WORD_SCHEMA = (
    "file_id bigint, site_id bigint, page int, word_seq int, text string, "
    "left_bottom_x double, left_bottom_y double, box_height double"
)
SCHEMAS = {
    "sites": "site_id bigint, channel string, app_url string",
    "holidays": "holiday_date date, title string",
    "layout_boxes": (
        "layout string, field string, page int, week_no int, day_no int, slot int, "
        "x0 double, y0 double, x1 double, y1 double"
    ),
    "menu_files": "file_id bigint, site_id bigint, folder string, file_name string, created_at timestamp_ntz",
    "ocr_docs": "file_id bigint, site_id bigint, finished_at timestamp_ntz, body string",
    "ocr_words": WORD_SCHEMA,
    "new_design_words": WORD_SCHEMA,
    "menu_sheets": "file_id bigint, row_no int, cells array<string>",
    "day_tabs": (
        "site_id bigint, week_start date, weekday int, row_no int, menu_date date, "
        "name string, price smallint"
    ),
    "order_forms": (
        "form_id bigint, site_id bigint, week_start date, user_name string, opt_in string, "
        "menu_day1 string, menu_day2 string, menu_day3 string, menu_day4 string, menu_day5 string, "
        "saved_at timestamp_ntz"
    ),
}

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size to limit the work lost on an interruption.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark would skip a newly copied file whose modification time is a week old.
    "maxFileAge": "36500d",
}


def delivery_id() -> Column:
    """Hash a row's file path and row index to distinguish duplicates without reading their content."""
    return xxhash64("_metadata.file_path", "_metadata.row_index").alias("delivery_id")


def stored_in() -> Column:
    """Hash a row's source file path. Filtering on this column prunes other files from the scan."""
    return xxhash64("_metadata.file_path").alias("stored_in")


@dataclass(frozen=True)
class Tables:
    """Batch and streaming access to the tables in one data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Read the table as a file stream, selecting only ``columns`` if any are given."""
        schema = StructType.fromDDL(SCHEMAS[name])
        schema = StructType([schema[column] for column in columns or schema.names])
        reader = self.spark.readStream.schema(schema).options(**STREAM_OPTIONS)
        path = f"{self.data_dir}/{name}.parquet"
        # A file stream accepts a single file only as a glob. Globbing a directory would lose its partition columns.
        if Location(self.spark, path).is_file():
            path = f"{self.data_dir}/{{{name}}}.parquet"
        return reader.parquet(path).select(*schema.names)

    @property
    def sites(self) -> DataFrame:
        """One row per office, with its chat channel and order form URL."""
        return self.read("sites")

    @property
    def holidays(self) -> DataFrame:
        """Public holidays. May contain duplicate dates."""
        return self.read("holidays")

    @property
    def layout_boxes(self) -> DataFrame:
        """Bounding boxes of the heading, dish names and prices for each printed menu layout."""
        return self.read("layout_boxes")

    @property
    def menu_files(self) -> DataFrame:
        """The catalog of uploaded PDFs and monthly sheets, one row per file."""
        return self.read("menu_files")

    @property
    def ocr_docs(self) -> DataFrame:
        """Raw OCR output as JSON, one row per delivery. Deliveries of the same PDF differ only in storage location."""
        return self.read("ocr_docs").select("*", delivery_id(), stored_in())

    @property
    def ocr_words(self) -> DataFrame:
        """Archived OCR output, one row per word with its coordinates."""
        return self.read("ocr_words")

    @property
    def new_design_words(self) -> DataFrame:
        """OCR output for trial menu designs with no layout definition, one row per word with its coordinates."""
        return self.read("new_design_words")

    @property
    def menu_sheets(self) -> DataFrame:
        """Monthly menus as hand-edited grids of text cells, one row per sheet row."""
        return self.read("menu_sheets")

    @property
    def day_tabs(self) -> DataFrame:
        """The dishes shown to staff. Each tab is keyed by site, week and weekday."""
        return self.read("day_tabs")

    @property
    def order_forms(self) -> DataFrame:
        """One row per form received, with a column per weekday. Retries produce exact duplicate rows."""
        return self.read("order_forms")
