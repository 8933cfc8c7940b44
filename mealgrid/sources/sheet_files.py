"""Read and write sheets and workbooks as spreadsheet-compatible CSV with variable-width rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, regexp_extract, size, struct

from mealgrid.functions.arrays import drop_trailing_blanks
from mealgrid.operators.sheets import to_sheet_columns
from mealgrid.operators.skew import lookup_join, spread
from mealgrid.sources.outputs import CSV
from mealgrid.sources.ragged_csv import read_ragged_csv
from mealgrid.sources.storage import Location, materialize

# A workbook export file holds many grids, so each row starts with columns that identify its grid and position.
GRID_POSITION_COLUMNS = {
    "site_id": "bigint",
    "week_start": "date",
    "grid": "string",
    "row_no": "int",
}


def read_sheet_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<file_id>.csv`` files into the ``menu_sheets`` schema, including header rows.

    Cells remain strings. Exports pad every row to the same width, so trailing empty cells are dropped.
    """
    file_id = (
        regexp_extract("file", r"([^/]*)\.csv\z", 1).cast("bigint").alias("file_id")
    )
    df = read_ragged_csv(spark, input_dir, "*.csv")
    return df.select(file_id, "row_no", drop_trailing_blanks("cells").alias("cells"))


def read_workbook_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read workbook exports into the leading :data:`GRID_POSITION_COLUMNS` and the remaining ``cells``."""
    position_columns = (
        get("cells", index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(GRID_POSITION_COLUMNS.items())
    )
    data_cells = F.slice("cells", len(GRID_POSITION_COLUMNS) + 1, size("cells"))
    return (
        read_ragged_csv(spark, input_dir)
        .filter(size("cells") > 0)
        .select(*position_columns, data_cells.alias("cells"))
    )


def write_site_sheets(menus: DataFrame, location: Location) -> None:
    """Write each site's scheduled menu to ``site_id=<n>/*.csv`` as a single ten-column sheet for staff to edit.

    Rows are sorted by date, then slot. Sites that already have a sheet are skipped, so reruns preserve manual edits.
    """
    if location.exists():
        existing_files = location.spark.read.load(
            location.path, "binaryFile", recursiveFileLookup=True
        )
        menus = menus.join(
            existing_files.select(_extract_site_id("path")), "site_id", "left_anti"
        )
    # The menu layout bounds the row count per site, so the number of files dominates the write time.
    sorted_df = spread(menus, ["site_id"]).sortWithinPartitions(
        "site_id", "menu_date", "slot"
    )
    writer = (
        to_sheet_columns(sorted_df, "site_id")
        .write.mode("append")
        .partitionBy("site_id")
    )
    writer.options(**CSV.options, emptyValue="").csv(location.path)


def read_site_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sheets from :func:`write_site_sheets`, including any edits, as ``site_id``, ``row_no`` and ``cells``.

    If a site directory has several files, the most recently modified is used, with ties going to the last by name.
    Files outside site directories are ignored.
    """
    df = materialize(
        read_ragged_csv(spark, input_dir)
        .select("*", _extract_site_id("file"))
        .dropna(subset="site_id")
    )
    latest_files = df.groupBy("site_id").agg(
        F.max(struct("saved_at", "file"))["file"].alias("file")
    )
    return lookup_join(df, latest_files.select("file"), ["file"], "left_semi").select(
        "site_id", "row_no", "cells"
    )


def _extract_site_id(path_column: str) -> Column:
    return (
        regexp_extract(path_column, r"/site_id=(-?\d+)/[^/]*\z", 1)
        .try_cast("bigint")
        .alias("site_id")
    )
