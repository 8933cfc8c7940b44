"""Convert monthly sheets between variable-length rows of text cells and typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from mealgrid.functions.arrays import get_matching_labels
from mealgrid.functions.cells import (
    format_flag,
    is_non_empty,
    parse_date,
    parse_flag,
    parse_price,
    parse_weekday,
)
from mealgrid.functions.dates import iso_weekday, get_menu_period
from mealgrid.operators.membership import KeySet
from mealgrid.operators.schedule import FLAG_COLUMNS
from mealgrid.operators.skew import (
    HotKeys,
    add_group_aggregates,
    find_hot_keys,
    lookup_join,
)

# Sheet columns from left to right. Cells are read by position, regardless of the header row.
SHEET_COLUMNS = ("date", "name", "price", "weekday", *FLAG_COLUMNS)
HEADER_ROW = 1
# Sheet metadata provided by the catalog.
SHEET_METADATA_COLUMNS = ("file_id", "site_id", "created_at")


def cell(column: str) -> Column:
    """Return the cell text for one of the :data:`SHEET_COLUMNS`, or null if the row is too short."""
    return get("cells", SHEET_COLUMNS.index(column))


def is_data_row() -> Column:
    """Return whether a sheet row is below the header."""
    return col("row_no") > HEADER_ROW


def find_hot_sheets(sheets: DataFrame) -> HotKeys:
    """Find the sheets with too many rows for one task, without reading their cells."""
    return find_hot_keys(sheets, ["file_id"])


def with_menu_date(sheets: DataFrame) -> DataFrame:
    """Add ``menu_date`` to raw sheet rows; null for headers and rows without a valid date."""
    return sheets.withColumn("menu_date", when(is_data_row(), parse_date(cell("date"))))


def parse_cells(sheets: DataFrame) -> DataFrame:
    """Add ``cell_count`` and a typed column for each cell. Cells that cannot be parsed become null."""
    return sheets.select(
        "*",
        size("cells").alias("cell_count"),
        parse_date(cell("date")).alias("menu_date"),
        cell("name").alias("name"),
        parse_price(cell("price")).alias("price"),
        parse_weekday(cell("weekday")).alias("weekday"),
        *(
            parse_flag(cell(flag)).alias(column)
            for flag, column in FLAG_COLUMNS.items()
        ),
    )


def parse_data_rows(sheets: DataFrame) -> DataFrame:
    """Parse all data rows, replacing ``cells`` with typed columns."""
    return parse_cells(sheets.filter(is_data_row())).drop("cells")


def parse_dated_rows(sheets: DataFrame) -> DataFrame:
    """Return the parsed rows with a valid date. Only these rows are used to build menus."""
    return (
        parse_data_rows(sheets).filter(col("menu_date").isNotNull()).drop("cell_count")
    )


def site_rows(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Return the dated rows of the sheets in ``files``, with each sheet's ``site_id`` and ``created_at``."""
    return lookup_join(
        parse_dated_rows(sheets),
        files.select(*SHEET_METADATA_COLUMNS),
        ["file_id"],
        hot=find_hot_sheets(sheets),
    )


def chosen_rows(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Return :func:`site_rows` for a small subset of the catalog, such as the currently effective sheets.

    Rows from other sheets are filtered out before any shuffle, even if the subset is too large to broadcast.
    """
    selected_files = KeySet.of(files.select(*SHEET_METADATA_COLUMNS))
    if selected_files.is_few:
        return parse_dated_rows(sheets).join(broadcast(selected_files.keys), "file_id")
    return site_rows(selected_files.filter(sheets, ["file_id"]), selected_files.keys)


def get_sheet_dates(sheets: DataFrame) -> DataFrame:
    """Return the distinct ``file_id`` and ``menu_date`` pairs."""
    return parse_dated_rows(sheets).select("file_id", "menu_date").distinct()


def get_sheet_periods(sheets: DataFrame) -> DataFrame:
    """Return each sheet's ``first_date`` and the ``period`` derived from it."""
    first_dates = (
        parse_dated_rows(sheets)
        .groupBy("file_id")
        .agg(F.min("menu_date").alias("first_date"))
    )
    return first_dates.withColumn("period", get_menu_period("first_date"))


def to_sheet_columns(menu: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert a scheduled menu to the sheet's column order, names and flag format, followed by ``extra_cols``."""
    flags = (
        format_flag(col(column)).alias(flag) for flag, column in FLAG_COLUMNS.items()
    )
    return menu.select(
        col("menu_date").alias("date"), "name", "price", "weekday", *flags, *extra_cols
    )


def from_sheet_columns(df: DataFrame) -> DataFrame:
    """Convert sheet columns back to the menu schema. The inverse of :func:`to_sheet_columns`."""
    parsed = df.withColumns({flag: parse_flag(col(flag)) for flag in FLAG_COLUMNS})
    return parsed.withColumnsRenamed({"date": "menu_date", **FLAG_COLUMNS})


def validate_rows(sheets: DataFrame) -> DataFrame:
    """Return every sheet row with its raw cells, typed columns and a ``faults`` array of validation errors."""
    dish_keys = ["file_id", "menu_date", "name"]
    parsed = add_group_aggregates(
        parse_cells(sheets),
        dish_keys,
        find_hot_sheets(sheets),
        last_listed=F.max("row_no"),
    )
    cell_count = col("cell_count")
    has_date = col("menu_date").isNotNull()
    is_valid_header = col("cells").eqNullSafe(lit(list(SHEET_COLUMNS)))
    header_checks = {"bad_header": (col("row_no") == HEADER_ROW) & ~is_valid_header}
    data_checks = {
        "short_row": cell_count < len(SHEET_COLUMNS),
        "extra_cells": cell_count > len(SHEET_COLUMNS),
        "bad_date": ~has_date,
        "no_name": ~is_non_empty("name"),
        "bad_price": isnull("price"),
        "wrong_weekday": has_date
        & ~col("weekday").eqNullSafe(iso_weekday("menu_date")),
        "bad_flag": greatest(*map(isnull, FLAG_COLUMNS.values())),
        "repeated_dish": has_date
        & is_non_empty("name")
        & (col("row_no") < col("last_listed")),
    }
    faults = (
        when(~is_data_row(), get_matching_labels(header_checks))
        .when(cell_count == 0, array(lit("empty_row")))
        .otherwise(get_matching_labels(data_checks))
    )
    return parsed.withColumn("faults", faults).drop("last_listed")
