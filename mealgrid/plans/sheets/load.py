"""Load, validate and export sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, size, when

from mealgrid.operators.catalog import newest_first
from mealgrid.operators.ranking import first_row_per_group, add_row_number
from mealgrid.operators.sheets import (
    validate_rows,
    parse_dated_rows,
    is_data_row,
    find_hot_sheets,
    get_sheet_periods,
    parse_data_rows,
)
from mealgrid.operators.skew import broadcast_if_small
from mealgrid.sources.outputs import (
    CSV,
    OutputTable,
    prepare_output_dir,
    write_with_quarantine,
)
from mealgrid.sources.sheet_files import read_sheet_exports
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def sheet_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    export_dir: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Load the data rows of all sheets into the typed table ``sheet_rows``.

    Invalid rows are retained, with missing and unparseable cells set to null. If ``export_dir`` is set,
    sheets are read from the ``<file_id>.csv`` files in that directory instead of ``menu_sheets``.
    """
    rows = parse_data_rows(
        read_sheet_exports(spark, export_dir)
        if export_dir
        else Tables(spark, data_dir).menu_sheets
    )
    return OutputTable(prepare_output_dir(spark, output_dir) / "sheet_rows").replace(
        rows
    )


def sheet_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate sheet rows, quarantine the invalid ones and return one row per validation error.

    In ``checked_sheet_rows``, invalid rows are quarantined with their raw cells and all other data rows are
    written as clean. If a sheet has duplicate rows for a date and dish, the last one is treated as valid.
    """
    is_invalid = size("faults") > 0
    rows = validate_rows(Tables(spark, data_dir).menu_sheets).filter(
        is_data_row() | is_invalid
    )
    rows = rows.withColumn("cells", when(is_invalid, col("cells")))
    quarantined = write_with_quarantine(
        rows, is_invalid, prepare_output_dir(spark, output_dir) / "checked_sheet_rows"
    )
    return quarantined.select("file_id", "row_no", explode("faults").alias("fault"))


def monthly_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the latest sheet per site and month to ``menu_exports`` as CSV, sorted by date.

    A sheet's month is derived from its dates because file names are unreliable. The output is partitioned
    by period, and a rerun overwrites only the partitions that it writes.
    """
    tables = Tables(spark, data_dir)
    sheet_versions = get_sheet_periods(tables.menu_sheets).join(
        tables.menu_files, "file_id"
    )
    latest_sheets = first_row_per_group(
        sheet_versions, ["site_id", "period"], newest_first()
    )
    latest_sheets = materialize(latest_sheets.select("file_id", "site_id", "period"))
    latest_rows = parse_dated_rows(tables.menu_sheets).join(
        broadcast_if_small(latest_sheets), "file_id"
    )
    rows = add_row_number(
        latest_rows,
        ["file_id"],
        ["menu_date", "row_no"],
        hot=find_hot_sheets(tables.menu_sheets),
    )
    export = rows.select(
        "site_id",
        "period",
        col("position").cast("int"),
        "file_id",
        "menu_date",
        coalesce("name", lit("")).alias("name"),
        "price",
    )
    location = prepare_output_dir(spark, output_dir) / "menu_exports"
    return OutputTable(
        location, CSV, "period", sort_by=["site_id", "position"]
    ).replace_partitions(export)
