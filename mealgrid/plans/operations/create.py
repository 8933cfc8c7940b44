"""Monthly job that converts scanned PDFs into scheduled menus."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, regexp_extract

from mealgrid import defaults
from mealgrid.operators import extraction
from mealgrid.operators.catalog import get_latest_pdfs
from mealgrid.operators.documents import lookup_documents, filter_by_source_files
from mealgrid.operators.layout import STANDARD_LAYOUT, get_layout_boxes
from mealgrid.operators.membership import KeySet
from mealgrid.operators.parts import assemble_documents
from mealgrid.operators.sheets import (
    SHEET_COLUMNS,
    from_sheet_columns,
    parse_cells,
    to_sheet_columns,
)
from mealgrid.sources.ocr_files import read_delivery_folder
from mealgrid.sources.outputs import CSV, OutputTable, prepare_output_dir
from mealgrid.sources.ragged_csv import read_ragged_csv
from mealgrid.sources.sheet_files import write_site_sheets
from mealgrid.sources.storage import Location, materialize
from mealgrid.sources.tables import Tables

# Lineage columns appended after the sheet columns in the output files.
ORIGIN_COLUMNS = {"site_id": "bigint", "file_id": "bigint", "slot": "int"}


def create_menu(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.CREATE_DATE,
    layout: str = STANDARD_LAYOUT,
    year_rule: str = "next_month",
    editable: bool = False,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert each site's latest PDF from the past week into a menu with dates, prices and a schedule.

    Writes ``monthly_menus`` as CSV partitioned by period, and ``rejected_pdfs`` with the reason a selected
    PDF produced no menu. Both are stored per run date. Sites without a new PDF appear in neither.
    If ``delivery_dir`` is set, OCR output is read from its JSON files instead of ``ocr_docs``, and one PDF's
    output may span several files. If ``editable`` is set, one file per site is also written to ``site_sheets``,
    for staff to edit and ``reload_sheets`` to publish.
    """
    tables = Tables(spark, data_dir)
    deliveries = (
        read_delivery_folder(spark, delivery_dir) if delivery_dir else tables.ocr_docs
    )
    output = prepare_output_dir(spark, output_dir)
    menus = create_menus_from_files(
        tables, tables.menu_files, deliveries, run_date, output, layout, year_rule
    )
    if editable:
        write_site_sheets(menus, output / "site_sheets" / f"run_date={run_date}")
    return menus


def create_menus_from_files(
    tables: Tables,
    files: DataFrame,
    deliveries: DataFrame,
    run_date: date,
    output: Location,
    layout: str = STANDARD_LAYOUT,
    year_rule: str = "next_month",
) -> DataFrame:
    """Create menus for the catalog entries in ``files``. See :func:`create_menu`."""
    latest_pdfs = KeySet.of(
        get_latest_pdfs(files, run_date).select("file_id", "site_id")
    )
    boxes = get_layout_boxes(tables.layout_boxes, layout)
    if "part" in deliveries.columns:
        scans = assemble_documents(
            filter_by_source_files(
                latest_pdfs.filter(deliveries, ["file_id"]), deliveries
            )
        ).scans(boxes)
    else:
        scans = extraction.parse_delivered_scans(
            lookup_documents(latest_pdfs, deliveries), boxes
        )
    # Force a sort-merge join: bodies compress so well that Spark could underestimate the scans and broadcast them.
    scans = latest_pdfs.keys.join(scans.hint("merge"), "file_id", "left").fillna(
        {"status": "missing", "heading": ""}
    )
    scans = materialize(extraction.add_start_date(scans, lit(run_date), year_rule))

    run_partition = f"run_date={run_date}"
    rejected = extraction.classify_scans(scans).filter(col("reason").isNotNull())
    OutputTable(output / "rejected_pdfs" / run_partition).replace(rejected)
    menus = extraction.build_scheduled_menus(
        scans.filter(col("status") == "ok"), tables.holidays
    )
    return write_sheets(menus, output / "monthly_menus" / run_partition)


def write_sheets(menus: DataFrame, location: Location) -> DataFrame:
    """Write scheduled menus as CSV with the ten sheet columns first, and read them back."""
    table = OutputTable(
        location, CSV, "period", sort_by=["site_id", "file_id", "date", "slot"]
    )
    written = table.replace(to_sheet_columns(menus, *ORIGIN_COLUMNS, "period"))
    return from_sheet_columns(written).select(*extraction.MENU_COLUMNS)


def read_created_sheets(output: Location, run_dates: Collection[date]) -> DataFrame:
    """Read the menus written by :func:`create_menu` on one or more run dates, adding a ``run_date`` column.

    The files may have been edited, so they are parsed from text like any other sheet: malformed cells become
    null, and rows without a valid date are dropped.
    """
    partition_glob = (
        output / "monthly_menus" / f"run_date={{{','.join(map(str, run_dates))}}}"
    )
    run_date = (
        regexp_extract("file", r".*/run_date=([^/]+)/", 1)
        .cast("date")
        .alias("run_date")
    )
    origin_columns = (
        get("cells", index).try_cast(data_type).alias(column)
        for index, (column, data_type) in enumerate(
            ORIGIN_COLUMNS.items(), len(SHEET_COLUMNS)
        )
    )
    rows = parse_cells(
        read_ragged_csv(output.spark, partition_glob.path).select(
            *origin_columns, run_date, "cells"
        )
    )
    return rows.filter(isnotnull("menu_date")).drop("cells", "cell_count")
