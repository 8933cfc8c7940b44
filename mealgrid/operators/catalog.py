"""Select a run's input PDFs and sheets from the file catalog."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    date_add,
    date_sub,
    desc,
    lag,
    least,
    lower,
    to_date,
)

from mealgrid.functions.dates import timestamp_ntz_literal
from mealgrid.operators.ranking import (
    add_row_number,
    add_running_total,
    top_n_per_group,
)

PDF_FOLDER = "pdf"
SHEET_FOLDER = "sheet"
PDF_EXTENSION = ".pdf"

# Lookback windows, and how many of the latest files a run uses per site.
PDF_LOOKBACK_DAYS = 7
SHEET_LOOKBACK_DAYS = 45
MAX_PDFS_PER_SITE = 1
MAX_SHEETS_PER_SITE = 2


def is_sheet() -> Column:
    """Check whether a catalog row is a monthly sheet."""
    return col("folder") == SHEET_FOLDER


def is_pdf(any_case: bool = False) -> Column:
    """Check whether a catalog row is an uploaded menu. Runs ignore ``.PDF``; audits pass ``any_case`` to include it."""
    name = lower("file_name") if any_case else col("file_name")
    return (col("folder") == PDF_FOLDER) & name.contains(PDF_EXTENSION)


def newest_first() -> list[Column]:
    """Return the sort order for file selection: newest first, with ties broken by ``file_id``."""
    return [desc("created_at"), asc("file_id")]


def created_within(run_date: date, lookback_days: int) -> Column:
    """Match files created on ``run_date`` or in the preceding ``lookback_days``, as a range for predicate pushdown."""
    start = run_date - timedelta(days=lookback_days)
    end_exclusive = run_date + timedelta(days=1)
    return (col("created_at") >= timestamp_ntz_literal(start)) & (
        col("created_at") < timestamp_ntz_literal(end_exclusive)
    )


def get_recent_pdfs(files: DataFrame, run_date: date) -> DataFrame:
    """Return the uploaded menus within the lookback window for ``run_date``."""
    return files.filter(is_pdf() & created_within(run_date, PDF_LOOKBACK_DAYS))


def get_recent_sheets(files: DataFrame, run_date: date) -> DataFrame:
    """Return the sheets within the lookback window for ``run_date``."""
    return files.filter(is_sheet() & created_within(run_date, SHEET_LOOKBACK_DAYS))


def get_latest_pdfs(files: DataFrame, run_date: date) -> DataFrame:
    """Return each site's latest PDF within the lookback window."""
    return top_n_per_group(
        get_recent_pdfs(files, run_date), ["site_id"], newest_first(), MAX_PDFS_PER_SITE
    )


def get_latest_sheets(files: DataFrame, run_date: date) -> DataFrame:
    """Return the sheets in effect on ``run_date``: each site's latest two within the lookback window."""
    return top_n_per_group(
        get_recent_sheets(files, run_date),
        ["site_id"],
        newest_first(),
        MAX_SHEETS_PER_SITE,
    )


def get_sheet_validity_ranges(files: DataFrame) -> DataFrame:
    """Return the range ``in_force_from`` to ``in_force_to`` in which :func:`get_latest_sheets` selects each sheet.

    A range ends when the sheet leaves the lookback window or two newer sheets exist. This covers all
    run dates at once. Only a day's latest two sheets can ever be selected, and filtering to those
    bounds each site's window partition by the number of calendar days.
    """
    sheets = files.filter(is_sheet()).withColumn("in_force_from", to_date("created_at"))
    candidates = top_n_per_group(
        sheets, ["site_id", "in_force_from"], newest_first(), MAX_SHEETS_PER_SITE
    )
    site_window = Window.partitionBy("site_id").orderBy(*newest_first())
    superseded_on = lag("in_force_from", MAX_SHEETS_PER_SITE).over(site_window)
    valid_to = least(
        date_add("in_force_from", SHEET_LOOKBACK_DAYS), date_sub(superseded_on, 1)
    )
    validity_ranges = candidates.select(
        "file_id",
        "site_id",
        "created_at",
        "in_force_from",
        valid_to.alias("in_force_to"),
    )
    return validity_ranges.filter(col("in_force_from") <= col("in_force_to"))


def pair_with_previous_sheet(files: DataFrame) -> DataFrame:
    """Pair each sheet with its predecessor as ``previous_file_id``, excluding each site's first sheet."""
    sheets = files.filter(is_sheet()).select("site_id", "file_id", "created_at")
    numbered = add_row_number(sheets, ["site_id"], ["created_at", "file_id"])
    previous = numbered.select(
        "site_id",
        (col("position") + 1).alias("position"),
        col("file_id").alias("previous_file_id"),
    )
    return numbered.join(previous, ["site_id", "position"]).select(
        "site_id", "file_id", "previous_file_id"
    )


def pdfs_with_next_sheet(files: DataFrame) -> DataFrame:
    """Join each uploaded menu to its site's first sheet created at or after it (``next_sheet_id``, ``next_sheet_at``).

    This is an as-of join without a range condition: a PDF preceded by n sheets on the site's
    timeline matches sheet n + 1.
    """
    events = files.filter(is_sheet() | is_pdf(any_case=True))
    events = events.select(
        "site_id", "file_id", "created_at", is_sheet().alias("is_sheet")
    )
    sort_keys = ["created_at", "is_sheet", "file_id"]
    timeline = add_running_total(
        events, ["site_id"], sort_keys, col("is_sheet").cast("int"), "sheets_so_far"
    )
    next_sheets = timeline.filter("is_sheet").select(
        "site_id",
        (col("sheets_so_far") - 1).alias("sheets_so_far"),
        col("file_id").alias("next_sheet_id"),
        col("created_at").alias("next_sheet_at"),
    )
    pdfs = timeline.filter(~col("is_sheet"))
    return pdfs.join(next_sheets, ["site_id", "sheets_so_far"], "left").drop(
        "is_sheet", "sheets_so_far"
    )
