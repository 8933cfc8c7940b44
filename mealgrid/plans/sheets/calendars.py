"""Compute and audit the operation calendars stored in sheets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    size,
    struct,
    when,
)

from mealgrid.functions.cells import format_flag
from mealgrid.functions.dates import (
    FRIDAY,
    WORKING_WEEKDAYS,
    iso_weekday,
    get_week_start,
)
from mealgrid.operators.schedule import (
    FLAG_COLUMNS,
    WEEKLY_OPERATIONS,
    add_calendar,
    flag_holidays,
    weekly_due_date,
)
from mealgrid.operators.sheets import (
    SHEET_COLUMNS,
    cell,
    parse_dated_rows,
    get_sheet_dates,
    find_hot_sheets,
    site_rows,
    with_menu_date,
)
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables

SHEET_WEEK_KEYS = ["file_id", "week_start"]


def weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the due date of a weekly operation for each sheet week and each possible target weekday.

    Holidays and closed days move the due date earlier in the week, by ``days_early``. If no earlier day
    is available, ``due_date`` is null and the operation would be missed.
    """
    tables = Tables(spark, data_dir)
    days = flag_holidays(get_sheet_dates(tables.menu_sheets), tables.holidays)
    due_date_structs = [
        struct(
            lit(target_weekday).alias("target_weekday"),
            weekly_due_date(target_weekday).alias("due_date"),
        )
        for target_weekday in WORKING_WEEKDAYS
    ]
    weeks = days.groupBy(
        "file_id", get_week_start("menu_date").alias("week_start")
    ).agg(array(*due_date_structs).alias("plans"))
    days_early = col("target_weekday") - iso_weekday("due_date")
    return weeks.select(*SHEET_WEEK_KEYS, inline("plans")).withColumn(
        "days_early", days_early
    )


def weekly_flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged days per sheet, week and weekly operation, classified as ``never``, ``once`` or ``repeated``."""
    rows = parse_dated_rows(Tables(spark, data_dir).menu_sheets)
    days = rows.groupBy("file_id", "menu_date").agg(
        *(bool_or(name).alias(name) for name in WEEKLY_OPERATIONS)
    )
    weeks = days.groupBy(
        "file_id", get_week_start("menu_date").alias("week_start")
    ).agg(
        count("*").cast("int").alias("listed_days"),
        *(count_if(name).cast("int").alias(name) for name in WEEKLY_OPERATIONS),
    )
    counts = weeks.unpivot(
        [*SHEET_WEEK_KEYS, "listed_days"],
        list(WEEKLY_OPERATIONS),
        "operation",
        "flagged_days",
    )
    flagged_days = col("flagged_days")
    frequency = (
        when(flagged_days == 0, "never")
        .when(flagged_days == 1, "once")
        .otherwise("repeated")
    )
    return counts.select(
        *SHEET_WEEK_KEYS,
        "operation",
        "listed_days",
        "flagged_days",
        frequency.alias("verdict"),
    )


def schedule_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recompute every sheet's flags from the current holiday list and return the mismatched cells.

    A holiday can be declared after the affected sheets were created. All sheets are copied to
    ``refreshed_sheets``, updating only the flags of dated rows. Short rows are null-padded up to the flag columns.
    """
    tables = Tables(spark, data_dir)
    sheets = tables.menu_sheets
    calendar = materialize(add_calendar(get_sheet_dates(sheets), tables.holidays))
    rows = lookup_join(
        with_menu_date(sheets),
        calendar,
        ["file_id", "menu_date"],
        "left",
        find_hot_sheets(sheets),
    )
    has_date = col("menu_date").isNotNull()

    cells = when(has_date, _refresh_flag_cells()).otherwise(col("cells"))
    refreshed_sheets = rows.select("file_id", "row_no", cells.alias("cells"))
    OutputTable(prepare_output_dir(spark, output_dir) / "refreshed_sheets").replace(
        refreshed_sheets
    )

    comparisons = [
        struct(
            lit(flag).alias("flag"),
            cell(flag).alias("stored_text"),
            col(column).alias("expected"),
        )
        for flag, column in FLAG_COLUMNS.items()
    ]
    flags = rows.filter(has_date).select(
        "file_id", "row_no", "menu_date", inline(array(*comparisons))
    )
    mismatches = flags.filter(
        ~col("stored_text").eqNullSafe(format_flag(col("expected")))
    )
    return mismatches.select(
        "file_id", "row_no", "flag", "menu_date", "stored_text", "expected"
    )


def _refresh_flag_cells() -> Column:
    standard_cells = [
        format_flag(col(FLAG_COLUMNS[name])) if name in FLAG_COLUMNS else cell(name)
        for name in SHEET_COLUMNS
    ]
    return concat(
        array(*standard_cells), F.slice("cells", len(SHEET_COLUMNS) + 1, size("cells"))
    )


def menu_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of working days that no sheet covers, between each site's first and last listed date.

    No dishes are offered and no operations run on these days. Weekends and holidays neither count toward a
    gap nor end it. Each window partition holds one site's distinct dates, so its size is bounded by the date range.
    """
    tables = Tables(spark, data_dir)
    is_working_day = (col("weekday") <= FRIDAY) & ~col("is_holiday")
    site_window = Window.partitionBy("site_id").orderBy("menu_date")

    listed_dates = (
        site_rows(tables.menu_sheets, tables.menu_files)
        .select("site_id", "menu_date")
        .distinct()
    )
    gap_ranges = flag_holidays(listed_dates, tables.holidays).select(
        "site_id",
        count_if(is_working_day).over(site_window).alias("gap_no"),
        date_add("menu_date", 1).alias("first"),
        date_sub(lead("menu_date").over(site_window), 1).alias("last"),
    )
    missing_dates = gap_ranges.filter(col("first") <= col("last")).select(
        "site_id", "gap_no", explode(sequence("first", "last")).alias("menu_date")
    )
    missing_working_days = flag_holidays(missing_dates, tables.holidays).filter(
        is_working_day
    )
    gaps = missing_working_days.groupBy("site_id", "gap_no").agg(
        F.min("menu_date").alias("first_day"),
        F.max("menu_date").alias("last_day"),
        count("*").cast("int").alias("working_days"),
    )
    return gaps.drop("gap_no")
