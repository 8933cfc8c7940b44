"""Ingestion of order workbooks. Each workbook covers one site-week and stores its forms and day tabs as text grids."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    size,
)

from mealgrid.functions.cells import parse_date, parse_price
from mealgrid.operators.messages import build_report_messages
from mealgrid.operators.orders import (
    CHOICE_COLUMNS,
    SITE_WEEK_KEYS,
    find_hot_weeks,
    order_lines,
    build_report_from_tabs,
)
from mealgrid.operators.sheets import is_data_row
from mealgrid.operators.skew import fits_broadcast, lookup_join, repartition_by_size
from mealgrid.operators.tabs import get_week_dates
from mealgrid.plans.operations.outbox import queue_messages
from mealgrid.sources.outputs import GZIP_CSV, OutputTable, prepare_output_dir
from mealgrid.sources.sheet_files import read_workbook_exports
from mealgrid.sources.storage import Location, materialize, materialize_table
from mealgrid.sources.tables import Tables

# Name of the grid that holds the forms. Each day tab is named after the form's column for that day.
FORM_GRID_NAME = "next_week"
# Mappings from grid header to table column name.
FORM_HEADERS = {
    "user": "user_name",
    "order": "opt_in",
    **{column: column for column in CHOICE_COLUMNS},
}
TAB_HEADERS = {"date": "menu_date", "name": "name", "price": "price"}

GRID_KEYS = [*SITE_WEEK_KEYS, "grid"]
COUNT_KEYS = ["site_id", "menu_date", "dish"]


@dataclass(frozen=True)
class Workbooks:
    """Typed rows of imported workbooks. ``covered`` lists the site and week of each workbook, including empty ones."""

    covered: DataFrame
    forms: DataFrame
    tabs: DataFrame


def load_workbooks(
    spark: SparkSession, export_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of workbook exports into ``workbook_forms`` and ``workbook_tabs``, and return their union."""
    workbooks = import_workbooks(
        read_workbook_exports(spark, export_dir), prepare_output_dir(spark, output_dir)
    )
    return workbooks.forms.unionByName(workbooks.tabs, allowMissingColumns=True)


def process_workbooks(
    spark: SparkSession,
    export_dir: str,
    data_dir: str,
    *,
    body: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Build the dated order list, priced report and chat message for each workbook in an export directory.

    ``sites`` is the only input table read. In addition to the outputs of ``load_workbooks``, this writes
    ``workbook_order_lists`` (gzipped CSV) and ``workbook_reports``, and queues the ``report_outbox`` messages.
    A rerun overwrites only the workbooks that it covers and does not queue duplicate messages.

    Returns every stored order line with its report's ``portions`` and ``price``. If a day's grid has no date in its
    top row, its lines stay in the order list with a null date and are excluded from the report.
    """
    output = prepare_output_dir(spark, output_dir)
    workbooks = import_workbooks(read_workbook_exports(spark, export_dir), output)
    forms = workbooks.forms.fillna({"user_name": ""})
    hot_weeks = find_hot_weeks(workbooks.forms)
    tabs = workbooks.tabs.withColumn(
        "weekday", array_position(lit(CHOICE_COLUMNS), col("grid")).cast("int")
    )

    form_count = forms.count()

    def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df if hot_weeks else repartition_by_size(df, keys, form_count)

    # Join dates before exploding each form into up to five lines, then write the lines without another shuffle.
    dated_forms = lookup_join(
        repartition_unless_skewed(forms, SITE_WEEK_KEYS),
        get_week_dates(tabs),
        SITE_WEEK_KEYS,
        "left",
        hot_weeks,
    )
    menu_date = get("menu_dates", col("weekday") - 1).alias("menu_date")
    lines = order_lines(dated_forms).select(
        *SITE_WEEK_KEYS, "row_no", "weekday", "user_name", "dish", menu_date
    )
    order_lists_table = OutputTable(
        output / "workbook_order_lists", GZIP_CSV, "week_start", regroup=False
    )
    lines = order_lists_table.replace_groups(lines, workbooks.covered)
    reports_table = OutputTable(
        output / "workbook_reports", partition_by="week_start", sort_by=COUNT_KEYS
    )
    counts = reports_table.replace_groups(
        build_report_from_tabs(forms, tabs), workbooks.covered
    )
    messages = build_report_messages(
        counts, Tables(spark, data_dir).sites, SITE_WEEK_KEYS, body
    )
    queue_messages(messages, output / "reports", "week_start")

    join_keys = ["week_start", *COUNT_KEYS]
    enriched_lines = lookup_join(
        repartition_unless_skewed(lines, join_keys),
        counts,
        join_keys,
        "left",
        hot_weeks,
    )
    return enriched_lines.select(*lines.columns, "portions", "price")


def import_workbooks(grids: DataFrame, output: Location) -> Workbooks:
    """Load grid rows into the typed tables ``workbook_forms`` and ``workbook_tabs``, and read them back.

    Each imported workbook overwrites its existing rows, even if it is now empty; other workbooks are unchanged.
    Columns are resolved from each grid's header row, in any order. Missing cells, columns without a header and
    unparseable dates or prices become null. Empty text cells stay empty.
    """
    grids = materialize_table(grids, "zstd")
    site_weeks = materialize(grids.select(*SITE_WEEK_KEYS).distinct())
    forms = _map_cells_to_columns(grids, [FORM_GRID_NAME], FORM_HEADERS)
    parsed_columns = {
        "menu_date": parse_date(col("menu_date")),
        "price": parse_price(col("price")),
    }
    tabs = _map_cells_to_columns(grids, CHOICE_COLUMNS, TAB_HEADERS).withColumns(
        parsed_columns
    )
    forms, tabs = (
        OutputTable(output / table_name, partition_by="week_start").replace_groups(
            df, site_weeks
        )
        for table_name, df in (("workbook_forms", forms), ("workbook_tabs", tabs))
    )
    return Workbooks(site_weeks, forms, tabs)


def _map_cells_to_columns(
    grids: DataFrame, grid_names: Sequence[str], column_mapping: dict[str, str]
) -> DataFrame:
    rows = grids.filter(col("grid").isin(*grid_names))
    header_indices = array(
        *(
            (array_position("cells", header) - 1).cast("int")
            for header in column_mapping
        )
    )
    headers = (
        rows.filter(~is_data_row())
        .groupBy(*GRID_KEYS)
        .agg(F.max(header_indices).alias("places"))
    )

    # Only grids with nonstandard headers need a lookup. Broadcast it when it is small to avoid shuffling the rows.
    expected_indices = lit(list(range(len(column_mapping))))
    missing_indices = lit([-1] * len(column_mapping))
    grid_headers = rows.select(*GRID_KEYS).distinct().join(headers, GRID_KEYS, "left")
    nonstandard_headers = materialize(
        grid_headers.withColumn("places", coalesce("places", missing_indices)).filter(
            col("places") != expected_indices
        )
    )
    rows = rows.filter(is_data_row())
    if fits_broadcast(nonstandard_headers):
        joined = rows.join(broadcast(nonstandard_headers), GRID_KEYS, "left")
    else:
        joined = lookup_join(rows, nonstandard_headers, GRID_KEYS, "left")

    def get_cell(index: int) -> Column:
        return get("cells", coalesce(col("places")[index], lit(index)))

    return joined.select(
        *GRID_KEYS,
        "row_no",
        size("cells").alias("cell_count"),
        *(
            get_cell(index).alias(column)
            for index, column in enumerate(column_mapping.values())
        ),
    )
