"""Daily entry point that runs each operation for the sites whose menu schedule marks it as due."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from mealgrid import defaults
from mealgrid.functions.dates import get_week_start
from mealgrid.operators.menus import (
    filter_by_sites,
    select_next_week,
    get_all_due_operations,
    get_effective_menu,
)
from mealgrid.operators.messages import reminders, build_report_messages
from mealgrid.operators.orders import SITE_WEEK_KEYS
from mealgrid.operators.schedule import OPERATIONS, unpivot_operation_flags
from mealgrid.operators.sheets import parse_dated_rows
from mealgrid.plans.operations.create import create_menus_from_files
from mealgrid.plans.operations.outbox import queue_messages
from mealgrid.plans.operations.publish import publish_tabs
from mealgrid.plans.operations.reports import build_next_week_report, write_order_lists
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location, materialize
from mealgrid.sources.tables import Tables

LOG_SCHEMA = "site_id bigint, run_date date, operation string, status string"


def due_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operations due per site and day, based on the sheets in effect on that day.

    Sheets created later never affect earlier days, so the result matches what the daily runs used.
    """
    tables = Tables(spark, data_dir)
    return get_all_due_operations(
        tables.menu_files, parse_dated_rows(tables.menu_sheets)
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | str = defaults.RUN_DATE,
    operation: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one operation, or all five in order, for the sites where it is due, and return the run log.

    All output is written to ``runs/<run_date>``. The log records whether the operation ``ran`` or was
    ``skipped`` for each site. An operation is marked complete only after its outputs and log are written,
    so rerunning after an interruption retries only the incomplete operations.
    """
    run_date = _validate_date(run_date)
    if operation is not None and operation not in OPERATIONS:
        raise ValueError(
            f"unknown operation {operation!r}; choose from {', '.join(OPERATIONS)}"
        )
    requested_operations = [operation] if operation else list(OPERATIONS)

    output = prepare_output_dir(spark, output_dir) / "runs" / run_date.isoformat()
    pending_operations = [
        name
        for name in requested_operations
        if not (output / "finished" / name).exists()
    ]
    if pending_operations:
        _run_operations(Tables(spark, data_dir), run_date, pending_operations, output)
    log = OutputTable(output / "log").read(StructType.fromDDL(LOG_SCHEMA))
    return log.filter(col("operation").isin(requested_operations))


@dataclass(frozen=True)
class RunContext:
    """Inputs to an operation, including the day's merged ``menu`` and the sites where it is ``due``."""

    tables: Tables
    run_date: date
    menu: DataFrame
    due: DataFrame
    output: Location

    def at_due_sites(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the sites where the operation is due."""
        return filter_by_sites(df, self.due)


def _create(run: RunContext) -> None:
    create_menus_from_files(
        run.tables,
        run.at_due_sites(run.tables.menu_files),
        run.tables.ocr_docs,
        run.run_date,
        run.output,
    )


def _update_this_week(run: RunContext) -> None:
    is_this_week = col("week_start") == get_week_start(lit(run.run_date))
    forms = run.at_due_sites(run.tables.order_forms.filter(is_this_week))
    write_order_lists(forms, run.tables.day_tabs.filter(is_this_week), run.output)


def _update_next_week(run: RunContext) -> None:
    publish_tabs(
        select_next_week(run.at_due_sites(run.menu)), run.output / "published_tabs"
    )


def _notice_check_lunch(run: RunContext) -> None:
    queue_messages(
        reminders(run.due, run.tables.sites), run.output / "reminders", "run_date"
    )


def _report_next_week(run: RunContext) -> None:
    report = build_next_week_report(
        run.tables.order_forms, run.at_due_sites(run.menu), run.run_date
    )
    queue_messages(
        build_report_messages(report, run.tables.sites, SITE_WEEK_KEYS),
        run.output / "reports",
        "week_start",
    )


ACTIONS: dict[str, Callable[[RunContext], None]] = {
    "create": _create,
    "update_this_week": _update_this_week,
    "update_next_week": _update_next_week,
    "notice_check_lunch": _notice_check_lunch,
    "report_next_week": _report_next_week,
}


def _run_operations(
    tables: Tables, run_date: date, operations: list[str], output: Location
) -> None:
    menu = get_effective_menu(tables.menu_files, tables.menu_sheets, run_date)
    menu = materialize(menu.filter(col("menu_date") >= run_date))
    all_due = materialize(
        unpivot_operation_flags(menu.filter(col("menu_date") == run_date))
    )

    for operation in operations:
        due_sites = all_due.filter(col("operation") == operation)
        if not due_sites.isEmpty():
            ACTIONS[operation](RunContext(tables, run_date, menu, due_sites, output))
        status = when(col("operation").isNotNull(), "ran").otherwise("skipped")
        log = tables.sites.join(due_sites, "site_id", "left")
        log = log.select(
            "site_id", lit(run_date).alias("run_date"), status.alias("status")
        )
        OutputTable(output / "log" / f"operation={operation}").replace(log)
        (output / "finished" / operation).touch()


def _validate_date(value: date | str) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value)
    if not isinstance(value, date) or isinstance(value, datetime):
        raise ValueError(f"run_date must be a date or ISO text, not {value!r}")
    return value
