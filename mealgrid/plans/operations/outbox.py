"""Queue chat messages. Jobs only append to an outbox table, which a sender outside Spark consumes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mealgrid import defaults
from mealgrid.operators.menus import get_due_operations
from mealgrid.operators.messages import reminders, build_report_messages
from mealgrid.operators.orders import SITE_WEEK_KEYS, build_report_from_tabs
from mealgrid.plans.operations.reports import filter_by_week
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location, materialize
from mealgrid.sources.tables import Tables


def reminder_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue an order reminder with the form link for each site where one is due on ``run_date``.

    Appends to ``reminders/outbox``, once per site and day. Due sites without a channel are recorded in
    ``reminders/no_channel``.
    """
    tables = Tables(spark, data_dir)
    due = get_due_operations(tables.menu_files, tables.menu_sheets, run_date)
    messages = reminders(
        due.filter(col("operation") == "notice_check_lunch"), tables.sites
    )
    return queue_messages(
        messages, prepare_output_dir(spark, output_dir) / "reminders", "run_date"
    )


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    body: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue each site's weekly counts as one chat message, for all weeks or only ``week_start``.

    Appends to ``reports/outbox``, once per site and week. Reports for sites without a channel are
    recorded in ``reports/no_channel``. If given, ``body`` is inserted between the header and the counts.
    """
    tables = Tables(spark, data_dir)
    report = build_report_from_tabs(
        filter_by_week(tables.order_forms, week_start),
        filter_by_week(tables.day_tabs, week_start),
    )
    messages = build_report_messages(report, tables.sites, SITE_WEEK_KEYS, body)
    return queue_messages(
        messages, prepare_output_dir(spark, output_dir) / "reports", "week_start"
    )


def queue_messages(
    messages: DataFrame, location: Location, date_column: str
) -> DataFrame:
    """Queue the messages that have a channel, and return them as stored in the outbox.

    Writes are idempotent per site and ``date_column`` value. A queued message may already have been
    sent, so a rerun neither duplicates nor overwrites it.
    """
    keys = ["site_id", date_column]
    messages = materialize(messages)
    has_channel = col("channel").isNotNull()
    OutputTable(location / "no_channel").append_new(
        messages.filter(~has_channel).drop("channel"), keys, date_column
    )
    return OutputTable(location / "outbox", partition_by=date_column).append_new(
        messages.filter(has_channel), keys
    )
