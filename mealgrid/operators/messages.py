"""Build chat messages for sites. Delivery is handled by a separate system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, col

from mealgrid.functions import chat
from mealgrid.functions.arrays import collect_in_order


def reminders(due_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a reminder for each due ``site_id`` and ``run_date``. ``channel`` is null if the site has none."""
    payload = chat.build_reminder_payload(col("app_url"))
    return due_runs.join(sites, "site_id", "left").select(
        "site_id", "run_date", "channel", payload.alias("payload")
    )


def report_text() -> Column:
    """Format one row of a priced report as a line of text."""
    return chat.format_report_line(
        col("menu_date"), col("dish"), col("price"), col("portions")
    )


def build_report_messages(
    report: DataFrame, sites: DataFrame, keys: Sequence[str], body: str | None = None
) -> DataFrame:
    """Build one message per ``keys``: optional ``body`` text, then counts by date and dish. ``channel`` may be null.

    Each message collects a week's counts, so its size scales with the number of dishes rather than orders.
    """
    lines = collect_in_order(report_text(), ["menu_date", "dish"])
    if body:
        lines = array_prepend(lines, body)
    messages = report.groupBy(*keys).agg(
        chat.payload(chat.REPORT_HEADER, lines).alias("payload")
    )
    return messages.join(sites, "site_id", "left").select(*keys, "channel", "payload")
