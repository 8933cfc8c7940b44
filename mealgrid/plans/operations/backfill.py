"""Backfill the outputs of all past days from the scans and order forms alone.

Each day uses only the sheets and forms that existed at the end of that day. This point-in-time logic is a
join condition rather than a loop, so a span of days takes about as many Spark jobs as a single day, and the
span length does not affect the result. Days on which no sheet can be in effect are excluded.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    isnull,
    lit,
    sequence,
    shiftright,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from mealgrid.functions.dates import timestamp_ntz_literal, get_week_start
from mealgrid.operators import catalog, extraction, menus, messages, orders
from mealgrid.operators.documents import lookup_documents
from mealgrid.operators.layout import TWO_PAGE_LAYOUT, get_layout_boxes
from mealgrid.operators.membership import KeySet
from mealgrid.operators.menus import RUN_KEYS
from mealgrid.operators.orders import SITE_WEEK_KEYS
from mealgrid.operators.schedule import FLAG_COLUMNS
from mealgrid.operators.skew import HotKeys, lookup_join
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.outputs import (
    OutputTable,
    prepare_output_dir,
    get_partition_values,
)
from mealgrid.sources.storage import Location, materialize_table
from mealgrid.sources.tables import Tables

# A heading is dated no later than the year after its upload, so a holiday cannot affect uploads before this window.
HOLIDAY_WINDOW_DAYS = 500

# Schemas of the backfilled tables, in dependency order.
HISTORY_SCHEMAS = {
    "sheets": (
        "site_id bigint, run_date date, file_id bigint, created_at timestamp_ntz, period string, "
        "menu_date date, row_no int, name string, price smallint, weekday int, "
        + ", ".join(f"{column} boolean" for column in FLAG_COLUMNS.values())
    ),
    "due_operations": "site_id bigint, run_date date, operation string",
    "day_tabs": (
        "site_id bigint, run_date date, week_start date, weekday int, menu_date date, "
        "name string, price smallint"
    ),
    "order_lists": (
        "site_id bigint, run_date date, week_start date, weekday int, menu_date date, "
        "form_id bigint, user_name string, dish string"
    ),
    "reminders": "site_id bigint, run_date date, channel string, payload string",
    "reports": "site_id bigint, run_date date, week_start date, channel string, payload string",
}


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date | None = None,
    days_per_span: int = 92,
    layout: str = TWO_PAGE_LAYOUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill all sheets, day tabs, order lists and messages, and return the row counts per day.

    Each readable scan becomes a sheet on its upload date, with dates resolved to the nearest year. These
    sheets determine the operations due on each day up to ``through``, which defaults to the last day any
    sheet is in effect. Tables are written to ``history`` in batches of ``days_per_span`` days.

    Progress is checkpointed per table and span, with a digest of all input visible to the span. Rerunning
    resumes an interrupted backfill. If uploads, OCR results or forms were added or corrected, it reprocesses
    the spans from their dates onward. In both cases the output matches that of a fresh run.
    """
    if days_per_span < 1:
        raise ValueError("days_per_span must be at least 1")
    tables = Tables(spark, data_dir)
    uploads = tables.menu_files.filter(col("folder") == catalog.PDF_FOLDER)
    upload_days = map(
        date.fromisoformat,
        get_partition_values(uploads.withColumn("day", to_date("created_at")), "day"),
    )
    effective_days = {
        day + timedelta(days=offset)
        for day in upload_days
        for offset in range(catalog.SHEET_LOOKBACK_DAYS + 1)
    }
    days = sorted(day for day in effective_days if day <= (through or date.max))
    spans = [
        (days[start], days[start : start + days_per_span][-1])
        for start in range(0, len(days), days_per_span)
    ]

    history = HistoryStore(
        prepare_output_dir(spark, output_dir) / "history",
        [f"{first}_{last}" for first, last in spans],
    )
    history.clear_other_spans()
    input_digests = _compute_input_digests(tables, uploads, layout)
    scans = None
    for span_count, (first, last) in enumerate(spans, 1):
        visible_history = HistoryStore(history.location, history.spans[:span_count])
        fingerprint = str(
            sum(digest for day, digest in input_digests if day is None or day <= last)
        )
        if scans is None and not visible_history.has("sheets", fingerprint):
            # Later spans include this span's input and must also be reprocessed, so read the archive once for all.
            is_pending = catalog.created_within(days[-1], (days[-1] - first).days)
            scans = _load_dated_scans(tables, uploads.filter(is_pending), layout)
        batch = BackfillBatch(tables, visible_history, first, last, scans)
        for table_name in HISTORY_SCHEMAS:
            if not visible_history.has(table_name, fingerprint):
                visible_history.write(
                    table_name, fingerprint, getattr(batch, table_name)()
                )
    return history.ledger()


def _load_dated_scans(tables: Tables, uploads: DataFrame, layout: str) -> DataFrame:
    """Load each upload's scan from archived words, falling back to raw OCR, without shuffling other files' words."""
    boxes = get_layout_boxes(tables.layout_boxes, layout)
    file_ids = KeySet.of(uploads.select("file_id"))
    archived = materialize_table(
        extraction.archived_scans(file_ids.filter(tables.ocr_words, ["file_id"]), boxes)
    )
    unarchived_ids = KeySet.of(file_ids.keys.join(archived, "file_id", "left_anti"))
    delivered = extraction.parse_delivered_scans(
        lookup_documents(unarchived_ids, tables.ocr_docs), boxes
    ).drop("status")
    return materialize_table(
        extraction.add_start_date_from_upload(
            delivered.unionByName(archived), uploads, "nearest"
        )
    )


def _compute_input_digests(
    tables: Tables, uploads: DataFrame, layout: str
) -> list[Row]:
    """Compute a digest per day of the input that first affects that day. Words and bodies are hashed on read."""

    def hash_row(df: DataFrame) -> Column:
        # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
        return xxhash64(*df.columns, *map(isnull, df.columns)).alias("digest")

    def select_digests(df: DataFrame, day: Column) -> DataFrame:
        return df.select(day.cast("date").alias("day"), hash_row(df))

    # Sum the high and low 32 bits separately as longs; summing full hashes would need slow decimal arithmetic.
    hash_sums = F.sum(shiftright("digest", 32)).alias("high"), F.sum(
        col("digest") % 2**32
    ).alias("low")
    word_hashes = (
        tables.ocr_words.select("file_id", hash_row(tables.ocr_words))
        .groupBy("file_id")
        .agg(*hash_sums)
    )
    body_hashes = tables.ocr_docs.select(
        "file_id", "finished_at", xxhash64("body").alias("body")
    )
    enriched_uploads = (
        uploads.join(word_hashes, "file_id", "left")
        .join(body_hashes.distinct(), "file_id", "left")
        .join(tables.sites, "site_id", "left")
    )
    digest_dfs = [
        select_digests(enriched_uploads, col("created_at")),
        select_digests(tables.order_forms, col("saved_at")),
        select_digests(
            tables.holidays.select("holiday_date"),
            date_sub("holiday_date", HOLIDAY_WINDOW_DAYS),
        ),
        select_digests(get_layout_boxes(tables.layout_boxes, layout), lit(None)),
    ]
    return (
        reduce(DataFrame.union, digest_dfs)
        .groupBy("day")
        .agg(F.sum(col("digest").cast("decimal(28)")))
        .collect()
    )


@dataclass(frozen=True)
class HistoryStore:
    """Stores the backfilled tables for the given ``spans``, partitioned by span, and their completion markers."""

    location: Location
    spans: list[str]

    def has(self, table_name: str, fingerprint: str) -> bool:
        """Return whether the table's last span was completed with the given input ``fingerprint``."""
        marker = self.location / "finished" / self.spans[-1] / table_name
        return marker.exists() and marker.read_text() == fingerprint

    def write(self, table_name: str, fingerprint: str, df: DataFrame) -> None:
        """Overwrite the table's partition for the last span, then mark it complete."""
        marker = self.location / "finished" / self.spans[-1] / table_name
        marker.write_text("begun")
        table = OutputTable(self.location / table_name / f"span={self.spans[-1]}")
        table.replace(df.to(StructType.fromDDL(HISTORY_SCHEMAS[table_name])))
        marker.write_text(fingerprint)

    def clear_other_spans(self) -> None:
        """Truncate stale partitions left by earlier runs with different span boundaries."""
        for span in set((self.location / "finished").children()) - set(self.spans):
            stale_store = HistoryStore(self.location, [span])
            for table_name, schema in HISTORY_SCHEMAS.items():
                if not stale_store.has(table_name, "cleared"):
                    stale_store.write(
                        table_name,
                        "cleared",
                        create_literal_df(self.location.spark, [], schema),
                    )

    def read(self, table_name: str) -> DataFrame:
        """Read a table, filtered to this store's spans."""
        df = OutputTable(self.location / table_name).read(
            StructType.fromDDL(f"{HISTORY_SCHEMAS[table_name]}, span string")
        )
        return df.filter(col("span").isin(self.spans)).drop("span")

    def ledger(self) -> DataFrame:
        """Return the ``row_count`` per site, run date and ``output`` table."""
        table_dfs = (
            self.read(name).select(*RUN_KEYS, lit(name).alias("output"))
            for name in HISTORY_SCHEMAS
        )
        combined = reduce(lambda acc, df: acc.unionByName(df), table_dfs)
        return combined.groupBy(*RUN_KEYS, "output").agg(count("*").alias("row_count"))


@dataclass(frozen=True)
class BackfillBatch:
    """Backfills the dates from ``first`` to ``last``. Each public method builds the table of the same name.

    ``scans`` must cover the PDFs uploaded in this date range, and is required only by :meth:`sheets`.
    """

    tables: Tables
    history: HistoryStore
    first: date
    last: date
    scans: DataFrame | None

    def sheets(self) -> DataFrame:
        """Build a scheduled menu for each uploaded PDF."""
        rows = extraction.build_scheduled_menus(
            self.scans.filter(self._created_in_span()),
            self.tables.holidays,
            "created_at",
        )
        # Dishes are only ranked within a date, so the slot can serve as the row number.
        return rows.withColumns(
            {"run_date": to_date("created_at"), "row_no": col("slot")}
        )

    def due_operations(self) -> DataFrame:
        """Return the operations due on each day according to the backfilled sheets."""
        rows = self._sheet_rows().filter(
            col("menu_date").between(self.first, self.last)
        )
        return menus.get_all_due_operations(self._sheet_catalog(), rows)

    def day_tabs(self) -> DataFrame:
        """Build the upcoming week's tabs for each day on which publishing was due."""
        validity_ranges = catalog.get_sheet_validity_ranges(self._sheet_catalog())
        effective_sheets = validity_ranges.withColumn(
            "run_date", explode(sequence("in_force_from", "in_force_to"))
        )
        run_sheets = effective_sheets.join(
            self._due("update_next_week"), list(RUN_KEYS), "left_semi"
        )
        # Select each run's week before joining the dishes, to avoid replicating other weeks' rows for every run.
        rows = self._sheet_rows().withColumn("week_start", get_week_start("menu_date"))
        week = col("week_start")
        future_weeks = (
            rows.select("file_id", week)
            .distinct()
            .join(run_sheets, "file_id")
            .filter(week > col("run_date"))
        )
        next_week = future_weeks.withColumn(
            "coming", F.min(week).over(Window.partitionBy(*RUN_KEYS))
        ).filter(week == col("coming"))
        # The layout limits the number of dishes in the two effective sheets, so a run's rows fit in one task.
        dishes = rows.join(next_week, ["file_id", "week_start"]).repartition(*RUN_KEYS)
        merged = menus.merge_versions(dishes, keys=["run_date", *menus.DISH_KEYS])
        return menus.select_tab_rows(menus.select_next_week(merged))

    def order_lists(self) -> DataFrame:
        """Return each week's order lines as of the list's due date, with menu dates from the published tabs."""
        runs = self._due("update_this_week").withColumn(
            "week_start", get_week_start("run_date")
        )
        tab_dates = (
            self.history.read("day_tabs")
            .groupBy(*TAB_KEYS)
            .agg(F.min("menu_date").alias("menu_date"))
        )
        return lookup_join(
            orders.order_lines(self._forms_seen_by(runs)),
            tab_dates,
            TAB_KEYS,
            "left",
            self._busy_weeks,
        )

    def reminders(self) -> DataFrame:
        """Build the reminders that were due. Those without a ``channel`` could not have been sent."""
        return messages.reminders(self._due("notice_check_lunch"), self.tables.sites)

    def reports(self) -> DataFrame:
        """Build the reports that were due, each from the forms saved by the end of its run date."""
        keys = [*RUN_KEYS, "week_start"]
        week_menu = self.history.read("day_tabs").join(
            self._due("report_next_week"), list(RUN_KEYS), "left_semi"
        )
        lines = orders.order_lines(
            self._forms_seen_by(week_menu.select(*keys).distinct())
        )
        counts = lines.groupBy("run_date", *OFFER_KEYS).agg(
            count("*").alias("portions")
        )
        return messages.build_report_messages(
            orders.build_report_from_menu(counts, week_menu, keys),
            self.tables.sites,
            keys,
        )

    def _created_in_span(self, lookback_days: int = 0) -> Column:
        return catalog.created_within(
            self.last, (self.last - self.first).days + lookback_days
        )

    def _visible_sheets(self) -> DataFrame:
        return self.history.read("sheets").filter(
            self._created_in_span(catalog.SHEET_LOOKBACK_DAYS)
        )

    def _sheet_catalog(self) -> DataFrame:
        files = (
            self._visible_sheets().select("file_id", "site_id", "created_at").distinct()
        )
        return files.withColumn("folder", lit(catalog.SHEET_FOLDER))

    def _sheet_rows(self) -> DataFrame:
        return self._visible_sheets().drop("site_id", "run_date", "created_at")

    def _due(self, operation: str) -> DataFrame:
        due = self.history.read("due_operations").filter(col("operation") == operation)
        return due.filter(col("run_date").between(self.first, self.last)).select(
            *RUN_KEYS
        )

    def _forms_seen_by(self, runs: DataFrame) -> DataFrame:
        forms = lookup_join(
            self._forms_in_reach(), runs, SITE_WEEK_KEYS, hot=self._busy_weeks
        )
        return forms.filter(to_date("saved_at") <= col("run_date"))

    def _forms_in_reach(self) -> DataFrame:
        forms = self.tables.order_forms.filter(
            col("week_start") > self.first - timedelta(weeks=1)
        )
        return forms.filter(
            col("saved_at") < timestamp_ntz_literal(self.last + timedelta(days=1))
        )

    @cached_property
    def _busy_weeks(self) -> HotKeys:
        return orders.find_hot_weeks(self._forms_in_reach())
