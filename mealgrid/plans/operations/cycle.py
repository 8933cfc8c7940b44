"""Run the operations day by day, using earlier days' outputs as each day's input."""

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.types import StructType

from mealgrid import defaults
from mealgrid.functions.dates import timestamp_ntz_literal, get_week_start
from mealgrid.operators import catalog, menus, messages, orders
from mealgrid.operators.documents import lookup_documents
from mealgrid.operators.layout import STANDARD_LAYOUT
from mealgrid.operators.membership import KeySet
from mealgrid.operators.orders import SITE_WEEK_KEYS
from mealgrid.operators.schedule import unpivot_operation_flags
from mealgrid.operators.sheets import chosen_rows
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.tabs import OFFER_KEYS, TAB_KEYS, get_offers
from mealgrid.plans.operations.create import (
    create_menus_from_files,
    read_created_sheets,
)
from mealgrid.plans.operations.outbox import queue_messages
from mealgrid.sources.ocr_files import land_documents, read_delivery_folder
from mealgrid.sources.outputs import CSV, PARQUET, OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location, materialize, materialize_table
from mealgrid.sources.tables import Tables, stored_in

# Tables that hold state between days, each partitioned by run date.
CYCLE_TABLES = {
    "catalog": (
        PARQUET,
        "file_id bigint, site_id bigint, folder string, file_name string, created_at timestamp_ntz",
    ),
    "publications": (PARQUET, "site_id bigint"),
    "published_tabs": (
        CSV,
        "site_id bigint, week_start date, weekday int, menu_date date, name string, price smallint, "
        "from_new_menu boolean",
    ),
    "order_lists": (
        CSV,
        "site_id bigint, weekday int, menu_date date, form_id bigint, user_name string, dish string, "
        "price smallint, from_new_menu boolean",
    ),
}


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = defaults.CREATE_DATE,
    last_date: date = defaults.LIST_DATE,
    sheets_before: datetime = defaults.CYCLE_CUTOVER,
    layout: str = STANDARD_LAYOUT,
    report_body: str | None = None,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run each day's due operations on earlier days' outputs, and return portion counts for the date range.

    A created menu becomes its site's latest sheet, publishing replaces the site's tabs, and those tabs supply
    the dates and prices for order lists and reports. Input sheets are used only if created before
    ``sheets_before``, and input tabs are ignored. ``from_new_menu`` flags tabs built from a created menu.

    All output is written to ``cycle``. Completed days are skipped, so a rerun resumes after the last one.
    Each created sheet is read once per call, which picks up edits made before the call. OCR output is read
    from ``delivery_dir`` if set, and otherwise landed as JSON files from ``ocr_docs``.
    """
    tables = Tables(spark, data_dir)
    output = prepare_output_dir(spark, output_dir) / "cycle"
    completed_dates = (output / "finished").children()
    sheet_cache = CreatedSheetCache(output)
    for offset in range((last_date - first_date).days + 1):
        run_date = first_date + timedelta(days=offset)
        if str(run_date) in completed_dates:
            continue
        if completed_dates and str(run_date) < completed_dates[-1]:
            raise ValueError(
                f"{run_date} cannot be run after {completed_dates[-1]}, which would have depended on it"
            )
        CycleDay(
            tables,
            output,
            sheet_cache,
            run_date,
            sheets_before,
            layout,
            report_body,
            delivery_dir,
        ).run()
        (output / "finished" / str(run_date)).touch()

    lines = _read_cycle_table(output, "order_lists").filter(
        col("run_date").between(first_date, last_date)
    )
    keys = ["site_id", "run_date", "weekday", "dish"]
    detail_columns = ["menu_date", "price", "from_new_menu"]
    return (
        lines.groupBy(*keys, *detail_columns)
        .agg(count("*").alias("portions"))
        .select(*keys, "portions", *detail_columns)
    )


@dataclass(frozen=True)
class CreatedSheetCache:
    """Caches created sheets. A sheet stays in effect for weeks, but its CSV is parsed only on first use."""

    output: Location
    parsed: dict[frozenset[date], DataFrame] = field(default_factory=dict)

    def made_on(self, run_dates: set[date]) -> DataFrame:
        """Return the sheet rows for one or more run dates whose menus have already been created."""
        if uncached_dates := frozenset(run_dates.difference(*self.parsed)):
            self.parsed[uncached_dates] = materialize_table(
                read_created_sheets(self.output, sorted(uncached_dates))
            )
        cached_dfs = (
            df for cached_dates, df in self.parsed.items() if cached_dates & run_dates
        )
        return reduce(DataFrame.union, cached_dfs).filter(
            col("run_date").isin(sorted(run_dates))
        )


@dataclass(frozen=True)
class CycleDay:
    """Runs the operations for one date. Safe to retry, as it never reads partial output from a failed attempt."""

    tables: Tables
    output: Location
    created: CreatedSheetCache
    run_date: date
    sheets_before: datetime
    layout: str
    report_body: str | None
    delivery_dir: str | None

    def run(self) -> None:
        """Run the due operations in order. A menu created today affects which other operations are due today."""
        menu, due_sites = self._agenda(
            created_through=self.run_date - timedelta(days=1)
        )
        if "create" in due_sites:
            self.create(due_sites["create"])
            menu, due_sites = self._agenda(created_through=self.run_date)
        if "update_this_week" in due_sites:
            self.list_orders(due_sites["update_this_week"])
        if "update_next_week" in due_sites:
            self.publish(menu, due_sites["update_next_week"])
        if "notice_check_lunch" in due_sites:
            reminders = messages.reminders(
                due_sites["notice_check_lunch"], self.tables.sites
            )
            queue_messages(reminders, self.output / "reminders", "run_date")
        if "report_next_week" in due_sites:
            self.report(due_sites["report_next_week"])

    def create(self, sites: DataFrame) -> None:
        """Create a sheet from each site's latest PDF and register it in the catalog with an end-of-day timestamp."""
        files = menus.filter_by_sites(self.tables.menu_files, sites)
        if self.delivery_dir:
            deliveries = read_delivery_folder(self.tables.spark, self.delivery_dir)
        else:
            latest_pdfs = KeySet.of(
                catalog.get_latest_pdfs(files, self.run_date).select("file_id")
            )
            landing_dir = self.output / "landed_ocr" / f"run_date={self.run_date}"
            landed_docs = land_documents(
                lookup_documents(latest_pdfs, self.tables.ocr_docs), landing_dir
            )
            deliveries = landed_docs.select(
                "*", stored_in(), col("file_id").alias("delivery_id")
            )
        sheets = create_menus_from_files(
            self.tables, files, deliveries, self.run_date, self.output, self.layout
        )

        end_of_day = timestamp_ntz_literal(datetime.combine(self.run_date, time.max))
        entries = sheets.select(
            "file_id", "site_id", col("period").alias("file_name")
        ).distinct()
        self._store(
            "catalog",
            entries.withColumns(
                {"folder": lit(catalog.SHEET_FOLDER), "created_at": end_of_day}
            ),
        )

    def list_orders(self, sites: DataFrame) -> None:
        """Write this week's order lines, with dates and prices from the tabs published before today."""
        is_this_week = col("week_start") == get_week_start(lit(self.run_date))
        forms = menus.filter_by_sites(
            self.tables.order_forms.filter(is_this_week), sites
        )
        tabs = materialize(
            self._tabs(self.run_date - timedelta(days=1)).filter(is_this_week)
        )
        tab_dates = tabs.groupBy(*TAB_KEYS).agg(
            F.min("menu_date").alias("menu_date"),
            bool_or("from_new_menu").alias("from_new_menu"),
        )
        hot_keys = orders.find_hot_weeks(forms)
        dated_lines = lookup_join(
            orders.order_lines(forms), tab_dates, TAB_KEYS, "left", hot_keys
        ).fillna({"from_new_menu": False})
        self._store(
            "order_lists",
            lookup_join(dated_lines, get_offers(tabs), OFFER_KEYS, "left", hot_keys),
        )

    def publish(self, menu: DataFrame, sites: DataFrame) -> None:
        """Publish the upcoming week. Record the sites too, as an empty publication still replaces the previous one."""
        self._store(
            "published_tabs",
            menus.select_tab_rows(
                menus.select_next_week(menus.filter_by_sites(menu, sites))
            ),
        )
        self._store("publications", sites)

    def report(self, sites: DataFrame) -> None:
        """Queue the portion counts for the upcoming week in each site's tabs."""
        is_future_week = col("week_start") > self.run_date
        tabs = materialize(
            self._tabs(self.run_date)
            .filter(is_future_week)
            .join(sites, "site_id", "left_semi")
        )
        # Published tabs are sorted by date, so the menu date can serve as the row number.
        numbered_tabs = tabs.withColumn("row_no", col("menu_date"))
        counts = orders.build_report_from_tabs(
            self.tables.order_forms.filter(is_future_week), numbered_tabs
        )
        reports = messages.build_report_messages(
            counts, self.tables.sites, SITE_WEEK_KEYS, self.report_body
        )
        queue_messages(reports, self.output / "reports", "week_start")

    def _agenda(self, created_through: date) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the merged menu from the run date onward, and a mapping of each due operation to its sites."""
        input_files = self.tables.menu_files.filter(
            col("created_at") < timestamp_ntz_literal(self.sheets_before)
        )
        created_files = _read_cycle_table(self.output, "catalog").filter(
            col("run_date") <= created_through
        )
        effective_sheets = catalog.get_latest_sheets(
            input_files.unionByName(created_files, allowMissingColumns=True),
            self.run_date,
        )

        input_rows = chosen_rows(
            self.tables.menu_sheets, effective_sheets.filter(col("run_date").isNull())
        )
        rows = input_rows.withColumn("from_new_menu", lit(False))
        lookback_dates = (
            created_through - timedelta(days=offset)
            for offset in range(catalog.SHEET_LOOKBACK_DAYS + 1)
        )
        if created_dates := {
            day
            for day in lookback_dates
            if (self.output / "catalog" / f"run_date={day}").exists()
        }:
            new_rows = self.created.made_on(created_dates).withColumn(
                "from_new_menu", lit(True)
            )
            new_rows = new_rows.join(
                effective_sheets.select(*menus.RUN_KEYS, "created_at"),
                list(menus.RUN_KEYS),
            )
            # Dishes are only ranked within a date, so the slot can serve as the row number.
            rows = rows.union(
                new_rows.withColumn("row_no", col("slot")).select(*rows.columns)
            )
        menu = menus.merge_versions(rows.filter(col("menu_date") >= self.run_date))
        menu = menu.withColumn("run_date", lit(self.run_date))

        due = materialize(
            unpivot_operation_flags(menu.filter(col("menu_date") == self.run_date))
        )
        operations = [name for (name,) in due.select("operation").distinct().collect()]
        return menu, {name: due.filter(col("operation") == name) for name in operations}

    def _tabs(self, published_through: date) -> DataFrame:
        publications = _read_cycle_table(self.output, "publications").filter(
            col("run_date") <= published_through
        )
        latest_runs = publications.groupBy("site_id").agg(
            F.max("run_date").alias("run_date")
        )
        return _read_cycle_table(self.output, "published_tabs").join(
            latest_runs, list(menus.RUN_KEYS), "left_semi"
        )

    def _store(self, table_name: str, df: DataFrame) -> None:
        file_format, schema = CYCLE_TABLES[table_name]
        table = OutputTable(
            self.output / table_name / f"run_date={self.run_date}", file_format
        )
        table.replace(df.to(StructType.fromDDL(schema)))


def _read_cycle_table(output: Location, table_name: str) -> DataFrame:
    file_format, schema = CYCLE_TABLES[table_name]
    return OutputTable(output / table_name, file_format).read(
        StructType.fromDDL(f"{schema}, run_date date")
    )
