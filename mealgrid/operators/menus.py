"""Merge overlapping monthly sheets into one menu and select the upcoming week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, rank

from mealgrid.functions.dates import WORKING_WEEKDAYS, get_week_start
from mealgrid.operators.catalog import get_latest_sheets, get_sheet_validity_ranges
from mealgrid.operators.membership import KeySet
from mealgrid.operators.ranking import first_row_per_group
from mealgrid.operators.schedule import unpivot_operation_flags
from mealgrid.operators.sheets import chosen_rows

DISH_KEYS = ("site_id", "menu_date", "name")
RUN_KEYS = ("site_id", "run_date")


def precedence_order(prefer: str = "older") -> list[Column]:
    """Return the sort order for a dish's versions, highest precedence first. Within a sheet, the last row wins."""
    if prefer not in ("older", "newer"):
        raise ValueError(f"prefer must be 'older' or 'newer', not {prefer!r}")
    created_at_order = asc("created_at") if prefer == "older" else desc("created_at")
    return [created_at_order, asc("file_id"), desc("row_no")]


def merge_versions(
    rows: DataFrame, prefer: str = "older", keys: Sequence[str] = DISH_KEYS
) -> DataFrame:
    """Deduplicate by site, date and name. Names must match exactly, so a renamed dish appears twice."""
    return first_row_per_group(rows, keys, precedence_order(prefer))


def get_effective_menu(
    files: DataFrame, sheets: DataFrame, run_date: date, prefer: str = "older"
) -> DataFrame:
    """Return each site's merged menu as of ``run_date``, with that date added as a column."""
    merged = merge_versions(
        chosen_rows(sheets, get_latest_sheets(files, run_date)), prefer
    )
    return merged.withColumn("run_date", lit(run_date))


def get_due_operations(
    files: DataFrame, sheets: DataFrame, run_date: date
) -> DataFrame:
    """Return the operations due on ``run_date`` according to each site's effective menu."""
    return unpivot_operation_flags(
        get_effective_menu(files, sheets, run_date).filter(col("menu_date") == run_date)
    )


def get_all_due_operations(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the result of :func:`get_due_operations` for every date, given the sheets' dated ``rows``."""
    is_effective = col("menu_date").between(col("in_force_from"), col("in_force_to"))
    return unpivot_operation_flags(
        merge_versions(
            rows.join(get_sheet_validity_ranges(files), "file_id").filter(is_effective)
        )
    )


def filter_by_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter rows to ``sites``, which must be unique. A join would shuffle all of the largest site's rows to one task."""
    return KeySet.of(sites.select("site_id")).filter(rows, ["site_id"])


def select_next_week(menu: DataFrame) -> DataFrame:
    """Return the non-holiday rows of the first menu week that starts after each site's ``run_date``.

    Holidays are dropped after the week is selected, so an all-holiday week returns no rows rather than the
    following week's dishes. Adds ``week_start``.
    """
    upcoming = menu.withColumn("week_start", get_week_start("menu_date"))
    upcoming = upcoming.filter(col("week_start") > col("run_date"))
    # Spark also applies the rank limit before the shuffle, so most rows from later weeks are never shuffled.
    ranked = upcoming.withColumn(
        "week_rank", rank().over(Window.partitionBy(*RUN_KEYS).orderBy("week_start"))
    )
    return exclude_holidays(ranked.filter(col("week_rank") == 1).drop("week_rank"))


def exclude_holidays(menu: DataFrame) -> DataFrame:
    """Drop holiday rows, as well as rows whose ``is_holiday`` flag is null because it could not be parsed."""
    return menu.filter(~col("is_holiday"))


def select_tab_rows(week: DataFrame) -> DataFrame:
    """Return the rows that map to a tab, based on the sheet's weekday cell rather than the date."""
    return week.filter(col("weekday").isin(*WORKING_WEEKDAYS))
