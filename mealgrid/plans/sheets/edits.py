"""Publish menus from sheets that staff have edited manually."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, size

from mealgrid import defaults
from mealgrid.operators.menus import DISH_KEYS, select_next_week, select_tab_rows
from mealgrid.operators.ranking import first_row_per_group
from mealgrid.operators.sheets import validate_rows, is_data_row
from mealgrid.plans.operations.publish import publish_tabs
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.sheet_files import read_site_sheets
from mealgrid.sources.storage import materialize

ROW_KEYS = ["site_id", "row_no"]


def reload_sheets(
    spark: SparkSession,
    sheet_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Reload each site's current sheet and publish next week's menu from that sheet alone.

    ``sheet_dir`` is a directory written by ``create_menu`` with ``editable``; it is not modified. Unparseable cells
    become null without affecting other rows. ``published_tabs`` is overwritten as in ``publish_next_week``, and invalid
    rows are written to ``sheet_faults`` with their raw cells. Returns every data row with a ``published`` flag.
    """
    output = prepare_output_dir(spark, output_dir)
    sheets = read_site_sheets(spark, sheet_dir).withColumn("file_id", col("site_id"))
    validated = materialize(validate_rows(sheets))
    OutputTable(output / "sheet_faults").replace(
        validated.filter(size("faults") > 0).select(*ROW_KEYS, "faults", "cells")
    )

    rows = validated.filter(is_data_row()).select(
        *ROW_KEYS, "menu_date", "name", "price", "weekday", "is_holiday"
    )
    menu = first_row_per_group(
        rows.dropna(subset="menu_date"), DISH_KEYS, [desc("row_no")]
    ).withColumn("run_date", lit(run_date))
    next_week = materialize(select_tab_rows(select_next_week(menu)))
    publish_tabs(next_week, output / "published_tabs")

    flagged_rows = rows.join(
        next_week.select(*ROW_KEYS, lit(True).alias("published")), ROW_KEYS, "left"
    ).fillna({"published": False})
    return flagged_rows.select(*ROW_KEYS, "menu_date", "name", "price", "published")
