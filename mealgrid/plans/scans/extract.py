"""Menu extraction from archived OCR words and their coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    size,
    to_date,
    when,
)

from mealgrid.functions.cells import parse_price, strip_ocr_border
from mealgrid.functions.dates import heading_by_nearest_year
from mealgrid.operators import extraction
from mealgrid.operators.dating import build_date_boxes, resolve_start_dates
from mealgrid.operators.extraction import DISHES_PER_DAY, GRID_POSITION
from mealgrid.operators.layout import (
    STANDARD_LAYOUT,
    TWO_PAGE_LAYOUT,
    get_layout_boxes,
    extract_headings,
)
from mealgrid.operators.skew import broadcast_if_small
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables

SCANNED_DISH_KEYS = ["file_id", *GRID_POSITION]
EXTRACTED_COLUMNS = [*SCANNED_DISH_KEYS, "menu_date", "name", "price_text", "price"]


def header_dates(
    spark: SparkSession, data_dir: str, *, layout: str = STANDARD_LAYOUT
) -> DataFrame:
    """Infer the missing year of each scan's heading with two rules, to show where the default is off by a year.

    ``start_date`` uses the year as of one month after the upload; ``nearest_date`` uses the closest year.
    """
    tables = Tables(spark, data_dir)
    headings = extract_headings(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout, "header")
    )
    nearest_date = heading_by_nearest_year(col("heading"), to_date("created_at"))
    dated_headings = extraction.add_start_date_from_upload(headings, tables.menu_files)
    return dated_headings.select(
        "file_id", "heading", "start_date", nearest_date.alias("nearest_date")
    )


def start_date_recovery(
    spark: SparkSession, data_dir: str, *, layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Resolve each scan's start date from all its printed dates, so a bad heading cannot drop or misdate a month.

    Each parseable date votes for the start date implied by its grid position. ``status`` records whether the result
    ``confirmed`` or ``corrected`` the heading, ``recovered`` a date without one, or left the scan ``undated``.
    """
    tables = Tables(spark, data_dir)
    return resolve_start_dates(
        tables.ocr_words,
        get_layout_boxes(build_date_boxes(tables.layout_boxes), layout),
        tables.menu_files,
    )


def extract_menu(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: str = STANDARD_LAYOUT,
    year_rule: str = "next_month",
    recover_dates: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Extract five dishes for every open day of every archived scan.

    Rows with parse failures are kept: an invalid heading gives a null ``menu_date``, and an invalid price gives
    a null ``price`` while preserving ``price_text``. With ``strict``, an invalid price fails the job instead.
    With ``recover_dates``, the start date comes from ``start_date_recovery`` and overrides the heading.
    """
    scans = load_archived_scans(Tables(spark, data_dir), layout, year_rule)
    if recover_dates:
        resolved_dates = start_date_recovery(spark, data_dir, layout=layout).select(
            "file_id", "start_date"
        )
        scans = scans.drop("start_date").join(resolved_dates, "file_id")
    dishes = extraction.explode_dated_dishes(scans)
    if strict:
        price_error = raise_error(
            format_string("unreadable price '%s' in file %d", "price_text", "file_id")
        )
        dishes = dishes.withColumn("price", coalesce("price", price_error))
    return dishes.select(*EXTRACTED_COLUMNS)


def reextract_two_page(
    spark: SparkSession,
    data_dir: str,
    *,
    old_layout: str = STANDARD_LAYOUT,
    new_layout: str = TWO_PAGE_LAYOUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Re-extract the archive with a new layout and return the added, removed and changed dishes.

    The standard layout reads a menu's last two weeks from the boxes of earlier weeks; this diff shows the
    affected rows. The full new extraction is written to ``reextracted_menus``.
    """
    tables = Tables(spark, data_dir)

    def select_with_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
        return dishes.select(
            *SCANNED_DISH_KEYS,
            col("name").alias(f"{prefix}_name"),
            col("price").alias(f"{prefix}_price"),
        )

    # Days with identical boxes in both layouts cannot differ, so extract them once and skip the comparison.
    old_boxes = get_layout_boxes(tables.layout_boxes, old_layout)
    new_boxes = get_layout_boxes(tables.layout_boxes, new_layout)
    day_keys = ["week_no", "day_no"]
    changed_boxes = (
        old_boxes.unionByName(new_boxes)
        .groupBy(*old_boxes.columns)
        .count()
        .filter(col("count") == 1)
    )
    changed_days = broadcast_if_small(materialize(changed_boxes.select(*day_keys)))
    affected_old_boxes = old_boxes.join(changed_days, day_keys, "left_semi").withColumn(
        "is_new", lit(False)
    )
    boxes = new_boxes.withColumn("is_new", lit(True)).unionByName(affected_old_boxes)

    scans = materialize(extraction.archived_scans(tables.ocr_words, boxes, "is_new"))
    old_dishes = extraction.explode_dishes(scans.filter(~col("is_new")))
    new_dishes = extraction.explode_dishes(scans.filter("is_new")).select(
        *SCANNED_DISH_KEYS, "name", "price_text", "price"
    )
    new_dishes = OutputTable(
        prepare_output_dir(spark, output_dir) / "reextracted_menus"
    ).replace(new_dishes)
    joined = select_with_prefix(old_dishes, "old").join(
        select_with_prefix(new_dishes.join(changed_days, day_keys, "left_semi"), "new"),
        SCANNED_DISH_KEYS,
        "full",
    )
    is_unchanged = (col("old_name") == col("new_name")) & col("old_price").eqNullSafe(
        col("new_price")
    )
    change_type = (
        when(col("old_name").isNull(), "added")
        .when(col("new_name").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    diff = joined.select(
        *SCANNED_DISH_KEYS,
        change_type.alias("change"),
        "old_name",
        "old_price",
        "new_name",
        "new_price",
    )
    return diff.filter(col("change").isNotNull())


def strict_menu_check(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: str = STANDARD_LAYOUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Accept a scan only if its heading and all its prices can be parsed and it has at least one open day.

    Accepted menus are written to ``accepted_menus``. The rest are written to ``rejected_scans`` with their
    heading and the dishes with unparseable prices. Returns the validation result for every document.
    """
    unpriced_dishes = F.filter(
        "dishes",
        lambda dish: parse_price(strip_ocr_border(dish["price_text"])).isNull(),
    )
    quality_metrics = {
        "open_days": (size("dishes") / DISHES_PER_DAY).cast("int"),
        "bad_prices": size("unpriced_dishes"),
        "heading_ok": col("start_date").isNotNull(),
    }
    scans = materialize(
        load_archived_scans(Tables(spark, data_dir), layout)
        .withColumn("unpriced_dishes", unpriced_dishes)
        .withColumns(quality_metrics)
        .withColumn(
            "accepted",
            col("heading_ok") & (col("open_days") > 0) & (col("bad_prices") == 0),
        )
    )

    output = prepare_output_dir(spark, output_dir)
    accepted = extraction.explode_dated_dishes(scans.filter("accepted")).select(
        *EXTRACTED_COLUMNS
    )
    rejected = scans.filter(~col("accepted")).select(
        "file_id", *quality_metrics, "heading", "unpriced_dishes"
    )
    OutputTable(output / "accepted_menus").replace(accepted)
    OutputTable(output / "rejected_scans").replace(rejected)
    return scans.select("file_id", *quality_metrics, "accepted")


def load_archived_scans(
    tables: Tables, layout: str, year_rule: str = "next_month"
) -> DataFrame:
    """Load the scan of every archived document, resolving its start date relative to its upload date."""
    scans = extraction.archived_scans(
        tables.ocr_words, get_layout_boxes(tables.layout_boxes, layout)
    )
    return extraction.add_start_date_from_upload(scans, tables.menu_files, year_rule)
