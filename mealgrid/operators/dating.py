"""Infer a scan's start date by plurality vote of the dates printed above each day, not just from its heading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, to_date, when

from mealgrid.functions.dates import grid_date, heading_by_nearest_year
from mealgrid.operators.calibration import UNITS_PER_PAGE, to_page_units
from mealgrid.operators.layout import Region, extract_box_texts


def build_date_boxes(layout_boxes: DataFrame) -> DataFrame:
    """Build a date box per layout and day by translating the header by that day's offset from the first probe box.

    Edges are computed in integer page units, so that translating a box adds no rounding error.
    """
    field = col("field")

    def get_first_day_edge(field_name: str, edge: str) -> Column:
        is_first_day_box = (
            (field == field_name) & (col("week_no") == 0) & (col("day_no") == 0)
        )
        return F.max(when(is_first_day_box, to_page_units(edge))).over(
            Window.partitionBy("layout")
        )

    def translate_edge(edge: str) -> Column:
        origin_edge = f"{edge[0]}0"
        return (
            get_first_day_edge("header", edge)
            + to_page_units(origin_edge)
            - get_first_day_edge("probe", origin_edge)
        ) / UNITS_PER_PAGE

    boxes = layout_boxes.withColumns(
        {edge: translate_edge(edge) for edge in Region._fields}
    ).filter(field == "probe")
    return boxes.withColumn("field", lit("date")).dropna()


def start_date_votes(words: DataFrame, boxes: DataFrame, files: DataFrame) -> DataFrame:
    """For each box containing a valid date, return the ``start_date`` implied by its grid position.

    Printed dates have no year and resolve to the date nearest the upload. Files missing from ``files`` get no votes.
    """
    anchors = {
        anchor: to_page_units(anchor) / UNITS_PER_PAGE
        for anchor in ("left_bottom_x", "left_bottom_y")
    }
    texts = extract_box_texts(words.withColumns(anchors), boxes).join(
        files.select("file_id", "created_at"), "file_id"
    )
    printed_date = heading_by_nearest_year(col("text"), to_date("created_at"))
    start_date = grid_date(printed_date, -col("week_no"), -col("day_no")).alias(
        "start_date"
    )
    return texts.select("file_id", "week_no", "day_no", start_date).dropna()


def resolve_start_dates(
    words: DataFrame, boxes: DataFrame, files: DataFrame
) -> DataFrame:
    """Select each document's ``start_date`` with the most ``votes`` out of ``dated_days``. Ties go to the earliest.

    ``status`` compares the result with the heading (the first day's vote): ``confirmed`` if they match, ``corrected``
    if they differ, or ``recovered`` if that day has no vote. A document without any votes is ``undated``.
    """
    is_heading = (col("week_no") == 0) & (col("day_no") == 0)
    vote_counts = start_date_votes(words, boxes, files).groupBy("file_id", "start_date")
    vote_counts = vote_counts.agg(
        count("*").alias("votes"), bool_or(is_heading).alias("has_heading")
    )

    best_date = F.min(struct(-col("votes"), "start_date"))["start_date"]
    heading_date = F.max(when(col("has_heading"), col("start_date")))
    status = (
        when(heading_date == best_date, "confirmed")
        .when(heading_date != best_date, "corrected")
        .otherwise("recovered")
    )
    resolved_dates = vote_counts.groupBy("file_id").agg(
        best_date.alias("start_date"),
        F.max("votes").cast("int").alias("votes"),
        F.sum("votes").cast("int").alias("dated_days"),
        status.alias("status"),
    )
    documents = words.select("file_id").distinct()
    return documents.join(resolved_dates, "file_id", "left").fillna(
        {"votes": 0, "dated_days": 0, "status": "undated"}
    )
