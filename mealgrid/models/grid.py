"""Infer each design's grid of bounding boxes from the dish positions in its scans.

Peaks in the prices' x coordinates give the columns, and peaks in y give the rows. A peak is accepted if it appears
in two documents and no higher peak is within a minimum distance set by the design's pitch, so pages present in
only a few scans are still detected. Misaligned scans would add spurious peaks near the outer rows, so detection
runs a second time on the aligned scans only. The printed dates then map each cell to a day.
All data is aggregated into histograms in thousandths of the page, and all processing stays in Spark.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    greatest,
    lag,
    least,
    lit,
    median,
    min_by,
    mode,
    percentile,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from mealgrid.models.designs import MIN_DOCUMENTS, UNITS_PER_PAGE
from mealgrid.operators.skew import broadcast_if_small, lookup_join
from mealgrid.sources.storage import materialize

SMOOTHING = 3
# Minimum distance between peaks, as a fraction of the pitch.
PEAK_DISTANCE = 0.75
MIN_COLUMN_PITCH = 100
MIN_ALIGNED_SHARE = 0.9
# Without printed dates, columns are treated as days, and a gap of more than this many rows starts a new week.
WEEK_GAP_ROWS = 2
# Snapping distance and box padding around words. Half the row pitch is used if that is smaller.
MAX_SNAP_TOLERANCE = 14
# Quantile of the name positions used for name box edges, so that OCR noise does not widen the boxes.
NAME_SHARE = 0.995

CELL_KEYS = ["design", "page", "row", "column"]


def discover_boxes(dishes: DataFrame, designs: DataFrame) -> DataFrame:
    """Infer the boxes of every ``design`` from the printed dishes and each document's design."""
    first_dates = dishes.groupBy("file_id").agg(
        min_by("printed", "word_seq").alias("first")
    )
    documents = materialize(designs.join(first_dates, "file_id"))
    dishes = materialize(lookup_join(dishes, documents, ["file_id"]))
    _, first_pass = _snap_to_grid(dishes)
    row_peaks, snapped = _snap_to_grid(
        lookup_join(
            dishes,
            _filter_aligned_documents(dishes, first_pass),
            ["file_id"],
            "left_semi",
        )
    )

    pitches = documents.select("design", "row_pitch").distinct()
    spans = _name_spans(snapped).join(pitches, "design")
    cells = _add_grid_positions(
        row_peaks.withColumn("row", explode("row")).join(spans, "design"), snapped
    )
    boxes = _cell_boxes(cells).unionByName(_heading_boxes(documents, row_peaks))
    return boxes.withColumns(
        {
            edge: F.round(col(edge) / UNITS_PER_PAGE, 4)
            for edge in ("x0", "y0", "x1", "y1")
        }
    )


def _snap_tolerance() -> Column:
    return least(col("row_pitch") / 2, lit(MAX_SNAP_TOLERANCE))


def _snap_to_grid(dishes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row peaks per design and page, and the dishes with their assigned ``column`` and ``row``."""
    column_peaks = _find_peaks(
        dishes,
        ["design"],
        "x",
        greatest("column_pitch", lit(MIN_COLUMN_PITCH)),
        "column",
    )
    row_peaks = _find_peaks(dishes, ["design", "page"], "y", col("row_pitch"), "row")
    return row_peaks, _snap_to_peaks(
        _snap_to_peaks(dishes, column_peaks, "x", "column"), row_peaks, "y", "row"
    )


def _filter_aligned_documents(dishes: DataFrame, snapped: DataFrame) -> DataFrame:
    """Return the documents that are neither shifted nor rotated, meaning nearly all their dishes are near a peak."""
    distance = greatest(F.abs(col("x") - col("column")), F.abs(col("y") - col("row")))
    aligned_counts = (
        snapped.filter(distance <= _snap_tolerance() / 2)
        .groupBy("file_id")
        .agg(count("*").alias("close"))
    )
    dish_counts = dishes.groupBy("file_id").count().join(aligned_counts, "file_id")
    return materialize(
        dish_counts.filter(col("close") >= MIN_ALIGNED_SHARE * col("count")).select(
            "file_id"
        )
    )


def _find_peaks(
    dishes: DataFrame, keys: list[str], axis: str, pitch: Column, peak_col: str
) -> DataFrame:
    """Find the peaks in price positions along ``axis`` per ``keys`` group, as the array column ``peak_col``."""
    neighbourhoods = dishes.withColumn(
        "place", explode(sequence(col(axis) - SMOOTHING, col(axis) + SMOOTHING))
    )
    histogram = neighbourhoods.groupBy(*keys, pitch.alias("pitch"), "place").agg(
        F.sum(SMOOTHING + 1 - F.abs(col(axis) - col("place"))).alias("height"),
        count_distinct("file_id").alias("documents"),
    )

    def append_unless_suppressed(acc: Column, position: Column) -> Column:
        is_suppressed = exists(
            acc, lambda peak: F.abs(peak - position) < PEAK_DISTANCE * col("pitch")
        )
        return when(is_suppressed, acc).otherwise(array_append(acc, position))

    positions_by_height = sort_array(
        collect_list(struct("height", "place")), asc=False
    )["place"]
    peaks = aggregate(
        positions_by_height, array().cast("array<bigint>"), append_unless_suppressed
    )
    candidates = histogram.filter(col("documents") >= MIN_DOCUMENTS)
    return materialize(
        candidates.groupBy(*keys, "pitch").agg(peaks.alias(peak_col)).drop("pitch")
    )


def _snap_to_peaks(
    dishes: DataFrame, peaks: DataFrame, axis: str, peak_col: str
) -> DataFrame:
    """Assign each dish to a peak within the snap tolerance, dropping unmatched dishes."""
    joined = dishes.join(broadcast_if_small(peaks), peaks.drop(peak_col).columns)
    nearby_peaks = F.filter(
        peak_col, lambda peak: F.abs(peak - col(axis)) < _snap_tolerance()
    )
    return joined.withColumn(peak_col, explode(F.slice(nearby_peaks, 1, 1)))


def _name_spans(snapped: DataFrame) -> DataFrame:
    """Return each price column's index, the previous column, and the extent of the names between the two."""
    column_window = Window.partitionBy("design").orderBy("column")
    return snapped.groupBy("design", "column").agg(
        percentile("name_left", 1 - NAME_SHARE).alias("name_left"),
        percentile("name_right", NAME_SHARE).alias("name_right"),
        (row_number().over(column_window) - 1).alias("column_no"),
        lag("column").over(column_window).alias("column_before"),
    )


def _add_grid_positions(cells: DataFrame, snapped: DataFrame) -> DataFrame:
    """Add ``week_no``, ``day_no`` and ``slot`` from each cell's modal printed date, or by position in undated designs."""
    days_since_first = pmod(datediff("printed.day", "first.day"), lit(365))
    printed_offsets = snapped.groupBy(*CELL_KEYS).agg(
        mode(days_since_first, deterministic=True).alias("days_on")
    )

    row_window = Window.partitionBy("design", "column").orderBy("page", "row")
    has_week_gap = col("row") - lag("row").over(row_window) > WEEK_GAP_ROWS * col(
        "row_pitch"
    )
    cells = cells.withColumn(
        "opens_week", has_week_gap | (col("page") != lag("page").over(row_window))
    )
    positional_offset = 7 * count_if("opens_week").over(row_window) + col("column_no")
    has_printed_dates = F.max("days_on").over(Window.partitionBy("design")) > 0
    offset = (
        when(has_printed_dates, col("days_on")).otherwise(positional_offset).cast("int")
    )

    days = (
        cells.join(printed_offsets, CELL_KEYS, "left")
        .withColumn("offset", offset)
        .dropna(subset="offset")
    )
    slot = (
        row_number().over(
            Window.partitionBy("design", "offset").orderBy("page", "row", "column")
        )
        - 1
    )
    return days.withColumns(
        {
            "week_no": (col("offset") / 7).cast("int"),
            "day_no": col("offset") % 7,
            "slot": slot,
        }
    )


def _cell_boxes(cells: DataFrame) -> DataFrame:
    padding = _snap_tolerance()
    column = col("column")
    is_price = col("field") == "price"
    left = greatest(col("column_before") + padding, col("name_left") - padding / 2)
    right = least(column - padding, col("name_right") + 2 * padding)
    fields = when(col("slot") == 0, lit(["probe", "name", "price"])).otherwise(
        lit(["name", "price"])
    )
    return cells.withColumn("field", explode(fields)).select(
        "design",
        "field",
        "page",
        "week_no",
        "day_no",
        "slot",
        when(is_price, column - padding).otherwise(left).alias("x0"),
        (col("row") - padding).alias("y0"),
        when(is_price, column + padding).otherwise(right).alias("x1"),
        (col("row") + padding).alias("y1"),
    )


def _heading_boxes(documents: DataFrame, row_peaks: DataFrame) -> DataFrame:
    """Build a box around each design's first printed date, if any, clipped to end above the top dish."""
    top_row = F.min(struct("page", array_min("row").alias("row")))
    top_rows = row_peaks.groupBy("design").agg(
        top_row["page"].alias("page"), top_row["row"].alias("top_row")
    )
    medians = (median(f"first.{edge}").alias(edge) for edge in ("left", "right", "y"))
    date_positions = (
        documents.dropna(subset="first").groupBy("design", "row_pitch").agg(*medians)
    )
    return date_positions.join(top_rows, "design").select(
        "design",
        lit("header").alias("field"),
        "page",
        *(lit(0).alias(name) for name in ("week_no", "day_no", "slot")),
        (col("left") - _snap_tolerance()).alias("x0"),
        (col("y") - _snap_tolerance()).alias("y0"),
        (col("right") + _snap_tolerance()).alias("x1"),
        least(col("y") + _snap_tolerance(), col("top_row") - _snap_tolerance()).alias(
            "y1"
        ),
    )
