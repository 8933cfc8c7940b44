"""Jobs that train models on historical data. Data from the prediction period never leaks into training."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, nullif

from mealgrid import defaults
from mealgrid.functions.cells import parse_price, strip_ocr_border
from mealgrid.functions.dates import timestamp_ntz_literal
from mealgrid.models.attendance import predict_opt_ins
from mealgrid.models.demand import forecast_demand
from mealgrid.models.designs import assign_designs, extract_dish_positions
from mealgrid.models.grid import discover_boxes
from mealgrid.models.prices import estimate_prices
from mealgrid.models.segments import segment_diners
from mealgrid.models.taste import recommend_dishes
from mealgrid.models.word_roles import count_roles, predict_roles
from mealgrid.operators.extraction import GRID_POSITION
from mealgrid.operators.layout import (
    BOX_KEYS,
    TWO_PAGE_LAYOUT,
    get_layout_boxes,
    join_words_to_boxes,
    text_in_reading_order,
)
from mealgrid.operators.skew import broadcast_if_small, lookup_join
from mealgrid.operators.tabs import TAB_KEYS, filter_named_rows
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: date = defaults.FORECAST_START_DATE
) -> DataFrame:
    """Forecast the portions of every dish offered from ``first_week`` onward, so kitchens can purchase in advance."""
    tables = Tables(spark, data_dir)
    return forecast_demand(
        tables.order_forms, tables.day_tabs, first_week
    ).withColumnRenamed("dish", "name")


def dish_recommendations(
    spark: SparkSession, data_dir: str, *, week_start: date = defaults.TARGET_WEEK
) -> DataFrame:
    """Recommend one dish per open day of a week to each diner with order history, to prefill their form."""
    tables = Tables(spark, data_dir)
    return recommend_dishes(tables.order_forms, tables.day_tabs, week_start)


def opt_in_prediction(
    spark: SparkSession, data_dir: str, *, week_start: date = defaults.TARGET_WEEK
) -> DataFrame:
    """Predict each known diner's opt-in probability for a week. The sum gives an early head count estimate."""
    return predict_opt_ins(Tables(spark, data_dir).order_forms, week_start)


def price_imputation(
    spark: SparkSession, data_dir: str, *, held_out_week: date = defaults.TARGET_WEEK
) -> DataFrame:
    """Impute missing prices for published dishes, so that reports and bills are complete.

    All dishes in ``held_out_week`` are also estimated, with their prices excluded from training, so that
    accuracy can be evaluated.
    """
    dishes = filter_named_rows(Tables(spark, data_dir).day_tabs)
    needs_estimate = col("price").isNull() | (col("week_start") == held_out_week)
    estimates = estimate_prices(
        dishes.filter(needs_estimate), known=dishes.filter(~needs_estimate)
    )
    return estimates.select(*TAB_KEYS, "row_no", "name", "estimated_price")


def diner_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 6
) -> DataFrame:
    """Cluster diners into ``segments`` groups by the weekdays on which they usually order."""
    return segment_diners(Tables(spark, data_dir).order_forms, segments)


def word_role_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: datetime = defaults.SCAN_CUTOVER,
    layout: str = TWO_PAGE_LAYOUT
) -> DataFrame:
    """Classify the words of documents uploaded at or after ``cutover`` as ``name``, ``price`` or ``other``.

    Training labels come from applying the layout to earlier documents. Prediction does not use word
    positions, so it also works on menus that match no known layout.
    """
    tables = Tables(spark, data_dir)
    is_before_cutover = col("created_at") < timestamp_ntz_literal(cutover)
    training_words = tables.ocr_words.join(
        tables.menu_files.filter(is_before_cutover), "file_id", "left_semi"
    )
    inference_words = tables.ocr_words.join(
        tables.menu_files.filter(~is_before_cutover), "file_id", "left_semi"
    )
    role_counts = count_roles(
        training_words, get_layout_boxes(tables.layout_boxes, layout)
    )
    return predict_roles(
        inference_words.select("file_id", "word_seq", "text"), role_counts
    ).select("file_id", "word_seq", "text", "predicted_role")


def layout_discovery(
    spark: SparkSession, data_dir: str, *, name: str = "discovered"
) -> DataFrame:
    """Infer the heading, day, name and price boxes of every archived menu design, without manual measurement.

    The result has the columns of ``layout_boxes`` and can be appended to it. The most common design becomes layout
    ``name``, followed by ``name_2`` and so on. The extra ``words`` column counts the words in each box across
    its design's scans, which helps identify boxes with low support.
    """
    return _build_layouts_with_support(Tables(spark, data_dir).ocr_words, name)


def trial_layouts(
    spark: SparkSession, data_dir: str, *, name: str = "trial"
) -> DataFrame:
    """Infer a layout for each trial menu design, with the same output schema as ``layout_discovery``."""
    return _build_layouts_with_support(Tables(spark, data_dir).new_design_words, name)


def trial_menus(
    spark: SparkSession, data_dir: str, *, name: str = "trial"
) -> DataFrame:
    """Extract the dishes from each trial menu using the layout inferred for its design.

    Table borders and calorie annotations are filtered out. A document that matches no design gets one row
    with a null ``layout``, for manual review.
    """
    words = Tables(spark, data_dir).new_design_words
    _, assigned_words = _discover_boxes_and_assign_words(words, name)
    is_noise = (col("text") == "|") | col("text").endswith("kcal")
    dish_words = assigned_words.filter(~is_noise & col("field").isin("name", "price"))
    dish, price = (
        strip_ocr_border(text_in_reading_order(col("field") == field))
        for field in ("name", "price")
    )
    cells = dish_words.groupBy("file_id", "layout", *GRID_POSITION)
    dishes = cells.agg(dish.alias("name"), parse_price(price).alias("price"))
    return words.select("file_id").distinct().join(dishes, "file_id", "left")


def _build_layouts_with_support(words: DataFrame, name: str) -> DataFrame:
    boxes, assigned_words = _discover_boxes_and_assign_words(words, name)
    support = assigned_words.groupBy("layout", *BOX_KEYS).agg(count("*").alias("words"))
    return (
        boxes.join(support, ["layout", *BOX_KEYS], "left")
        .fillna({"words": 0})
        .select(*boxes.columns, "words")
    )


def _discover_boxes_and_assign_words(
    words: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the boxes of all designs, and each document's words joined to the boxes of its own design."""
    dishes = materialize(extract_dish_positions(words))
    designs = assign_designs(dishes)
    layout = concat_ws("_", lit(name), nullif("design", lit(1)))
    boxes = materialize(
        discover_boxes(dishes, designs)
        .select(layout.alias("layout"), "*")
        .drop("design")
    )
    words_with_layout = lookup_join(
        words,
        broadcast_if_small(designs.select("file_id", layout.alias("own"))),
        ["file_id"],
    )
    return boxes, join_words_to_boxes(words_with_layout, boxes).filter(
        col("layout") == col("own")
    )
