"""Chat messages, built as JSON arrays of blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    concat_ws,
    date_format,
    lit,
    struct,
    to_json,
    transform,
)

# Message text and display formats.
REMINDER_HEADER = "来週のお弁当のチェックをお願いします:white_check_mark:"
REPORT_HEADER = "来週のお弁当は下記の通りです:point_down:"
LINK_PREFIX = ":iphone: "
DATE_FORMAT = "yyyy年MM月dd日 (E)"
PORTION_SUFFIX = "個"


def format_display_date(day: Column) -> Column:
    """Format a date for display in messages, such as ``2023年05月01日 (Mon)``."""
    return date_format(day, DATE_FORMAT)


def format_report_line(
    day: Column, dish: Column, price: Column, portions: Column
) -> Column:
    """Format one line of the weekly report, omitting the price if it is null."""
    quantity = concat(portions.cast("string"), lit(PORTION_SUFFIX))
    return concat_ws(
        " ", format_display_date(day), dish, price.cast("string"), quantity
    )


def payload(header: str, lines: Column) -> Column:
    """Build a JSON payload with a header block followed by one section block per element of ``lines``."""
    header_blocks = array(_block("header", "plain_text", lit(header)))
    section_blocks = transform(lines, lambda line: _block("section", "mrkdwn", line))
    return to_json(concat(header_blocks, section_blocks))


def build_reminder_payload(app_url: Column) -> Column:
    """Build the reminder to fill in next week's form, including the link unless ``app_url`` is null."""
    return payload(
        REMINDER_HEADER, array_compact(array(concat(lit(LINK_PREFIX), app_url)))
    )


def _block(block_type: str, text_type: str, text: Column) -> Column:
    content = struct(lit(text_type).alias("type"), text.alias("text"))
    return struct(lit(block_type).alias("type"), content.alias("text"))
