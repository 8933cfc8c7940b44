"""Parsers for manually entered spreadsheet cells and OCR text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    isnotnull,
    lit,
    octet_length,
    overlay,
    substring,
    when,
)

# Spark's casts trim whitespace and accept short forms, so validate the exact format first.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\s|\z)"
PRICE_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"

# Spreadsheet boolean literals.
TRUE_TEXT = "TRUE"
FALSE_TEXT = "FALSE"


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as non-empty. Never returns null."""
    return isnotnull(text) & (octet_length(text) > 0)


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits."""
    return text.rlike(DIGITS_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring anything after whitespace, such as a time."""
    return when(text.rlike(DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a price in whole yen: an optional sign and ASCII digits, within the 16-bit ``smallint`` range."""
    return when(text.rlike(PRICE_PATTERN), text.try_cast("smallint"))


def parse_weekday(text: Column) -> Column:
    """Parse a single-digit ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return when(text.isin(*"1234567"), text.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Parse a spreadsheet boolean, which must be exactly ``TRUE`` or ``FALSE``."""
    return when(text == TRUE_TEXT, True).when(text == FALSE_TEXT, False)


def format_flag(flag: Column) -> Column:
    """Format a boolean as ``TRUE`` or ``FALSE``; the inverse of :func:`parse_flag`."""
    return when(flag, TRUE_TEXT).when(~flag, FALSE_TEXT)


def strip_ocr_border(text: Column) -> Column:
    """Remove the first ``|``, an OCR artifact caused by the cell border."""
    return when(
        text.contains("|"), overlay(text, lit(""), instr(text, "|"), 1)
    ).otherwise(text)
