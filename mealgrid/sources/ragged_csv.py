"""A splittable reader for CSV files with variable-width rows and multiline cells.

Spark's CSV reader needs a fixed column count and reads each multiline file in one task. This reader loads lines
instead. A line starts either inside or outside a quoted cell, and its end states for those two cases form its
*transition*. Transitions compose, so a prefix scan over the lines in each file block, followed by one over the blocks,
gives every line its actual quote state and row number. Only the lines of multiline rows are then shuffled together.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)

from mealgrid.functions.arrays import collect_in_order
from mealgrid.operators.skew import broadcast_if_small
from mealgrid.sources.storage import materialize, materialize_table

# These files are edited by hand. On a mounted disk, Hadoop would otherwise verify them against stale checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Matches the content of a quoted cell, where quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)
# Captures a cell's quoted part and the remaining text up to the next comma. Both are optional.
CELL_PATTERN = rf',(?:"({QUOTED_TEXT_PATTERN})")?+([^,]*+)'

FILE_KEYS = ["file", "saved_at"]
BLOCK_KEYS = ["file", "block"]
# Transition columns, keyed by start state. Each is true if the end state is inside a quoted cell.
TRANSITION_COLUMNS = {False: "from_outside", True: "from_inside"}
QUOTE_STATE_TYPE = (
    "struct<begins_inside: boolean, ends_inside: boolean, lines_left_open: bigint>"
)
SCANNED_SCHEMA = f"file string, saved_at timestamp, block bigint, line string, line_no int, if_outside {QUOTE_STATE_TYPE}, if_inside {QUOTE_STATE_TYPE}"


def read_ragged_csv(
    spark: SparkSession, input_dir: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read files matching ``glob_pattern`` into ``file``, ``saved_at`` (modification time), ``row_no`` and ``cells``.

    Row numbers are 1-based. Parsing follows Python's ``csv`` module: a quote opens a cell only at the cell's start,
    LF, CRLF and CR all end a row, and a blank line is a row with no cells. The one difference is that an unclosed
    quote is treated as literal text, so subsequent lines remain separate rows instead of becoming one cell.
    """
    lines = materialize_table(
        _scan_within_blocks(_read_lines(spark, input_dir, glob_pattern)), "zstd"
    )
    enriched_df = lines.join(
        broadcast_if_small(materialize(_compute_block_contexts(lines))),
        BLOCK_KEYS,
        "left",
    )
    enriched_df = enriched_df.fillna({"lines_before": 0, "rows_before": 0})

    state = when(col("is_entered_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    lines_after_unclosed = coalesce(
        col("lines_before") + col("line_no") - col("stray_line"), lit(-1)
    )
    row_no = (
        col("rows_before")
        + col("line_no")
        - state["lines_left_open"]
        + greatest(lines_after_unclosed, lit(0))
    )
    is_fragment = state["begins_inside"] & (lines_after_unclosed <= 0) | state[
        "ends_inside"
    ] & (lines_after_unclosed < 0)
    enriched_df = enriched_df.withColumns(
        {"row_no": row_no.cast("int"), "is_fragment": is_fragment}
    )

    record_text = array_join(collect_in_order(col("line"), ["block", "line_no"]), "")
    records = enriched_df.filter(~col("is_fragment")).select(
        *FILE_KEYS, "row_no", "line"
    )
    records = records.union(
        enriched_df.filter("is_fragment").groupBy(*FILE_KEYS, "row_no").agg(record_text)
    )
    # A generator is evaluated once per row. As a plain column, parsing would be inlined into every filter on the cells.
    return records.select(
        *FILE_KEYS,
        "row_no",
        explode_outer(array(_parse_cells(col("line")))).alias("cells"),
    )


def _read_lines(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    """Read each ``line`` with its terminator and transition. A ``block`` is a file split read by one task."""
    reader = spark.read.options(
        **NO_CHECKSUM_OPTIONS, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    terminated_text = concat("value", lit("\n"))
    line = col("line")
    lines = reader.text(str(input_dir), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("_metadata.file_block_start").alias("block"),
        explode(split(terminated_text, r"(?<=\r)(?!\n)")).alias("line"),
    )
    return lines.withColumns(
        {
            name: concat(lit('"' * is_inside), line).rlike(UNCLOSED_QUOTE_PATTERN)
            for is_inside, name in TRANSITION_COLUMNS.items()
        }
    )


def _scan_within_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and the number of earlier lines in its block that end inside quotes.

    Both possible block start states are evaluated. A task reads its block's lines in order, so it scans them in one
    pass using the logic of :func:`_compose_transitions`. A window function would first shuffle and sort all the text.
    """

    def compute_states(
        outside: np.ndarray, inside: np.ndarray, initial: bool, open_count: int
    ) -> tuple[pa.Array, tuple]:
        is_toggled = np.logical_xor.accumulate(outside & ~inside)
        last_reset = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(outside)), -1)
        )
        end_states = (
            np.where(last_reset < 0, initial, (outside != is_toggled)[last_reset])
            != is_toggled
        )
        running_count = open_count + np.cumsum(end_states, dtype=np.int64)
        fields = {
            "begins_inside": np.append(initial, end_states[:-1]),
            "ends_inside": end_states,
            "lines_left_open": running_count - end_states,
        }
        return pa.record_batch(fields).to_struct_array(), (
            end_states[-1],
            running_count[-1],
        )

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        run_ends = {
            end
            for column in BLOCK_KEYS
            for end in pc.run_end_encode(batch[column]).run_ends.to_pylist()
        }
        return [batch[start:end] for start, end in pairwise([0, *sorted(run_ends)])]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_key = None
        for chunk in (chunk for batch in batches for chunk in split_by_block(batch)):
            if block_key != (
                block_key := [chunk[column][0].as_py() for column in BLOCK_KEYS]
            ):
                line_count = 0
                scan_states = {"if_outside": (False, 0), "if_inside": (True, 0)}
            transitions = [
                chunk[name].to_numpy(zero_copy_only=False)
                for name in TRANSITION_COLUMNS.values()
            ]
            line_no = np.arange(
                line_count + 1,
                (line_count := line_count + len(chunk)) + 1,
                dtype=np.int32,
            )
            chunk = chunk.drop_columns(list(TRANSITION_COLUMNS.values())).append_column(
                "line_no", pa.array(line_no)
            )
            for name, previous_state in scan_states.items():
                line_states, scan_states[name] = compute_states(
                    *transitions, *previous_state
                )
                chunk = chunk.append_column(name, line_states)
            yield chunk

    return lines.mapInArrow(scan_batches, SCANNED_SCHEMA)


def _compute_block_contexts(lines: DataFrame) -> DataFrame:
    """Compute each block's start state and line and row offsets, and the line of any unclosed quote (``stray_line``).

    A file's first block is omitted unless the file has an unclosed quote.
    """
    end_states = {
        False: col("if_outside.ends_inside"),
        True: col("if_inside.ends_inside"),
    }
    blocks = lines.groupBy(*BLOCK_KEYS).agg(
        count("*").alias("lines"),
        F.max(
            when(~col("line").rlike(rf"\A{QUOTED_TEXT_PATTERN}\z"), col("line_no"))
        ).alias("last_lone_quote"),
        *(
            max_by(end_states[is_inside], "line_no").alias(name)
            for is_inside, name in TRANSITION_COLUMNS.items()
        ),
        *(
            count_if(~end_states[is_inside]).alias(f"rows_{name}")
            for is_inside, name in TRANSITION_COLUMNS.items()
        ),
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("block")

    def sum_preceding(column: Column) -> Column:
        return F.sum(column).over(ordered_window) - column

    row_count = when(col("is_entered_inside"), col("rows_from_inside")).otherwise(
        col("rows_from_outside")
    )
    has_unclosed_quote = max_by("from_outside", "block").over(file_window)
    last_unescaped_quote_line = F.max(
        col("lines_before") + col("last_lone_quote")
    ).over(file_window)
    return (
        _compose_transitions(blocks, ordered_window)
        .withColumn("is_entered_inside", lag("from_outside").over(ordered_window))
        .withColumns(
            {
                "lines_before": sum_preceding(col("lines")),
                "rows_before": sum_preceding(row_count),
            }
        )
        .withColumn("stray_line", when(has_unclosed_quote, last_unescaped_quote_line))
        .filter(isnotnull("is_entered_inside") | isnotnull("stray_line"))
        .select(
            *BLOCK_KEYS,
            "is_entered_inside",
            "lines_before",
            "rows_before",
            "stray_line",
        )
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition with the composition of all transitions up to and including it.

    A transition preserves the state, toggles it, or resets it to a constant. The result is therefore the last reset
    value (or the initial state if there is none), flipped once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = col("_is_swapped")
    outside, inside = map(col, TRANSITION_COLUMNS.values())
    last_reset = last(
        when(outside == inside, outside != is_toggled), ignorenulls=True
    ).over(running_window)
    transitions = transitions.withColumn(
        "_is_swapped", count_if(outside & ~inside).over(running_window) % 2 == 1
    )
    states = {
        name: coalesce("_last_set", lit(initial)) != is_toggled
        for initial, name in TRANSITION_COLUMNS.items()
    }
    return (
        transitions.withColumn("_last_set", last_reset)
        .withColumns(states)
        .drop("_is_swapped", "_last_set")
    )


def _parse_cells(record: Column) -> Column:
    text = concat(lit(","), regexp_replace(record, r"(?:\r\n?|\n)\z", ""))
    parts = (regexp_extract_all(text, lit(CELL_PATTERN), group) for group in (1, 2))
    cells = zip_with(
        *parts, lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest)
    )
    return when(record.isin("\n", "\r\n", "\r"), array()).otherwise(cells)
