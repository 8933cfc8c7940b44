"""Group the words on a page into text lines using only their coordinates.

A normal-sized page is processed by one task with a top-to-bottom sweep, so its words are shuffled only once.

A dense page is split into grid cells small enough that all words in a cell are linked. Cells are then merged
horizontally into runs, and connected runs into lines. No array holds words from more than one line, and no task
holds more than the few lines that fit across a page, however dense that page is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    isnull,
    lag,
    last,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mealgrid.operators.components import label_components
from mealgrid.operators.membership import KeySet
from mealgrid.operators.skew import (
    ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    repartition_by_size,
)
from mealgrid.sources.storage import materialize

# Two words are linked if the vertical and horizontal distances between their anchors (bottom-left corners)
# are both below these limits, given as fractions of the page size.
MAX_RISE = 0.0045
MAX_GAP = 0.2005

# Grid dimensions per page. Powers of two map coordinates to cells without rounding errors.
BANDS, COLUMNS = 256, 8
# An anchor with a coordinate that is NaN or beyond this limit is never linked.
COORDINATE_LIMIT = 1e15

PAGE_KEYS = ["file_id", "page"]
# A strip is one band high and one page wide. Anchors to the left or right of the page fall in other panels.
STRIP_KEYS = [*PAGE_KEYS, "band", "panel"]

# The sweep compares all words with similar y coordinates, so pages with more words than this use the grid instead.
MAX_SWEEP_PAGE_WORDS = 2_000
WORD_COLUMNS = [*PAGE_KEYS, "word_seq", "left_bottom_x", "left_bottom_y", "text"]


def build_text_lines(words: DataFrame) -> DataFrame:
    """Return one row per text line, with its words ordered from left to right."""
    words = words.select(*WORD_COLUMNS, xxhash64(*PAGE_KEYS).alias("page_key"))
    max_words = min(
        MAX_SWEEP_PAGE_WORDS,
        int(words.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))),
    )
    is_invalid = greatest(~_has_valid_coordinates(), *map(isnull, WORD_COLUMNS))
    pages = words.groupBy("page_key").agg(
        ((count("*") > max_words) | bool_or(is_invalid)).alias("needs_cells")
    )
    grid_pages = KeySet.of(pages.filter("needs_cells").select("page_key"))
    if grid_pages.keys.isEmpty():
        return _lines_by_sweep(words, words.count())
    flagged_words = grid_pages.mark(words, ["page_key"], "needs_cells")
    sweep_lines = _lines_by_sweep(
        flagged_words.filter(~col("needs_cells")), words.count()
    )
    return sweep_lines.unionByName(_lines_by_cells(flagged_words.filter("needs_cells")))


def _lines_by_sweep(words: DataFrame, word_count: int) -> DataFrame:
    """Build lines with a sweep-line algorithm. Requires pages of bounded size, valid coordinates and no nulls."""

    def get_page_indices(batch: pa.RecordBatch) -> np.ndarray:
        file_id, page = (batch[column].to_numpy() for column in PAGE_KEYS)
        return np.cumsum(
            np.append(False, (file_id[1:] != file_id[:-1]) | (page[1:] != page[:-1]))
        )

    def label_lines(page: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Map each word to the index of its line's first word (union-find). Input must be sorted by page and y."""
        parent = np.arange(len(page))
        upper = np.arange(len(page))
        offset = 1
        while len(upper := upper[upper + offset < len(page)]):
            upper = upper[
                (page[upper + offset] == page[upper])
                & (y[upper + offset] - y[upper] < MAX_RISE)
            ]
            linked = upper[np.abs(x[upper + offset] - x[upper]) < MAX_GAP]
            while len(linked := linked[parent[linked] != parent[linked + offset]]):
                root_a = parent[linked]
                root_b = parent[linked + offset]
                parent[np.maximum(root_a, root_b)] = np.minimum(root_a, root_b)
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
            offset += 1
        return parent

    def build_line_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        page = get_page_indices(batch)
        y_order = np.lexsort((batch["left_bottom_y"].to_numpy(), page))
        seq, x, y = (
            batch[column].to_numpy()[y_order]
            for column in ("word_seq", "left_bottom_x", "left_bottom_y")
        )
        line_ids = label_lines(page, x, y)
        line_order = np.lexsort((seq, x, line_ids))
        bounds = np.flatnonzero(np.diff(line_ids[line_order], prepend=-1, append=-1))
        starts = bounds[:-1]
        texts = batch["text"].take(y_order[line_order])
        return pa.record_batch(
            {
                **{column: batch[column].take(starts) for column in PAGE_KEYS},
                "first_word_seq": np.minimum.reduceat(seq[line_order], starts),
                "word_count": np.diff(bounds),
                "left_x": x[line_order[starts]],
                "bottom_y": np.maximum.reduceat(y[line_order], starts),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(bounds, texts), pa.scalar(" ", texts.type)
                ),
            }
        )

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_page = []
        for batch in filter(len, batches):
            # Buffer the last page of each batch, since it may continue in the next one.
            batch = pa.concat_batches([*pending_page, batch])
            last_page_start = int(np.argmax(get_page_indices(batch)))
            pending_page = [batch[last_page_start:]]
            if last_page_start:
                yield build_line_batch(batch[:last_page_start])
        yield from map(build_line_batch, pending_page)

    dtypes = dict(words.dtypes)
    schema = (
        f"file_id {dtypes['file_id']}, page {dtypes['page']}, first_word_seq {dtypes['word_seq']}, word_count bigint, "
        f"left_x {dtypes['left_bottom_x']}, bottom_y {dtypes['left_bottom_y']}, text string"
    )
    partitioned = repartition_by_size(
        words.select(*WORD_COLUMNS), PAGE_KEYS, word_count, ROWS_PER_TASK
    )
    return partitioned.sortWithinPartitions(*PAGE_KEYS).mapInArrow(
        sweep_partition, schema
    )


def _has_valid_coordinates() -> Column:
    return (F.abs("left_bottom_x") < COORDINATE_LIMIT) & (
        F.abs("left_bottom_y") < COORDINATE_LIMIT
    )


def _lines_by_cells(words: DataFrame) -> DataFrame:
    """Build lines by merging grid cells. Works for any page, regardless of word count."""
    cells = materialize(_build_cells(words))
    sorted_words = sort_array(flatten(collect_list("words")))
    lines = label_components(cells, "run", _build_run_edges(cells)).groupBy(
        *PAGE_KEYS, "component"
    )
    return lines.agg(
        F.min("first_word_seq").alias("first_word_seq"),
        F.sum(size("words")).alias("word_count"),
        F.min("left").alias("left_x"),
        F.max("bottom").alias("bottom_y"),
        array_join(sorted_words["text"], " ").alias("text"),
    ).drop("component")


def _build_cells(words: DataFrame) -> DataFrame:
    """Return each cell's bounding box, its ``words`` from left to right, and its ``run`` of linked cells in the strip."""
    x = col("left_bottom_x")
    y = col("left_bottom_y")
    is_valid = _has_valid_coordinates()
    band = when(is_valid, floor(y * BANDS))
    panel = when(is_valid, floor(x)).otherwise(col("word_seq"))
    strips = words.withColumns({"band": band, "panel": panel}).repartition(*STRIP_KEYS)
    cells = strips.groupBy(*STRIP_KEYS, floor(x * COLUMNS).alias("column")).agg(
        F.min(x).alias("left"),
        F.max(x).alias("right"),
        F.min(y).alias("top"),
        F.max(y).alias("bottom"),
        F.min("word_seq").alias("first_word_seq"),
        sort_array(
            collect_list(struct(x.alias("x"), "word_seq", y.alias("y"), "text"))
        ).alias("words"),
    )
    strip_window = Window.partitionBy(*STRIP_KEYS).orderBy("column")
    follows_gap = coalesce(
        col("left") - lag("right").over(strip_window) >= MAX_GAP, lit(True)
    )
    run_id = last(
        when(col("follows_gap"), col("first_word_seq")), ignorenulls=True
    ).over(strip_window)
    return cells.withColumn("follows_gap", follows_gap).withColumn(
        "run", struct("file_id", run_id.alias("word_seq"))
    )


def _build_run_edges(cells: DataFrame) -> DataFrame:
    """Return edges between runs ``a`` and ``b`` that have linked cells, where ``b`` is in a later strip."""
    anchors = transform(
        "words", lambda word: struct(word.y.alias("y"), word.x.alias("x"))
    ).alias("anchors")
    cell = struct("run", "band", "panel", "left", "right", "top", "bottom", anchors)
    valid_cells = cells.filter(col("band").isNotNull())
    a = col("a")
    b = col("b")
    neighbor_probes = (
        valid_cells.select(*PAGE_KEYS, cell.alias("a"))
        .withColumn(
            "band", explode(sequence(a.band, floor((a.bottom + MAX_RISE) * BANDS)))
        )
        .withColumn(
            "panel",
            explode(sequence(floor(a.left - MAX_GAP), floor(a.right + MAX_GAP))),
        )
        .filter((col("band") > a.band) | (col("panel") > a.panel))
    )
    within_range = (
        (b.top - a.bottom < MAX_RISE)
        & (b.left - a.right < MAX_GAP)
        & (a.left - b.right < MAX_GAP)
    )
    pairs = neighbor_probes.join(
        valid_cells.select(*STRIP_KEYS, cell.alias("b")), STRIP_KEYS
    ).filter(within_range)

    nearest_first = when(b.left < a.left, reverse(b.anchors)).otherwise(b.anchors)
    # Use a generator so the sort runs once per pair. A plain column would be inlined into every step of the scan.
    sorted_anchors = inline_outer(
        array(struct(sort_array(a.anchors, asc=False), nearest_first))
    ).alias("upper", "lower")
    candidate_edges = pairs.select(a.run.alias("a"), b.run.alias("b"), sorted_anchors)
    return candidate_edges.filter(
        _has_linked_anchors(col("upper"), col("lower"))
    ).select("a", "b")


def _has_linked_anchors(upper: Column, lower: Column) -> Column:
    """Check whether two cells contain a linked pair of anchors, using a two-pointer scan.

    ``upper`` is sorted bottom to top, and ``lower`` starts from the side nearest to ``upper``. An upper anchor that is
    too far away horizontally is also too far from all later lower anchors. Likewise, a lower anchor that is too far
    away vertically is also too far from all later upper anchors.
    """

    def advance_pointers(pos: Column, _: Column) -> Column:
        upper_anchor = get(upper, pos[0])
        lower_anchor = get(lower, pos[1])
        x_too_far = F.abs(lower_anchor.x - upper_anchor.x) >= MAX_GAP
        y_too_far = lower_anchor.y - upper_anchor.y >= MAX_RISE
        return (
            when(x_too_far, array(pos[0] + 1, pos[1]))
            .when(y_too_far, array(pos[0], pos[1] + 1))
            .otherwise(pos)
        )

    def found_match(pos: Column) -> Column:
        return (pos[0] < size(upper)) & (pos[1] < size(lower))

    return aggregate(
        array_repeat(lit(0), size(upper) + size(lower)),
        lit([0, 0]),
        advance_pointers,
        found_match,
    )
