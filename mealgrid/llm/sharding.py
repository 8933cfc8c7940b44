"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node at or after its key's hash,
and advances clockwise while that node's shard is full. No shard exceeds its capacity, and adding a shard or
a few rows causes little reassignment.

Rows are assigned sequentially in a fixed order, but without a per-row loop. Rows in the same *cell* (one
batch of rows on the same segment of an arc) all follow the same probe sequence. Spark counts the rows per
cell, the ring is traversed once per cell, and each row's shard is derived from its rank within its cell.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from mealgrid.llm.frames import join_group_summary, get_unused_column_name
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import materialize_table

RING_BITS = 62
MAX_RING_POINTS = 2**17
# Rows are matched to arcs by an equi-join on the top bits of their position, leaving few arcs to range-check.
SECTOR_SHIFT = RING_BITS - 12

# Ungrouped rows are assigned in this many waves, so a shard's overflow is spread evenly across its arcs.
NUM_WAVES = 4
# A group larger than this fraction of all rows is split into multiple cells, and therefore across tasks.
CELL_SHARE = 1 / 10_000
MIN_CELL_ROWS = 100
# The ring is also split into equal segments, one per shuffle partition up to this limit, to parallelize long arcs.
MAX_SEGMENTS = 2**15

CELL_SCHEMA = "struct<wave: int, arc: int, part: int, stretch: int>"


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    group: str | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous zero-based row index within the shard.

    A shard holds at most ``1 + slack`` times the average row count, rounded up. With no slack, row counts differ
    by at most one. The shard key is ``doc_id``, or the ``group`` column if given. Groups are assigned before
    ungrouped rows, largest first, and a group is split only if its shard reaches capacity.

    Null is a valid key, and each row counts as one regardless of text length. Duplicate rows get adjacent slots,
    and empty input gives empty output. The result is independent of the partitioning of ``docs`` and of the
    number of tasks. Existing ``shard`` or ``slot`` columns are overwritten. The keys are read twice, to count and
    then to assign, so ``docs`` must be deterministic.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    if shards * virtual_nodes > MAX_RING_POINTS:
        raise ValueError(
            f"the ring is broadcast, so it may have {MAX_RING_POINTS} points; use fewer virtual_nodes"
        )
    cell, rank, run = (
        get_unused_column_name(docs, hint) for hint in ("cell", "rank", "run")
    )
    ring = build_hash_ring(shards, virtual_nodes)
    with_cells = _assign_cells(docs, cell, ring, group)

    # The collect is bounded: a wave has one cell per arc and segment, and groups add at most about 1 / CELL_SHARE.
    cell_counts = sorted(with_cells.groupBy(cell).count().collect())
    capacities = _compute_capacities(
        sum(count for _, count in cell_counts), shards, slack
    )
    runs = create_literal_df(
        docs.sparkSession,
        (
            (alloc,)
            for alloc in _allocate_cells_to_shards(
                cell_counts, [shard for _, shard in ring], capacities
            )
        ),
        f"{run} struct<cell: {CELL_SCHEMA}, first_rank: bigint, last_rank: bigint, shard: int, first_slot: bigint>",
    )

    ranked = with_cells.withColumn(
        rank,
        row_number().over(Window.partitionBy(cell).orderBy(*_sort_keys(group))) - 1,
    )
    alloc = col(run)
    assigned = ranked.join(
        broadcast(runs),
        (col(cell) == alloc.cell)
        & col(rank).between(alloc.first_rank, alloc.last_rank),
    )
    slot = alloc.first_slot + col(rank) - alloc.first_rank
    return assigned.withColumns({"shard": alloc.shard, "slot": slot}).drop(
        cell, rank, run
    )


def assign_shards_per_copy(docs: DataFrame, shards: int, **options) -> DataFrame:
    """Assign shards like :func:`assign_shards`, using ``doc_id`` and the row's copy number as a composite key.

    Each epoch of a document in a mix is therefore assigned independently. Only the keys are mapped onto the ring, and
    each row is shuffled once to pair it with its key. All copies of an id, which a mix keeps few, go to one task.
    """
    copy = get_unused_column_name(docs, "copy")
    dest = get_unused_column_name(docs, "place")
    copy_numbers = explode(sequence(lit(1), "count")).alias(copy)
    keys = (
        docs.groupBy("doc_id")
        .count()
        .select("doc_id", copy_numbers)
        .select(struct("*").alias("doc_id"))
    )
    assignments = assign_shards(materialize_table(keys), shards, **options)
    assignments = assignments.select("doc_id.*", struct("shard", "slot").alias(dest))

    row = get_unused_column_name(docs, "row")
    combined = docs.select("doc_id", struct("*").alias(row)).unionByName(
        assignments, allowMissingColumns=True
    )
    rows_first_window = Window.partitionBy("doc_id").orderBy(asc_nulls_first(copy))
    numbered = combined.withColumn(
        copy, coalesce(copy, row_number().over(rows_first_window))
    )
    assigned = numbered.withColumn(
        dest, F.max(dest).over(Window.partitionBy("doc_id", copy))
    ).filter(isnotnull(row))
    dest_col = col(dest)
    return (
        assigned.select(f"{row}.*", dest)
        .withColumns({"shard": dest_col.shard, "slot": dest_col.slot})
        .drop(dest)
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet to a new directory, with one ``shard=N`` partition per shard.

    A large shard is written by multiple tasks. Reading its files in name order returns its rows in slot order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the ring as sorted (position, shard) pairs. A shard's positions are independent of the shard count."""

    def hash_node(shard: int, node: int) -> int:
        return (
            int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest())
            % 2**RING_BITS
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def _sort_keys(group: str | None) -> list[Column]:
    return [xxhash64(group or "doc_id"), col("doc_id")]


def _assign_cells(
    docs: DataFrame, output_col: str, ring: Sequence[tuple[int, int]], group: str | None
) -> DataFrame:
    position, size, arc = (
        get_unused_column_name(docs, hint) for hint in ("position", "size", "arc")
    )
    hashed = docs.withColumn(
        position, shiftrightunsigned(xxhash64(group or "doc_id"), 64 - RING_BITS)
    )
    wave, salt = col(position) % NUM_WAVES, lit(0)
    if group:
        hashed = join_group_summary(
            hashed, position, "doc_id", F.count("*").alias(size)
        )
        wave = when(col(size) > 1, -floor(log2(size))).otherwise(wave)
        salt = pmod(
            xxhash64("doc_id"),
            ceil(col(size) / max(docs.count() * CELL_SHARE, MIN_CELL_ROWS)),
        )

    # Positions after the last virtual node wrap around to the first.
    bounds = pairwise([-1, *(point for point, _ in ring), 2**RING_BITS - 1])
    arc_ranges = [
        ((sector, lower, upper, arc_index % len(ring)),)
        for arc_index, (lower, upper) in enumerate(bounds)
        for sector in range(lower >> SECTOR_SHIFT, (upper >> SECTOR_SHIFT) + 1)
    ]
    schema = f"{arc} struct<sector: bigint, after: bigint, upto: bigint, number: int>"
    pos, arc_col = col(position), col(arc)
    join_condition = (
        (shiftright(pos, SECTOR_SHIFT) == arc_col.sector)
        & (pos > arc_col.after)
        & (pos <= arc_col.upto)
    )
    with_arcs = hashed.join(
        broadcast(create_literal_df(docs.sparkSession, arc_ranges, schema)),
        join_condition,
    )
    cell = struct(wave, arc_col.number, salt, _segment_index(docs, group)).cast(
        CELL_SCHEMA
    )
    return with_arcs.withColumn(output_col, cell).drop(position, size, arc)


def _segment_index(docs: DataFrame, group: str | None) -> Column:
    """Return the top bits of the sort key within an arc. The number of bits does not affect assignment order."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(min(num_partitions, MAX_SEGMENTS) - 1, 1).bit_length()
    return shiftright(_sort_keys(group)[0], 64 - bits)


def _compute_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(row_count + math.ceil(row_count * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _allocate_cells_to_shards(
    counts: Sequence[Row], owners: Sequence[int], capacity: Sequence[int]
) -> Iterator[tuple]:
    """Allocate each cell's rows to shards clockwise from its arc, yielding the rank range each shard receives."""
    loads = [0] * len(capacity)
    for cell, count in counts:
        allocated, node_index = 0, cell.arc
        while allocated < count:
            shard = owners[node_index % len(owners)]
            run_length = min(count - allocated, capacity[shard] - loads[shard])
            if run_length:
                yield tuple(cell), allocated, allocated + run_length - 1, shard, loads[
                    shard
                ]
            allocated += run_length
            loads[shard] += run_length
            node_index += 1
