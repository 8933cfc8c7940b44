"""Extract the main text of web pages using wrappers (templates) inferred from all pages of each host.

Each page is parsed once into its text blocks and its *shape*, the structural pattern of that page alone. All later
steps operate on shapes, which contain no text:

1. Each shape is split into fragments at its named parts. A fragment's ``place`` is its host and path of names, and its
   ``variant`` is its expression at that path. Pages are aggregated by variant, with partial aggregation in each task.
2. The variants of each path are aligned into a wrapper in a deterministic order. A host's wrapper is thus a table with
   one row per path, so no single task or row holds all of it, however many names the host uses.
3. Each variant gets host-level statistics from its wrapper, which determine the slots to keep for each shape.

Results are independent of partitioning.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat_ws,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from mealgrid.functions.arrays import collect_in_order
from mealgrid.llm.article_slots import apply_wrapper_stats, find_article_slots
from mealgrid.llm.frames import adaptive_lookup, copartition_with_lookup, let
from mealgrid.llm.html_tokens import parse_page
from mealgrid.llm.urls import url_host
from mealgrid.llm.words import iter_chunk_slices
from mealgrid.llm.wrappers import (
    Pattern,
    add_up,
    split_at_named_parts,
    from_json,
    merge,
    build_page_pattern,
    reassemble_pattern,
    to_json,
)
from mealgrid.sources.storage import materialize_table

# A task aggregates shapes in memory and flushes the partial aggregates once it buffers more than this many parts.
PARTS_PER_TASK = 100_000
# A path whose variants exceed this many parts is split into shards ("lanes"), each with its own wrapper.
PARTS_PER_WRAPPER = 50_000
ROWS_PER_BATCH = 256

VARIANT_SCHEMA = (
    "host string, place string, variant string, size bigint, pattern string"
)
PAGE_SCHEMA = "shape string, blocks array<string>, slots array<int>"
WRAPPER_SCHEMA = "host string, place string, lanes bigint, lane string, expression string, wrapper string"

Rows = Iterable[dict]


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` and its readable ``expression`` for each ``host`` (taken from ``url``) and ``place``.

    Pages without a host are grouped under an empty host name.
    """
    return _build_wrappers(
        _aggregate_variants(_parse_pages(pages.withColumn("page_id", lit(0))))
    )


def extract_main_text(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``blocks`` and ``text``.

    The article includes its title, but no menus, headers, footers, sidebars, notices, ads, forms, scripts
    or comments. Character references are decoded, and whitespace within a block is collapsed. ``text`` is the
    blocks in page order, joined by spaces. Nothing is truncated, regardless of page length or nesting depth.

    Wrappers are learned from ``pages`` unless ``wrappers_df`` is given. A page or fragment with no matching wrapper
    falls back to statistics from pages with the same structure. Null or empty HTML yields empty text. Duplicate rows
    are preserved, empty input produces empty output, and other columns are ignored.
    """
    parsed_df = materialize_table(_parse_pages(pages))
    variants_df = _aggregate_variants(parsed_df)
    variant_stats_df = _attach_wrapper_stats(
        variants_df,
        _build_wrappers(variants_df) if wrappers_df is None else wrappers_df,
    )

    fragments_df = parsed_df.select(
        "shape", posexplode("variants").alias("number", "variant")
    ).distinct()
    ordered_patterns = array_join(
        collect_in_order(col("pattern"), ["number"]), "\n"
    ).alias("pieces")
    shapes_df = (
        adaptive_lookup(fragments_df, variant_stats_df, "variant", "shape")
        .groupBy("shape")
        .agg(ordered_patterns)
    )
    slot_masks_df = materialize_table(
        _map_partitions(
            shapes_df, _select_article_slots, "shape string, is_kept string"
        )
    )

    def filter_article_blocks(slot_mask: Column) -> Column:
        return F.filter("blocks", lambda _, index: slot_mask[col("slots")[index]])

    page_blocks_df = parsed_df.where(isnotnull("blocks")).select(
        "page_id", "url", "shape", "blocks", "slots"
    )
    blocks = let(F.from_json("is_kept", "array<boolean>"), filter_article_blocks)
    articles_df = adaptive_lookup(
        page_blocks_df, slot_masks_df, "shape", "page_id"
    ).select("page_id", "url", blocks.alias("blocks"))
    return articles_df.withColumn("text", array_join("blocks", " "))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages in one pass into three row types: pages with ``blocks``, shapes with ``variants``, and variants."""
    with_host_df = pages.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        make_valid_utf8("html").alias("html"),
    )
    id_ddl = with_host_df.select("page_id", "url").schema.toNullable().toDDL()
    return _map_partitions(
        with_host_df,
        _parse_page_partition,
        f"{id_ddl}, {PAGE_SCHEMA}, variants array<string>, {VARIANT_SCHEMA}",
    )


def _aggregate_variants(parsed_df: DataFrame) -> DataFrame:
    partial_sums_df = parsed_df.where(isnotnull("variant")).select(
        *StructType.fromDDL(VARIANT_SCHEMA).names
    )
    sorted_df = partial_sums_df.repartition("variant").sortWithinPartitions("variant")
    return materialize_table(_map_partitions(sorted_df, _sum_variants, VARIANT_SCHEMA))


def _build_wrappers(variants: DataFrame) -> DataFrame:
    lane_counts_df = variants.groupBy("place").agg(
        ceil(F.sum("size") / PARTS_PER_WRAPPER).alias("lanes")
    )
    sorted_df = (
        _assign_lanes(variants, lane_counts_df)
        .repartition("lane")
        .sortWithinPartitions("lane", "size", "variant")
    )
    return materialize_table(_map_partitions(sorted_df, _align_lanes, WRAPPER_SCHEMA))


def _attach_wrapper_stats(variants: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Return each ``variant`` and its ``pattern``, annotated with the statistics of its wrapper."""
    lane_counts_df = wrappers_df.groupBy("place").agg(F.max("lanes").alias("lanes"))
    with_lane_df = _assign_lanes(variants, lane_counts_df).select(
        "lane", "variant", "pattern"
    )
    copartitioned_df = copartition_with_lookup(
        with_lane_df, wrappers_df.select("lane", "wrapper"), "lane", "variant"
    )
    return materialize_table(
        _map_partitions(
            copartitioned_df, _match_variants, "variant string, pattern string"
        )
    )


def _assign_lanes(variants: DataFrame, lane_counts_df: DataFrame) -> DataFrame:
    """Add the shard count of each variant's path (``lanes``) and its hash-assigned wrapper shard (``lane``)."""
    with_counts_df = adaptive_lookup(
        variants, lane_counts_df.where(col("lanes") > 1), "place", "variant"
    ).fillna({"lanes": 1})
    return with_counts_df.withColumn(
        "lane", concat_ws("/", "place", pmod(xxhash64("variant"), "lanes"))
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Rows], Rows], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition as a stream of dicts, using small batches to limit memory use."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(*(batch[name] for name in string_cols))
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while output_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _parse_page_partition(pages: Rows) -> Rows:
    shapes: dict[tuple[str, str], Pattern] = {}
    buffer_size = 0
    for page in pages:
        tree, blocks = parse_page(page["html"], page["host"])
        pattern = build_page_pattern(tree, blocks)
        shape, parts = _digest(page["host"], str(pattern)), list(pattern.walk())
        slot_by_block = dict(
            sorted(
                (block, slot)
                for slot, part in enumerate(parts)
                for block in part.blocks
            )
        )
        block_fields = {
            "blocks": [blocks[block] for block in slot_by_block],
            "slots": list(slot_by_block.values()),
        }
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            "shape": shape,
            **block_fields,
        }

        if (
            existing := shapes.setdefault((page["host"], shape), pattern)
        ) is not pattern:
            add_up(existing, pattern)
        elif (buffer_size := buffer_size + len(parts) + len(blocks)) > PARTS_PER_TASK:
            yield from _split_shapes(shapes)
            shapes, buffer_size = {}, 0
    yield from _split_shapes(shapes)


def _split_shapes(shapes: dict[tuple[str, str], Pattern]) -> Rows:
    partial_sums: dict[tuple[str, str, str], Pattern] = {}
    for (host, shape), pattern in shapes.items():
        path_ids = []
        variants = []
        path_counts = Counter()
        for parent_index, tag, fragment in split_at_named_parts(pattern):
            path_counts[
                path_key := (
                    path_ids[parent_index] if path_ids else host,
                    tag,
                    fragment.label,
                    fragment.role,
                )
            ] += 1
            path_ids.append(_digest(*path_key, path_counts[path_key]))
            variants.append(_digest(path_ids[-1], str(fragment)))
            if (
                existing := partial_sums.setdefault(
                    (host, path_ids[-1], variants[-1]), fragment
                )
            ) is not fragment:
                add_up(existing, fragment)
        yield {"shape": shape, "variants": variants}
    for (host, path_id, variant), fragment in partial_sums.items():
        size = sum(1 for _ in fragment.walk())
        yield {
            "host": host,
            "place": path_id,
            "variant": variant,
            "size": size,
            "pattern": to_json(fragment),
        }


def _sum_variants(sums: Rows) -> Rows:
    return (
        first_row | {"pattern": to_json(total)}
        for first_row, total in _reduce_patterns_by_key(sums, "variant", add_up)
    )


def _align_lanes(variants: Rows) -> Rows:
    for first_row, wrapper in _reduce_patterns_by_key(variants, "lane", merge):
        yield first_row | {"expression": str(wrapper), "wrapper": to_json(wrapper)}


def _reduce_patterns_by_key(
    rows: Rows, key: str, combine: Callable[[Pattern, Pattern], Pattern]
) -> Iterator[tuple[dict, Pattern]]:
    """Yield the first row and the incrementally reduced pattern of each group of consecutive rows sharing a key."""
    for _, group in groupby(rows, lambda row: row[key]):
        first_row = next(group)
        yield first_row, reduce(
            combine,
            (from_json(row["pattern"]) for row in group),
            from_json(first_row["pattern"]),
        )


def _match_variants(rows: Rows) -> Rows:
    """Apply each lane's wrapper statistics to its variants. The wrapper row, if any, must precede the variants."""
    for _, lane_rows in groupby(rows, lambda row: row["lane"]):
        wrapper = None
        for row in lane_rows:
            if row["wrapper"]:
                wrapper = wrapper or from_json(row["wrapper"])
                continue
            fragment = from_json(row["pattern"])
            if wrapper:
                apply_wrapper_stats(fragment, wrapper)
            yield {"variant": row["variant"], "pattern": to_json(fragment)}


def _select_article_slots(shapes: Rows) -> Rows:
    for shape in shapes:
        page_pattern = reassemble_pattern(
            [from_json(fragment) for fragment in shape["pieces"].split("\n")]
        )
        article_slots = find_article_slots(page_pattern)
        yield {
            "shape": shape["shape"],
            "is_kept": json.dumps(
                [slot in article_slots for slot, _ in enumerate(page_pattern.walk())]
            ),
        }


def _digest(*values: object) -> str:
    return hashlib.blake2b(json.dumps(values).encode(), digest_size=16).hexdigest()
