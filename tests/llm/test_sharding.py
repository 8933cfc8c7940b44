"""Test shard balance, assignment stability and equivalence to sequential insertion into a hash ring."""

import re
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, expr, xxhash64

from mealgrid.llm.queries import shard_manifest
from mealgrid.llm.sharding import (
    NUM_WAVES,
    assign_shards,
    assign_shards_per_copy,
    build_hash_ring,
    write_shards,
)
from mealgrid.sources.literals import create_literal_df
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, with_extra_columns


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    loads = [
        sum(shard == shard_id for shard, _ in slots) for shard_id in range(num_shards)
    ]
    assert max(loads) - min(loads) <= 1
    assert slots == [
        (shard, slot) for shard, load in enumerate(loads) for slot in range(load)
    ]


def test_assignment_matches_sequential_insertion(spark):
    ring = build_hash_ring(5, 4)
    loads = Counter()
    expected = []
    hashes = ids(spark, 1000).select("doc_id", xxhash64("doc_id")).collect()
    positions = [
        (key_hash % 2**64 >> 2, key_hash, doc_id) for doc_id, key_hash in hashes
    ]
    insertion_order = sorted(
        (pos % NUM_WAVES, bisect_left(ring, (pos,)) % len(ring), *rest)
        for pos, *rest in positions
    )
    for _, node_index, _, doc_id in insertion_order:
        shard = next(
            shard
            for _, shard in ring[node_index:] + ring[:node_index]
            if loads[shard] < 200
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert collect_sorted_rows(
        assign_shards(ids(spark, 1000).repartition(7), 5, virtual_nodes=4)
    ) == sorted(expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        collect_sorted_rows(
            assign_shards(ids(spark, 20_000), n, slack=slack), "doc_id", "shard"
        )
        for n in (24, 25)
    )
    assert len(set(after) - set(before)) < most_moved * 20_000


def test_hot_key_overflows_and_each_full_shard_splits_at_most_one_group(strained_spark):
    key = expr("if(doc_id < 1000, -1, greatest(doc_id div 4, doc_id - 1500))")
    sharded_df = assign_shards(
        ids(strained_spark, 3000).withColumn("key", key), 8, group="key"
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    splits_by_key = dict(
        sharded_df.groupBy("key").agg(count_distinct("shard") - 1).collect()
    )
    assert splits_by_key[-1] == 2 and sum(splits_by_key.values()) < 8


def test_manifest_describes_every_document(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert_balanced_and_contiguous(manifest, 24)
    rows = manifest.collect()
    assert all(
        row.size == len(row.text.encode()) + 8 and row.law == "rows" for row in rows
    )
    assert len({(row.text, row.text_crc32, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_shards_are_written_in_slot_order(strained_spark, out):
    write_shards(assign_shards(ids(strained_spark, 90), 3), str(out))
    for shard in range(3):
        files = sorted((out / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


@pytest.mark.parametrize("shards", [0, 10**6])
def test_raises_when_ring_is_empty_or_too_large_to_broadcast(spark, shards):
    with pytest.raises(ValueError):
        assign_shards(ids(spark, 1), shards)


@pytest.mark.parametrize("group", [None, "text"])
def test_handles_edge_case_rows(spark, group):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "a"),
        (3, "x" * 3_000_000),
    ]
    docs = with_extra_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string"),
        "shard",
        "_cell",
        "_RANK",
        "count",
    )
    sharded_df = assign_shards(docs, 4, group=group)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "_cell"
    ) == collect_sorted_rows(docs, "doc_id", "text", "_cell")
    assert assign_shards(docs.limit(0), 4, group=group).collect() == []


@pytest.mark.parametrize("group", [None, "text"])
def test_assignment_is_independent_of_shuffle_partition_count(spark, group):
    def collect_assignments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = session.range(3_000).selectExpr(
            "id AS doc_id", "if(id % 3 = 0, 0, id % 1700) AS text"
        )
        return collect_sorted_rows(assign_shards(docs, 3, group=group, virtual_nodes=1))

    assert collect_assignments(1) == collect_assignments(64)


def test_manifest_records_text_size_and_checksum(spark, tmp_path):
    texts = [None, "", "é😀", "é😀", "x" * 3_000_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in enumerate(contents)
    ]
    assert (
        collect_sorted_rows(
            shard_manifest(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_document_copies_are_spread_across_shards_in_one_shuffle(spark):
    docs = spark.range(6_000).selectExpr(
        "nullif(id % 4000, 7) AS doc_id", "string(id % 4000) AS text"
    )
    docs = with_extra_columns(docs, "shard", "_copy", "_place", "_row", "count")
    sharded_df = assign_shards_per_copy(docs, 24)
    assert_balanced_and_contiguous(sharded_df, 24)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "_copy"
    ) == collect_sorted_rows(docs, "doc_id", "text", "_copy")

    colocated_count = (
        sharded_df.groupBy("doc_id", "shard").count().filter("count > 1").count()
    )
    assert colocated_count < 2 * 2_000 / 24
    shuffle_inputs = re.findall(
        r"Exchange\nInput.*", get_physical_plan(sharded_df, "formatted")
    )
    assert (
        sum("_row_" in columns or "text" in columns for columns in shuffle_inputs) == 1
    )
    assert assign_shards_per_copy(docs.limit(0), 24).collect() == []
