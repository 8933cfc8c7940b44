"""Tests for output tables, merged tables and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealgrid.sources.layouts import builtin_layouts
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.merged import MergedTable
from mealgrid.sources.outputs import CSV, OutputTable, prepare_output_dir
from mealgrid.sources.storage import Location, materialize, ensure_shared_dir
from mealgrid.sources.tables import Tables
from tests.builders import day
from tests.checks import (
    Stop,
    list_data_files,
    count_parquet_rows,
    collect_sorted_rows,
    stop,
)

SCHEMA = "week_start date, dish string, portions int"
WEEK_1, WEEK_2 = day("05-01"), day("05-08")


def frame(spark, *rows):
    return create_literal_df(spark, rows, SCHEMA)


def greatest(rows):
    return rows.groupBy("week_start", "dish").agg(F.max("portions").alias("portions"))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(alphabet='a丼🍱 ,"\\\r\n\t#\0', max_size=6),
        min_size=100,
        max_size=100,
    )
)
@example([None, "", " ", '""', "\\N", "null", "a\r\nb", "﻿a", "長" * 50_000])
def test_csv_round_trips_arbitrary_text(spark, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    table = OutputTable(prepare_output_dir(spark) / "texts", CSV)
    stored_df = table.replace(
        create_literal_df(spark, rows, "first string, id int, last string")
    )
    assert [tuple(row) for row in stored_df.orderBy("id").collect()] == rows


def test_replace_partitions_preserves_other_partitions(spark, out):
    table = OutputTable(prepare_output_dir(spark, out) / "t", partition_by="week_start")
    table.replace_partitions(
        frame(spark, (WEEK_1, "a", 1), (WEEK_2, "a", 2), (WEEK_2, "b", 3))
    )
    week_1_files = list_data_files(out / "t" / f"week_start={WEEK_1}")

    written_df = table.replace_partitions(frame(spark, (WEEK_2, "c", 4)))

    assert collect_sorted_rows(written_df) == [(WEEK_2, "c", 4)]
    assert collect_sorted_rows(table.read(written_df.schema)) == [
        (WEEK_1, "a", 1),
        (WEEK_2, "c", 4),
    ]
    assert list_data_files(out / "t" / f"week_start={WEEK_1}") == week_1_files


def test_replace_partitions_clears_covered_partition_with_no_new_rows(spark, out):
    table = OutputTable(prepare_output_dir(spark, out) / "t", partition_by="week_start")
    table.replace_partitions(frame(spark, (WEEK_1, "a", 1), (WEEK_2, "a", 2)))
    written_df = table.replace_partitions(
        frame(spark), covering=frame(spark, (WEEK_2, None, 0))
    )
    assert collect_sorted_rows(table.read(written_df.schema)) == [(WEEK_1, "a", 1)]


def test_append_new_skips_existing_keys(spark, out):
    table = OutputTable(prepare_output_dir(spark, out) / "t", partition_by="week_start")
    table.append_new(
        frame(spark, (WEEK_1, "a", 1), (WEEK_2, "z", 9)), ["week_start", "dish"]
    )
    stored_df = table.append_new(
        frame(spark, (WEEK_1, "a", 5), (WEEK_1, "b", 2)), ["week_start", "dish"]
    )
    assert collect_sorted_rows(stored_df) == [(WEEK_1, "a", 1), (WEEK_1, "b", 2)]
    assert table.read(stored_df.schema).count() == 3


def test_merge_writes_only_incoming_rows(spark, out):
    table = MergedTable(
        prepare_output_dir(spark, out) / "t", StructType.fromDDL(SCHEMA), greatest
    )
    table.merge(frame(spark, (WEEK_1, "a", 1), (WEEK_2, "a", 2), (WEEK_2, "b", 7)))
    files_before = list_data_files(out)

    assert table.merge(frame(spark, (WEEK_2, "a", 3), (WEEK_2, "c", 1))) == [
        str(WEEK_2)
    ]
    assert table.merge(frame(spark)) == []
    assert count_parquet_rows(list_data_files(out) - files_before) == 2
    assert collect_sorted_rows(table.read()) == [
        (WEEK_1, "a", 1),
        (WEEK_2, "a", 3),
        (WEEK_2, "b", 7),
        (WEEK_2, "c", 1),
    ]


def test_repeated_merges_are_compacted_and_read_without_directory_listing(
    spark, out, monkeypatch
):
    table = MergedTable(
        prepare_output_dir(spark, out) / "t", StructType.fromDDL(SCHEMA), greatest
    )
    for batch_id in range(18):
        table.merge(frame(spark, (WEEK_1, "ab"[batch_id % 2], batch_id)), batch_id)
    assert table.merge(frame(spark, (WEEK_1, "a", 99)), batch_id=17) == []

    monkeypatch.setattr(Location, "children", stop)
    assert len(table.current_folders()) == 3
    assert collect_sorted_rows(table.read()) == [(WEEK_1, "a", 16), (WEEK_1, "b", 17)]


def test_merge_is_atomic_on_crash(spark, out, monkeypatch):
    table = MergedTable(
        prepare_output_dir(spark, out) / "t", StructType.fromDDL(SCHEMA), greatest
    )
    table.merge(frame(spark, (WEEK_1, "a", 1)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "touch", stop)
        table.merge(frame(spark, (WEEK_1, "a", 2), (WEEK_2, "a", 2)))
    assert collect_sorted_rows(table.read()) == [(WEEK_1, "a", 1)]

    table.merge(frame(spark, (WEEK_1, "b", 3)))
    assert collect_sorted_rows(table.read()) == [(WEEK_1, "a", 1), (WEEK_1, "b", 3)]


def test_output_dir_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not empty"):
        prepare_output_dir(spark, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_data_files(checkpoint_dir)
    materialize(spark.range(3))
    assert list_data_files(checkpoint_dir) - files_before
    assert Path(prepare_output_dir(spark).path).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_builtin_layouts_exactly_match_stored_layouts(spark, sample_dir):
    assert collect_sorted_rows(builtin_layouts(spark)) == collect_sorted_rows(
        Tables(spark, sample_dir).layout_boxes
    )
