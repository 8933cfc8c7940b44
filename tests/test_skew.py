"""Tests for hot key splitting and the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from mealgrid.operators import components, menus, sheets, skew
from mealgrid.operators.ranking import (
    add_previous_non_null,
    add_running_total,
    top_n_per_group,
)
from mealgrid.plans.operations.publish import current_menu
from mealgrid.plans.orders.totals import kitchen_totals
from mealgrid.plans.scans.pages import region_join
from mealgrid.plans.scans.steps import cells_to_rows, open_days, word_text
from tests.builders import make_delivery_row, make_ocr_body
from tests.checks import get_physical_plan, collect_sorted_rows, count_shuffled_rows


@pytest.fixture
def session(spark):
    """Return a session with a hot key threshold of 1,000 rows."""
    session = spark.newSession()
    session.conf.set(skew.ROWS_PER_TASK_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def facts(session):
    """Return 24,000 skewed rows: a third have key 0 and a twelfth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 12 != 1, col("id") % 500 + 1)
    return session.range(24_000, numPartitions=16).withColumn("key", key)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_are_split_by_row_count(facts):
    assert collect_sorted_rows(skew.find_hot_keys(facts, ["key"]).splits, "_tasks") == [
        (2,),
        (8,),
    ]
    assert not skew.find_hot_keys(facts, ["key", "id"])


def test_number_of_hot_keys_is_not_capped(session):
    key_counts_df = session.range(1_500).withColumn("rows", lit(2_500))
    assert (
        collect_sorted_rows(
            skew.find_hot_keys(key_counts_df, ["id"], "rows").splits, "_tasks"
        )
        == [(3,)] * 1_500
    )


@pytest.mark.parametrize(
    ("count", "is_broadcast"), [(10, True), (11, False), (500, False)]
)
def test_collect_and_broadcast_respects_row_limit_without_dropping_rows(
    session, facts, count, is_broadcast
):
    session.conf.set(skew.MAX_BROADCAST_ROWS_SETTING, "10")
    joined_df = facts.join(
        skew.collect_and_broadcast_if_small(session.range(count)), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == count


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, facts, how):
    lookup_df = session.range(0, 600, 2).select(
        (col("id") % 400).alias("key"), col("id").alias("label")
    )
    assert collect_sorted_rows(
        skew.lookup_join(facts, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(session, facts):
    lookup_df = session.range(501).withColumnRenamed("id", "key")
    assert max_partition_rows(facts.join(lookup_df, "key")) > 8_000
    assert max_partition_rows(skew.lookup_join(facts, lookup_df, ["key"])) < 4_500


def test_running_total_matches_window_sum_without_partition_skew(facts):
    amount = col("id") % 7
    totals_df = add_running_total(facts, ["key"], [desc("id")], amount, "total")
    expected_df = facts.withColumn(
        "total", F.sum(amount).over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)
    assert max_partition_rows(totals_df.filter(col("total") >= 0)) < 6_000


def test_previous_non_null_propagates_across_hot_key_splits(facts):
    value_exprs = {
        "previous": col("id"),
        "rare": when(col("id") % 9_000 == 0, col("id")),
    }
    split_df, unsplit_df = (
        add_previous_non_null(facts, ["key"], "id", hot_keys, **value_exprs)
        for hot_keys in (
            skew.find_hot_keys(facts, ["key"]),
            skew.HotKeys(["key"], None),
        )
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
    assert max_partition_rows(split_df.filter(col("previous") >= 0)) < 6_000


def test_group_aggregates_are_exact_for_hot_and_null_keys(facts):
    aggregated_df = skew.add_group_aggregates(facts, ["key"], size=F.count("*"))
    assert "Window" not in get_physical_plan(aggregated_df)
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        facts.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    )


def test_connected_components_joins_avoid_skew_on_high_degree_node(
    session, facts, monkeypatch
):
    max_partition_sizes = []
    original_simplified = components._simplified
    monkeypatch.setattr(
        components,
        "_simplified",
        lambda edges_df: max_partition_sizes.append(max_partition_edges(edges_df))
        or original_simplified(edges_df),
    )

    def max_partition_edges(edges_df):
        return max_partition_rows(edges_df.filter("a + b >= 0"))

    star_edges_df = facts.filter("id > 500").select(
        lit(0).cast("bigint").alias("a"), col("id").alias("b")
    )
    labelled_df = components.label_components(facts, "key", star_edges_df)
    assert collect_sorted_rows(labelled_df, "id", "component") == collect_sorted_rows(
        facts, "id", "key"
    )
    assert (
        max(max_partition_sizes) < 6_000
        and max_partition_rows(labelled_df.filter("component >= 0")) < 4_500
    )


@pytest.fixture
def archive(session, facts):
    """Return the rows and file catalog of 501 sheets, with about a third of the rows in the first sheet."""
    key_columns = col("key").alias("file_id"), (col("id") + 2).cast("int").alias(
        "row_no"
    )
    sheet_rows_df = facts.dropna().select(
        *key_columns, array(lit("2023-05-01"), col("id").cast("string")).alias("cells")
    )
    created_at = lit("2023-04-25").cast("timestamp_ntz").alias("created_at")
    return sheet_rows_df, session.range(501).select(
        col("id").alias("file_id"), (-col("id")).alias("site_id"), created_at
    )


def test_catalog_join_distributes_large_sheet_across_partitions(archive):
    joined_df = sheets.site_rows(*archive)
    assert (
        joined_df.filter("site_id = -file_id").count() == 22_000
        and max_partition_rows(joined_df) < 4_500
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_only_rows_of_selected_sheets_are_shuffled(session, archive, broadcast_rows):
    session.conf.set(skew.MAX_BROADCAST_ROWS_SETTING, str(broadcast_rows))
    sheet_rows_df = archive[0]
    files_df = archive[1].filter("file_id % 50 = 1")
    expected = collect_sorted_rows(sheets.site_rows(sheet_rows_df, files_df))
    assert (
        expected
        and collect_sorted_rows(sheets.chosen_rows(sheet_rows_df, files_df)) == expected
    )
    assert count_shuffled_rows(sheets.chosen_rows(sheet_rows_df, files_df)) == (
        0 if broadcast_rows else len(expected) + files_df.count()
    )


def test_filter_by_sites_does_not_shuffle(session, facts):
    session.conf.set(skew.MAX_BROADCAST_ROWS_SETTING, "0")
    forms_df = facts.withColumnRenamed("key", "site_id")
    due_sites_df = session.range(0, 600, 2).toDF("site_id")
    filtered_df = menus.filter_by_sites(forms_df, due_sites_df)
    assert count_shuffled_rows(filtered_df) == 0
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        forms_df.filter("site_id % 2 = 0")
    )


def test_repartition_is_skipped_for_skewed_keys(facts):
    assert skew.repartition_unless_skewed(facts, ["key"]) is facts
    assert "hashpartitioning(id" in get_physical_plan(
        skew.repartition_unless_skewed(facts, ["id"])
    )


def test_top_n_limit_is_applied_before_shuffle(facts):
    _, before_shuffle = get_physical_plan(
        top_n_per_group(facts, ["key"], ["id"], 3)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_broadcast_is_limited_by_rows_and_by_bytes(spark):
    assert skew.fits_broadcast(spark.range(skew.MAX_BROADCAST_ROWS))
    assert not skew.fits_broadcast(spark.range(skew.MAX_BROADCAST_ROWS + 1))
    assert not skew.fits_broadcast(
        spark.range(40).select(repeat(col("id").cast("string"), 2**20).alias("note"))
    )


def test_region_join_uses_broadcast_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(region_join(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_extraction_shuffles_once(spark, sample_dir):
    assert (
        get_physical_plan(cells_to_rows(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize("job", [cells_to_rows, open_days])
def test_words_outside_layout_boxes_are_dropped_before_shuffle(spark, sample_dir, job):
    _, before_shuffle = get_physical_plan(job(spark, sample_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "BroadcastHashJoin" in before_shuffle and "LeftOuter" not in before_shuffle


def test_ocr_bodies_are_not_shuffled_given_enough_input_files(spark, data):
    body = make_ocr_body([(1, "丼", 0.5, 0.5)])
    for file_id in range(spark.sparkContext.defaultParallelism):
        data.add(
            ocr_docs=[make_delivery_row(file_id, body), make_delivery_row(0, body)]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    words_df = word_text(session, data.path)
    assert "hashpartitioning" not in get_physical_plan(words_df)
    assert words_df.count() == spark.sparkContext.defaultParallelism


def test_ocr_body_is_parsed_once(spark, sample_dir):
    assert get_physical_plan(word_text(spark, sample_dir)).count("from_json(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, monkeypatch
):
    captured_file_dfs = []
    monkeypatch.setattr(
        menus,
        "chosen_rows",
        lambda *dfs: captured_file_dfs.append(dfs[1]) or sheets.chosen_rows(*dfs),
    )
    current_menu(spark, sample_dir)
    assert "GreaterThanOrEqual(created_at,2023-03-13" in get_physical_plan(
        *captured_file_dfs, "formatted"
    )
    plan = get_physical_plan(kitchen_totals(spark, sample_dir), "formatted")
    assert "(opt_in,あり)" in plan
    assert "user_name" not in plan
