"""Compute the connected components of a graph given as an edge table.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each pass, every node merges
into the lowest-ranked of itself and its neighbours, under a new pseudo-random ranking. The graph
shrinks by a constant fraction per pass, even if it is one long chain. To handle skew, the edges of
high-degree nodes are partially aggregated before shuffles and split across many tasks in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from mealgrid.operators.skew import HotKeys, find_hot_keys, lookup_join
from mealgrid.sources.storage import materialize, materialize_table

# The first passes rank nodes by ID, which contracts a star centred on its lowest node in one step.
ORDERED_PASSES = 3


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of the connected component containing the row's ``node_col``.

    ``edges`` has the columns ``a`` and ``b``. An isolated node is its own representative.
    """
    merges = []
    edges = _simplified(edges)
    while edge_count := edges.count():
        merge_targets = materialize(_select_merge_targets(edges, pass_no=len(merges)))
        merges.append((merge_targets, edge_count))
        hot_keys_a, hot_keys_b = (
            find_hot_keys(edges, [endpoint], at_most=edge_count) for endpoint in "ab"
        )
        edges = _simplified(
            _apply_merges(
                _apply_merges(edges, "a", merge_targets, hot_keys_a),
                "b",
                merge_targets,
                hot_keys_b,
            )
        )

    labelled = df.withColumn("component", col(node_col))
    if not merges:
        return labelled
    # Compose the mappings in reverse, from the last and smallest, so each pass's table is processed only once.
    final_targets, _ = merges.pop()
    for earlier_targets, edge_count in reversed(merges):
        final_targets = _apply_merges(
            earlier_targets,
            "_target",
            final_targets,
            find_hot_keys(earlier_targets, ["_target"], at_most=edge_count + 1),
        )
    return _apply_merges(labelled, "component", final_targets).select(*labelled.columns)


def _simplified(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_table(canonical_edges.filter(col("a") != col("b")).distinct())


def _select_merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    rank_a, rank_b = (
        col(endpoint) if pass_no < ORDERED_PASSES else xxhash64(lit(pass_no), endpoint)
        for endpoint in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("_node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("lower_end"),
        least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("_node").agg(min_by("lower_end", "rank").alias("_target"))


def _apply_merges(
    df: DataFrame, column: str, merge_targets: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    mapping = merge_targets.select(
        col("_node").alias(column), col("_target").alias("_next")
    )
    joined = lookup_join(df, mapping, [column], "left", hot)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
