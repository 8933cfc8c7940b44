"""Near-duplicate document clustering using BagMinHash LSH banding and exact verification.

Two texts *match* if the weighted Jaccard similarity of their word shingle multisets is at least the
threshold. A cluster is a connected component of the match graph. No step enumerates all pairs in a bucket:

1. Deduplicate identical texts, then assign each signature to one LSH bucket per band.
2. Verify every member of a bucket against a single *pivot*. The bucket is resolved if all members match
   the pivot, or if it has only two members.
3. Regroup the members of unresolved buckets (mostly texts that share a passage and little else) by their
   rarest shingles. This prefix filter has no false negatives (Xiao, Wang, Lin and Yu, WWW 2008) and prunes
   texts with enough unique content. Verify each group against its most representative member.
4. If a group still spans several clusters, compare the members outside the pivot's cluster with all its
   members, in tiles of bounded size. Each tile emits only the edges that merge clusters.

Bucket sizes are therefore never capped, and a match is missed only if the two texts share no band.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    first,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from mealgrid.llm.bag_minhash import (
    Bags,
    compute_signatures,
    compute_paired_similarities,
    compute_similarity_matrix,
)
from mealgrid.llm.frames import (
    adaptive_lookup,
    join_group_summary,
    salted_lookup,
    get_unused_column_name,
)
from mealgrid.llm.words import combine_hashes, group_values_by_row, make_text_udf
from mealgrid.operators.components import label_components
from mealgrid.operators.membership import KeySet
from mealgrid.operators.skew import broadcast_if_small
from mealgrid.sources.storage import materialize_table

# Per-row overhead, in shingles, added when sizing a tile so that its row count is also bounded.
TILE_ROW_COST = 250
# Size ratio covered by one tier. Tiers avoid grouping a long text with every short text it quotes.
TIER_RATIO = 4.0
# Tolerance added to bounds so that rounding error never prunes a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters. Tokenization splits on whitespace and is case-insensitive.

    With the defaults, the false negative rate is three in a million for a pair at the threshold, and one in
    two trillion at similarity 0.9. ``tile_shingles`` is the size of each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 400_000

    def bags(self, texts: pa.Array) -> Bags:
        """Build the shingle multisets for a chunk of texts."""
        return Bags.of(pc.utf8_lower(texts), self.shingle_words)

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return one LSH bucket key per band for each text. Texts without words get no buckets."""
        bags = self.bags(texts)
        nonempty_rows = np.flatnonzero(bags.sizes)
        band_hashes = compute_signatures(bags, self.bands * self.band_rows)[
            nonempty_rows
        ].reshape(-1, self.band_rows)
        keys = combine_hashes(
            [
                np.tile(np.arange(self.bands, dtype=np.uint64), len(nonempty_rows)),
                *band_hashes.T,
            ]
        )
        return group_values_by_row(
            np.repeat(nonempty_rows, self.bands),
            pa.array(keys.view(np.int64)),
            len(texts),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle hashes, with a distinct hash for each occurrence of a repeated shingle."""
        row_indices, hashes = self.bags(texts).occurrences()
        return group_values_by_row(
            row_indices, pa.array(hashes.view(np.int64)), len(texts)
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        return pa.array(
            compute_paired_similarities(self.bags(left), self.bags(right))
            >= self.threshold
        )

    def merging_links(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's two sides and return edges linking each component to its lowest connected component."""
        sides = tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        similarities = compute_similarity_matrix(
            *(self.bags(side["text"].combine_chunks()) for side in sides)
        )
        components = np.unique(tile["component"].to_numpy())
        left, right = (
            np.searchsorted(components, side["component"].to_numpy()[rows])
            for side, rows in zip(
                sides, np.nonzero(similarities >= self.threshold), strict=True
            )
        )
        roots = np.arange(len(components))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots, np.append(left, right), np.append(roots[right], roots[left])
            )
            roots = roots[roots]
        is_merged = roots != np.arange(len(components))
        return pa.table({"a": components[roots[is_merged]], "b": components[is_merged]})


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows by ``text``, returning each row's ``doc_id`` and ``class_id`` (the lowest id in its cluster).

    A text shorter than a shingle counts as one shingle, and long texts are never truncated. Empty and blank texts
    match only exact duplicates, and a null text matches nothing. A row with a null id gets the cluster of an exact
    duplicate if there is one, otherwise null. Rows with the same id are assumed to be duplicates. Empty input gives
    empty output, and other columns are ignored.
    """
    docs = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    digest = coalesce(unhex(sha2("text", 256)), concat_ws("", "doc_id").cast("binary"))
    buckets = make_text_udf(config.buckets, "array<bigint>")("text")
    sketches = materialize_table(
        docs.select("doc_id", digest.alias("digest"), buckets.alias("buckets"))
    )
    distinct_sketches = materialize_table(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    clusters = distinct_sketches.join(
        _cluster_distinct_texts(distinct_sketches, docs, config), "doc_id", "left"
    )
    is_singleton = isnull("class_id") & (col("copies") == 1)
    cluster_lookup = clusters.filter(~is_singleton).select(
        "digest", coalesce("class_id", "doc_id").alias("class_id")
    )
    labelled = adaptive_lookup(
        sketches.drop("buckets"), materialize_table(cluster_lookup), "digest", "doc_id"
    )
    return labelled.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, unchanged. Rows with a null id are deduplicated by text.

    Rows are filtered within their partitions. Only rows with a null or duplicate id are shuffled for deduplication.
    """
    is_duplicate = col("is_surplus")
    doc_id = col("doc_id")
    duplicate_flag = coalesce(bool_or(doc_id != col("class_id")), lit(False)).alias(
        "is_surplus"
    )
    ids = (
        cluster_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(duplicate_flag, count("*").alias("rows"))
    )
    ids = materialize_table(ids.filter(is_duplicate | (col("rows") > 1)))

    flag_col = get_unused_column_name(docs, "is_listed")
    deduped = (
        KeySet.of(ids.select("doc_id"))
        .mark(docs, ["doc_id"], flag_col)
        .filter(~col(flag_col))
        .drop(flag_col)
    )
    if (repeated_ids := ids.filter(~is_duplicate).select("doc_id")).isEmpty():
        return deduped
    repeated_rows = (
        KeySet.of(repeated_ids)
        .mark(docs, ["doc_id"], flag_col)
        .filter(col(flag_col) | doc_id.isNull())
    )
    return deduped.filter(doc_id.isNotNull()).union(
        repeated_rows.drop(flag_col).dropDuplicates(["doc_id", "text"])
    )


def _cluster_distinct_texts(
    distinct_sketches: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each distinct text that shares an LSH bucket with another."""
    members = materialize_table(_find_shared_buckets(distinct_sketches))
    ids = broadcast_if_small(materialize_table(members.select("doc_id").distinct()))
    texts = materialize_table(
        docs.join(ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    checked_pairs = _verify_candidate_pairs(members, texts, config)
    unresolved = materialize_table(
        texts.join(_find_unresolved_docs(members, checked_pairs), "doc_id", "semi")
    )
    groups = materialize_table(_group_by_rare_shingles(unresolved, config))
    checked_pairs = checked_pairs.union(
        _verify_candidate_pairs(
            groups.join(checked_pairs, ["pivot", "doc_id"], "anti"), unresolved, config
        )
    )

    edges = checked_pairs.filter("linked").select(
        col("pivot").alias("a"), col("doc_id").alias("b")
    )
    clusters = materialize_table(
        label_components(texts.select("doc_id"), "doc_id", edges)
    )
    clusters = label_components(
        clusters,
        "component",
        _find_remaining_edges(groups, clusters, unresolved, config),
    )
    return join_group_summary(
        clusters, "component", "doc_id", F.min("doc_id").alias("class_id")
    ).drop("component")


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``pivot`` and the ``members`` count for buckets with multiple documents."""
    bucket_members = distinct_sketches.dropna(subset="doc_id").select(
        "doc_id", explode("buckets").alias("bucket")
    )
    aggs = F.min("doc_id").alias("pivot"), count("*").alias("members")
    return join_group_summary(
        bucket_members, "bucket", "doc_id", *aggs, having=col("members") > 1
    )


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``linked``, verifying each pair once even if it shares several buckets."""
    pairs = (
        members.select("pivot", col("doc_id").alias("member"))
        .filter(col("pivot") != col("member"))
        .distinct()
    )
    # Rename both columns in both joins so the plans match and Spark shuffles the texts by id only once.
    text_pairs = salted_lookup(
        pairs, texts.toDF("pivot", "pivot_text"), "pivot", "member"
    )
    text_pairs = text_pairs.join(texts.toDF("member", "member_text"), "member")
    is_match = make_text_udf(config.are_linked, "boolean")("pivot_text", "member_text")
    return materialize_table(
        text_pairs.select(
            "pivot", col("member").alias("doc_id"), is_match.alias("linked")
        )
    )


def _find_unresolved_docs(members: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Return the ids of documents in buckets that may contain an undetected match between non-pivot members."""
    checked = members.filter(col("members") > 2).join(
        checked_pairs, ["pivot", "doc_id"], "left"
    )
    resolved = bool_and("linked").alias("settled")
    return (
        join_group_summary(
            checked, "bucket", "doc_id", resolved, having=~col("settled")
        )
        .select("doc_id")
        .distinct()
    )


def _group_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``pivot`` and ``doc_id`` rows, using prefix filtering so that any two matching texts share a pivot.

    Texts are split into overlapping size tiers, and each tier orders its shingles rarest first. The overlap of two
    texts cannot exceed either one's suffix starting at their first common shingle, which bounds the size of the
    texts that can match at that shingle. ``has_company`` flags texts that may match a member other than the pivot.
    """
    size, suffix_length = col("size"), col("left")
    tiers = sequence(
        *(
            floor(log(TIER_RATIO, bound))
            for bound in (size, size / config.threshold + 1)
        )
    )
    postings = (
        texts.select(
            "doc_id",
            make_text_udf(config.shingles, "array<bigint>")("text").alias("shingles"),
        )
        .select(
            "doc_id",
            F.size("shingles").alias("size"),
            explode_outer("shingles").alias("shingle"),
        )
        .withColumn("tier", explode(tiers))
        .withColumn("shingle", xxhash64("tier", "shingle"))
    )
    shared = join_group_summary(
        postings,
        "shingle",
        "doc_id",
        count("*").alias("holders"),
        having=col("holders") > 1,
    )
    frequency_window = Window.partitionBy("doc_id", "tier").orderBy(
        desc("holders"), "shingle"
    )
    prefixes = shared.withColumn("left", row_number().over(frequency_window))
    prefixes = prefixes.filter(
        suffix_length + ROUNDING_TOLERANCE >= config.threshold * size
    )

    pivot = max_by("doc_id", struct(suffix_length / size, -col("doc_id"))).alias(
        "pivot"
    )
    aggs = pivot, F.min(size).alias("smallest"), count("*").alias("members")
    grouped = join_group_summary(
        prefixes, "shingle", "doc_id", *aggs, having=col("members") > 1
    )
    max_match_size = suffix_length * (1 + 1 / config.threshold) - size
    candidates = grouped.filter(max_match_size + ROUNDING_TOLERANCE >= col("smallest"))
    return candidates.groupBy("pivot", "doc_id").agg(
        (F.max("members") > 2).alias("has_company")
    )


def _find_remaining_edges(
    groups: DataFrame, clusters: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges (``a``, ``b``) between separate clusters that still share a pivot."""
    members = groups.filter(col("has_company") & (col("doc_id") != col("pivot")))
    labelled = adaptive_lookup(
        members.join(clusters, "doc_id"),
        clusters.toDF("pivot", "home"),
        "pivot",
        "doc_id",
    )
    # Each shingle accounts for at least two bytes of text.
    costs = texts.select(
        "doc_id", (octet_length("text") / 2 + TILE_ROW_COST).alias("cost")
    )
    in_other_cluster = col("component") != col("home")

    def count_blocks(cost: Column) -> Column:
        return least(ceil(F.sum(cost) / config.tile_shingles), count(cost))

    aggs = count_blocks(when(in_other_cluster, col("cost"))).alias(
        "lefts"
    ), count_blocks(col("cost")).alias("rights")
    unresolved = join_group_summary(
        labelled.join(costs, "doc_id"),
        "pivot",
        "doc_id",
        *aggs,
        having=col("lefts") > 0,
    )

    def assign_tiles(
        is_left: bool, block_count_col: str, other_block_count_col: str
    ) -> Column:
        def build_tile_struct(other_block: Column) -> Column:
            block = pmod(xxhash64("doc_id"), block_count_col)
            row, column = (block, other_block) if is_left else (other_block, block)
            return struct(
                row.alias("row"), column.alias("column"), lit(is_left).alias("is_left")
            )

        return transform(
            sequence(lit(0), col(other_block_count_col) - 1), build_tile_struct
        )

    right_tiles = assign_tiles(False, "rights", "lefts")
    tiles = when(
        in_other_cluster, concat(assign_tiles(True, "lefts", "rights"), right_tiles)
    ).otherwise(right_tiles)
    tiled = unresolved.join(texts, "doc_id").select(
        "pivot", "component", "text", inline(tiles)
    )
    return tiled.groupBy("pivot", "row", "column").applyInArrow(
        lambda tile: config.merging_links(tile), "a bigint, b bigint"
    )
