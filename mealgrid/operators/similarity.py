"""Find pairs of sites with similar menus, using the Jaccard similarity of their (date, dish) sets.

MinHash LSH banding (Broder, 1997) generates candidate pairs, so sites that only share a daily special
are rarely compared. The exact similarity is then computed for each candidate pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mealgrid.operators.ranking import add_row_number
from mealgrid.operators.skew import lookup_join, spread
from mealgrid.sources.storage import materialize

ITEM_KEYS = ["menu_date", "name"]

# A pair becomes a candidate with probability 1 - (1 - s^4)^64: 98.4% at s = 0.5, and 0.001% at s = 0.02.
NUM_BANDS = 64
HASHES_PER_BAND = 4

# Buckets with more sites than this are split into blocks, so their self-join runs in separate tasks.
BLOCK_SIZE = 256

WORD_BITS = 64


def find_similar_sites(
    dishes: DataFrame, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``site_a`` < ``site_b`` with ``similarity`` >= ``threshold`` and their ``shared`` dish count.

    ``dishes`` must be unique on ``site_id``, ``menu_date`` and ``name``. The banding is tuned for
    thresholds of 0.5 or higher; recall drops as similarity falls below that.
    """
    dishes = materialize(dishes)
    bitmaps = _build_bitmaps(dishes)

    def alias_bitmaps(suffix: str) -> DataFrame:
        return bitmaps.withColumnsRenamed(
            {"site_id": f"site_{suffix}", "bits": f"bits_{suffix}"}
        )

    overlaps = (
        spread(_find_candidate_pairs(dishes, threshold, block_size), ["site_a"])
        .join(alias_bitmaps("a"), "site_a")
        .join(alias_bitmaps("b"), ["site_b", "owner", "word"])
        .groupBy("site_a", "site_b", "both_sizes")
        .agg(F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b")))).alias("shared"))
    )
    similarity = col("shared") / (col("both_sizes") - col("shared"))
    pairs = overlaps.select(
        "site_a", "site_b", "shared", similarity.alias("similarity")
    )
    return pairs.filter(col("similarity") >= threshold)


def _find_candidate_pairs(
    dishes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    hashed = dishes.select("site_id", xxhash64(*ITEM_KEYS).alias("item"))
    min_hashes = [
        F.min(xxhash64("item", col("band") * HASHES_PER_BAND + i))
        for i in range(HASHES_PER_BAND)
    ]
    signatures = materialize(
        hashed.withColumn("band", explode(sequence(lit(0), lit(NUM_BANDS - 1))))
        .groupBy("site_id", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"), count("*").alias("size"))
    )
    buckets = signatures.groupBy("bucket").count().filter(col("count") > 1)
    bucket_members = lookup_join(signatures, buckets, ["bucket"])

    num_blocks = ceil(col("count") / block_size)
    assigned_block = pmod(xxhash64("site_id"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        sites = bucket_members.select("bucket", block.alias("block"), "site_id", "size")
        return spread(
            sites.toDF("bucket", "block", f"site_{suffix}", f"size_{suffix}"),
            ["bucket", "block"],
        )

    passes_size_filter = (
        least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    )
    pairs = build_join_side("a", assigned_block).join(
        build_join_side("b", all_blocks), ["bucket", "block"]
    )
    pairs = pairs.filter((col("site_a") < col("site_b")) & passes_size_filter)
    return pairs.select(
        "site_a", "site_b", (col("size_a") + col("size_b")).alias("both_sizes")
    ).distinct()


def _build_bitmaps(dishes: DataFrame) -> DataFrame:
    """Encode each site's dishes as a sparse bitmap of 64-bit words, excluding dishes unique to one site.

    Dishes are indexed per ``owner``, the lowest site ID that offers them. This packs a kitchen's dishes
    into the same few words, so comparing two sites joins dozens of rows instead of hundreds.
    """
    item_stats = dishes.groupBy(*ITEM_KEYS).agg(
        F.min("site_id").alias("owner"), count("*").alias("sites")
    )
    indexed = add_row_number(item_stats.filter(col("sites") > 1), ["owner"], ITEM_KEYS)
    word = floor(col("position") / WORD_BITS).alias("word")
    mask = expr(f"shiftleft(1L, int(position % {WORD_BITS}))")
    return (
        lookup_join(dishes, indexed, ITEM_KEYS)
        .groupBy("site_id", "owner", word)
        .agg(bit_or(mask).alias("bits"))
    )
