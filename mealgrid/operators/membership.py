"""Membership tests against key sets of any size, without shuffling the input rows.

Small key sets are broadcast. Larger ones use a Bloom filter *cascade* (Larisch et al., IEEE S&P 2017). The first filter
contains the member keys, the second contains the first's false positives among the input keys, and the third contains
the member keys that pass the second. Once no false positives remain, the number of filters a row passes determines
membership exactly. The cascade is built from the key columns alone, so wide rows are scanned once, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from mealgrid.operators.skew import materialize_if_small, lookup_join
from mealgrid.sources.storage import materialize_table

# Maximum number of 64-byte blocks in the first filter. The default handles about 50 million keys among a billion.
FILTER_BLOCKS_SETTING = "spark.mealgrid.filterBlocks"
FILTER_BLOCKS = 2**20
# Each filter's size is the first filter's size divided by this factor.
FILTER_DIVISORS = (1, 4, 16)
BLOCK_WORDS = [f"_word{i}" for i in range(8)]


@dataclass(frozen=True)
class KeySet:
    """A table of fixed-width columns, materialized in the query plan if ``is_few`` and in shared storage otherwise."""

    keys: DataFrame
    is_few: bool

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Check the size of ``keys`` and materialize them. Triggers a Spark job."""
        local_keys = materialize_if_small(keys)
        return (
            cls(materialize_table(keys), False)
            if local_keys is None
            else cls(local_keys, True)
        )

    def filter(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key is in the set, as determined by :meth:`mark`."""
        return (
            self.mark(df, columns, "_is_listed").filter("_is_listed").drop("_is_listed")
        )

    def mark(self, df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add ``output_col``, flagging rows whose ``columns`` match a key. The set must be unique on ``columns``.

        Nulls never match. If the keys exceed the filters' capacity, the rows that pass every filter are scanned
        again and resolved with a regular shuffle join.
        """
        join_keys = [f"_key{i}" for i in range(len(columns))]
        cast_cols = (
            col(column).try_cast(df.schema[column].dataType) for column in columns
        )
        members = self.keys.select(*cast_cols).toDF(*join_keys).dropna()
        flagged_members = members.withColumn("_is_listed", lit(True))
        is_member = isnotnull("_is_listed")
        # Temporarily alias the input columns by position to avoid collisions with internal column names.
        input_aliases = [f"_own{i}" for i in range(len(df.columns))]
        keyed = df.select("*", *columns).toDF(*input_aliases, *join_keys)

        def select_with_flag(source: DataFrame, flag: Column) -> DataFrame:
            return source.select(*input_aliases, flag).toDF(*df.columns, output_col)

        if self.is_few:
            return select_with_flag(
                keyed.join(broadcast(flagged_members), join_keys, "left"), is_member
            )

        filters, is_exact = _build_filter_cascade(members, keyed.select(*join_keys))
        probed = keyed.withColumn("_passed", lit(0))
        num_passed = col("_passed")
        for level, bloom in enumerate(filters):
            probed = bloom.probe(probed).withColumn(
                "_passed",
                num_passed + ((num_passed == level) & col("_hit")).cast("int"),
            )
        if is_exact:
            return select_with_flag(probed, num_passed % 2 == 1)
        joined = lookup_join(
            probed.filter(num_passed == len(filters)),
            flagged_members,
            join_keys,
            "left",
        )
        return select_with_flag(
            probed.filter(num_passed < len(filters)), num_passed % 2 == 1
        ).union(select_with_flag(joined, is_member))


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter with one row per block. A key sets one bit in each word of one of ``size`` blocks.

    Empty blocks are not stored, so a filter with few keys stays small and no filter exceeds ``size`` rows.
    """

    columns: Sequence[str]
    size: int
    seed: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, size: int, seed: int) -> "BloomFilter":
        """Build a filter from all rows of ``keys``. Different seeds produce independent false positives."""
        block_id, bit_masks = _hash_to_block_bits(keys.columns, size, seed)
        word_aggs = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
        return cls(
            keys.columns,
            size,
            seed,
            materialize_table(keys.groupBy(block_id.alias("_block")).agg(*word_aggs)),
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``_hit``, which is true for every key in the filter and for occasional false positives."""
        block_id, bit_masks = _hash_to_block_bits(self.columns, self.size, self.seed)
        is_hit = least(
            *(col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
        ).eqNullSafe(True)
        joined = df.join(broadcast(self.blocks), block_id == col("_block"), "left")
        return joined.withColumn("_hit", is_hit).drop("_block", *BLOCK_WORDS)


def _build_filter_cascade(
    members: DataFrame, candidates: DataFrame
) -> tuple[list[BloomFilter], bool]:
    """Return filters alternating between member and non-member keys, and whether the last has no false positives."""
    num_blocks = int(
        members.sparkSession.conf.get(FILTER_BLOCKS_SETTING, str(FILTER_BLOCKS))
    )
    filters = []
    filter_keys = members
    probe_keys = candidates
    for seed, divisor in enumerate(FILTER_DIVISORS):
        filters.append(BloomFilter.of(filter_keys, max(num_blocks // divisor, 1), seed))
        hits = (
            filters[-1]
            .probe(probe_keys)
            .filter("_hit")
            .select(*members.columns)
            .distinct()
        )
        false_positives = materialize_table(
            hits.join(filter_keys, members.columns, "left_anti")
        )
        if false_positives.isEmpty():
            return filters, True
        filter_keys, probe_keys = false_positives, filter_keys
    return filters, False


def _hash_to_block_bits(
    columns: Sequence[str], size: int, seed: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block ID and its bit mask for each word. Each mask uses six bits of a single hash."""
    block_hash, bits_hash = (
        xxhash64(lit(salt), *columns) for salt in (2 * seed, 2 * seed + 1)
    )
    bit_offsets = (
        shiftright(bits_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(BLOCK_WORDS))
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return pmod(block_hash, lit(size)), dict(zip(BLOCK_WORDS, bit_masks, strict=True))
