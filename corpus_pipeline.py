"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and benchmark. Its output is materialized before the next stage starts, so losing an executor recomputes
at most part of one stage. Texts are processed in full and never truncated. Columns that a stage does not use
pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from mealgrid.llm import mixing
from mealgrid.llm.decontamination import drop_contaminated
from mealgrid.llm.frames import read_table
from mealgrid.llm.near_duplicates import drop_near_duplicates
from mealgrid.llm.quality import filter_by_quality_score
from mealgrid.llm.queries import (
    MIX_LIMITS,
    QUALITY_THRESHOLD,
    SHARDS,
    SOURCE_WEIGHTS,
    fit_quality_model,
)
from mealgrid.llm.sharding import assign_shards_per_copy
from mealgrid.sources.storage import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    The full text is scored, and null text is treated as empty. Duplicate rows are all kept or all dropped.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and collapse duplicate rows to one.

    Full texts are compared. Null texts are all kept, while empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    The full text is searched, and texts with no words are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Each document is emitted zero to two times.

    Texts are never truncated, and null text has zero words. Duplicate rows are counted separately and
    sampled the same number of times.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs,
        weights,
        mixing.word_count("text"),
        mixing.plain_text_score("text"),
        **MIX_LIMITS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Every row has equal weight regardless of its text. Copies of a document are assigned independently.
    """
    return assign_shards_per_copy(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Write the result with ``mealgrid.llm.sharding.write_shards``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
