"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with complete epochs first. For the remainder, each document gets an
exponentially distributed key divided by its quality weight, and the documents with the lowest keys are
sampled once more until their sizes fill it. Counting a document's copies therefore needs only its source's
epoch count and cutoff key, so texts are never sorted and, with few sources, are not shuffled either.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mealgrid.llm.frames import adaptive_lookup, get_unused_column_name
from mealgrid.operators.ranking import add_row_number
from mealgrid.sources.storage import materialize_table

# Sizes are aggregated in bins of log(key). For any weights, a bin's expected share of a source is under 0.04%.
BINS_PER_LOG_UNIT = 1024
LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plain_text_score(text: Column | str) -> Column:
    """Compute a heuristic quality weight: 1 for plain prose, and 0.5 when one byte in 20 is a symbol."""
    symbol_count = regexp_count(text, lit(r"[!#$%&*+<=>@\\^_|~]"))
    return 1 / (1 + 20 * coalesce(try_divide(symbol_count, octet_length(text)), lit(0)))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = materialize_table(docs.select("source").distinct()).withColumn(
        "everything", lit(0)
    )
    ranked_sources = add_row_number(
        sources, ["everything"], [col("source").asc_nulls_last()]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def count_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add a struct column ``name`` with the source's ``source_size`` and ``target``, and the row's ``copies`` count.

    ``docs`` must have ``doc_id`` and ``source``; ``weights`` must have ``source`` and ``weight``. The total budget
    is ``volume`` times the size of all documents. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed. Documents are never split, so a source deviates from its target by at most
    half a document.

    A null source is treated as its own source, and sources without a positive weight are not sampled. A null size
    counts as 0. Documents with null, NaN or non-positive quality rank last. Rows with the same id, size and quality
    get the same sampling key and are selected or skipped together. Empty input yields empty output. An existing
    column ``name`` is replaced.
    """
    join_key_col = get_unused_column_name(docs, "source")
    plan_col = get_unused_column_name(docs, "plan")
    size = coalesce(size.cast("bigint"), lit(0))
    sampling_key = _sampling_key(xxhash64(lit(seed), "doc_id", size), quality)
    doc_keys = materialize_table(
        docs.select(
            _source_key().alias("source"), sampling_key.alias("key"), size.alias("size")
        )
    )

    source_weights = weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        materialize_table(source_sizes.join(source_weights, "source", "left")),
        volume,
        max_epochs,
    )
    plans = targets.join(_compute_cutoffs(doc_keys, targets), "source", "left").select(
        col("source").alias(join_key_col),
        struct("source_size", "target", "epochs", "cutoff").alias(plan_col),
    )

    plan = col(plan_col)
    copies = plan.epochs + when(sampling_key <= plan.cutoff, 1).otherwise(0)
    mix_struct = struct(
        plan.source_size.alias("source_size"),
        plan.target.alias("target"),
        copies.alias("copies"),
    )
    docs_with_plan = adaptive_lookup(
        docs.withColumn(join_key_col, _source_key()),
        materialize_table(plans),
        join_key_col,
        "doc_id",
    )
    return docs_with_plan.withColumn(name, mix_struct).drop(join_key_col, plan_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, quality: Column, **options
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated the number of times given by :func:`count_copies`."""
    mix_col = get_unused_column_name(docs, "mix")
    docs_with_counts = count_copies(
        docs, weights, size, quality, name=mix_col, **options
    )
    return docs_with_counts.withColumn(
        mix_col, explode(array_repeat(lit(0), col(mix_col).copies.cast("int")))
    ).drop(mix_col)


def _source_key() -> Column:
    """Encode ``source`` as a non-null string join key, so that the null source joins like any other."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_key(doc_hash: Column, quality: Column) -> Column:
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(LEAST_QUALITY))
    return -log(uniform) / least(weight, lit(MOST_QUALITY))


def _allocate_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until uncapped sources absorb the remaining budget."""
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_target = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (volume * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level

    target = least(weight * level, max_target)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )


def _compute_cutoffs(doc_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's highest sampling key whose document fits at least halfway within the remainder.

    Prefix sums are computed over a source's bins first, and then over the keys of the boundary bin in which the
    remainder runs out. This avoids sorting a whole source in one task.
    """

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    binned_keys = doc_keys.withColumn("bin", floor(log("key") * BINS_PER_LOG_UNIT))
    candidate_bins = (
        binned_keys.groupBy("source", "bin")
        .agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .join(targets.select("source", "remainder"), "source")
        .withColumn("room", col("remainder") - sum_preceding_sizes("bin"))
        .filter(col("room") > 0)
    )
    fits_budget = col("size") <= col("room")
    boundary_keys = (
        binned_keys.join(
            candidate_bins.filter(~fits_budget).select("source", "bin", "room"),
            ["source", "bin"],
        )
        .groupBy("source", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("midpoint", sum_preceding_sizes("key") + col("size") / 2)
        .filter(col("midpoint") <= col("room"))
    )
    selected_keys = (
        candidate_bins.filter(fits_budget)
        .select("source", "key")
        .union(boundary_keys.select("source", "key"))
    )
    return selected_keys.groupBy("source").agg(F.max("key").alias("cutoff"))
