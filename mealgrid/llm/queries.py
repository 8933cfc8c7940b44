"""Jobs that run each operator with its production settings on the full tables in a data directory.

``documents``   doc_id, text, source      ``labels``         doc_id, quality, toxic
``pages``       page_id, url, html        ``benchmark``      item_id, text
``embeddings``  vec_id, embedding         ``conversations``  conv_id, turn, role, text
"""

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    crc32,
    explode_outer,
    inline_outer,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    struct,
    to_json,
    try_sum,
    when,
    xxhash64,
)

from mealgrid.llm import mixing
from mealgrid.llm.chat import digest_windows, format_windows
from mealgrid.llm.decontamination import mark_contamination
from mealgrid.llm.frames import adaptive_lookup, read_table
from mealgrid.llm.html_extraction import extract_main_text
from mealgrid.llm.licenses import scan_licenses
from mealgrid.llm.near_duplicates import cluster_near_duplicates
from mealgrid.llm.periodic_runs import MIN_WORDS, summarize_runs
from mealgrid.llm.quality import QualityModel, train_classifier
from mealgrid.llm.quality_rules import evaluate_documents
from mealgrid.llm.sharding import assign_shards
from mealgrid.llm.top_k import quantize, top_k_search
from mealgrid.llm.url_filter import compute_host_reputation, evaluate_urls
from mealgrid.llm.urls import read_suffix_list
from mealgrid.llm.vector_codes import train_codebooks
from mealgrid.operators.membership import KeySet
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import materialize_table

QUALITY_THRESHOLD = 0.7
SHARDS = 24
# A stored record consists of its text plus an id of this many bytes.
ID_BYTES = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_LIMITS = {"volume": 1.5, "max_epochs": 2}
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_kept", col("doc_id").eqNullSafe(col("class_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document for quality. Labels for a quarter of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Build a manifest of each document's shard and slot, with a size and checksum for readers to verify.

    Shards are balanced by row count, as recorded in ``law``, and identical texts are co-located. Assignment therefore
    depends on the other documents, and ``grown_shard``, the shard derived from the id alone, is null.
    Texts are never truncated, and a null text has the size and checksum of an empty one.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + ID_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    assigned = assign_shards(materialize_table(records), shards, group="text_hash")
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    outcome_table: str | None = None,
    suffix_list: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using the static rules, falling back to host reputation from labelled pages.

    ``outcome_table`` names a table of ``url`` and ``is_bad``. If omitted, each page's main text is extracted and
    matched to the labelled documents. ``suffix_list`` is the path to a copy of the Public Suffix List.
    """
    load = partial(read_table, spark, data_dir)
    pages = load("pages")
    outcomes = (
        load(outcome_table)
        if outcome_table
        else label_pages(pages, load("documents"), load("labels"))
    )
    suffixes = read_suffix_list(spark, suffix_list) if suffix_list else None
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_urls(
        pages, rules, compute_host_reputation(pages, outcomes, suffixes=suffixes)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the benchmark items matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window_words=window_words
    )
    n_hit = aggregate(
        "overlap.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return marked.select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        size("overlap.item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, along with its source's size and target."""
    metrics = mixing.word_count("text").alias("size"), mixing.plain_text_score(
        "text"
    ).alias("quality")
    docs = materialize_table(
        read_table(spark, data_dir, "documents").select("doc_id", "source", *metrics)
    )
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    copy_counts = mixing.count_copies(
        docs, weights, col("size"), col("quality"), **MIX_LIMITS
    )
    sampled_words = (col("size") * col("mix.copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "mix.source_size", "mix.target", sampled_words, "source"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with coverage and span, or one row of nulls if there are none."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = scan_licenses(docs).select("doc_id", inline_outer("licenses"))
    return findings.withColumnsRenamed({"start": "span_start", "end": "span_end"})


def chat_windows(
    spark: SparkSession, data_dir: str, *, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format each conversation as training windows of at most ``budget`` tokens, with loss masks."""
    return format_windows(
        read_table(spark, data_dir, "conversations"), budget=budget, history=history
    )


def conversation_digests(
    spark: SparkSession, data_dir: str, *, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text its loss masks cover."""
    return digest_windows(chat_windows(spark, data_dir, budget=budget, history=history))


def compressed_vectors(
    spark: SparkSession, data_dir: str, *, parts: int = 4, passes: int = 4
) -> DataFrame:
    """Compress each embedding to one hex-encoded byte per part, and report squared error per vector and per label.

    Components are first floored to multiples of 1/1024. Vectors that are null or have null or non-finite components
    are dropped. Null labels form one group, and an error that exceeds 63 bits is null. ``codebooks_sha256`` is the
    digest of all codebook components, joined by commas, and identifies which codes are comparable.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = materialize_table(
        embeddings.select(
            "vec_id", "label", quantize("embedding", 1024).alias("vector")
        )
    )
    codebooks = train_codebooks(vectors, parts=parts, passes=passes)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()

    # Serialize the label as JSON to get a null-safe join key.
    label_key = to_json(struct("label")).alias("label")
    packed = codebooks.encode("vector").alias("packed")
    encoded = vectors.dropna(subset="vector").select("vec_id", label_key, packed)
    encoded = materialize_table(encoded.select("vec_id", "label", "packed.*"))
    total = when(count("error") == count("*"), try_sum("error")).alias("label_error")
    return adaptive_lookup(
        encoded,
        materialize_table(encoded.groupBy("label").agg(total)),
        "label",
        "vec_id",
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop each document based on the quality rules and its host's failure rate, using source as the host."""
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents"), col("source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = [
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_verdict",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        col("fatal_failure").alias("base_failed"),
        "kept",
        *reason_cols
    )


def run_summaries(
    spark: SparkSession, data_dir: str, *, min_words: int = MIN_WORDS
) -> DataFrame:
    """Summarize each document's runs of consecutively repeated text: run count, longest run and digests."""
    return summarize_runs(read_table(spark, data_dir, "documents"), min_words=min_words)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on the labelled documents, excluding the holdout set."""
    return train_classifier(docs, labels.filter(~_is_held_out()))


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for pages whose main text, with or without its title, matches a labelled document.

    A page is bad if any duplicate of that document is labelled as toxic or low quality.
    """

    def fingerprint(text: Column | str) -> Column:
        return xxhash64(regexp_replace(text, r"(?U)\s+", ""))

    verdicts = labels.select(
        "doc_id", ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    )
    labelled = KeySet.of(labels.select("doc_id").distinct()).filter(
        docs.select("doc_id", "text"), ["doc_id"]
    )
    hashed = labelled.filter(col("text").rlike(r"(?U)\S")).select(
        "doc_id", fingerprint("text").alias("content")
    )
    lookup = materialize_table(
        hashed.join(verdicts, "doc_id")
        .groupBy("content")
        .agg(F.max("is_bad").alias("is_bad"))
    )

    body = array_join(F.slice("blocks", 2, size("blocks")), " ")
    content_hashes = explode_outer(array(fingerprint("text"), fingerprint(body))).alias(
        "content"
    )
    articles = materialize_table(
        extract_main_text(pages).select("page_id", "url", content_hashes)
    )
    return (
        adaptive_lookup(articles, lookup, "content", "page_id")
        .filter(col("is_bad").isNotNull())
        .select("url", "is_bad")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
