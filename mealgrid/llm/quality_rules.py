"""Rule-based quality filtering for documents and, through their failure rates, for hosts.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes), so a host is not
blocked or trusted based on only a few documents. The host's classification determines how its documents are filtered:

``blocked``  the failure rate is confidently high. All documents are dropped, including those that pass every rule.
``trusted``  the failure rate is confidently low. Documents are dropped only if they fail a fatal rule.
``watched``  any other host. Documents are dropped if they fail any rule.

Only built-in DataFrame functions are used. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    avg,
    bool_or,
    broadcast,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from mealgrid.functions.arrays import get_matching_labels
from mealgrid.llm.frames import adaptive_lookup, get_unused_column_name
from mealgrid.llm.text_measures import compute_text_metrics
from mealgrid.operators.membership import KeySet
from mealgrid.sources.storage import materialize_table

# Aggregate pseudo-rule: a document fails it if it fails any rule.
ANY_RULE = "any_rule"
# Minimum and maximum prior strength, as an effective sample size in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class Rule:
    """A quality check. ``fails`` is a SQL predicate over the fields of ``text_measures.compute_text_metrics``.

    A host is blocked if its failure rate exceeds ``host_limit``. A ``fatal`` rule applies even to trusted hosts.
    """

    name: str
    fails: str
    host_limit: float
    fatal: bool = False


# The symbol, line and word length thresholds are standard for web text (Rae et al., 2021).
RULES = (
    Rule("too_short", "n_words < 20", host_limit=0.5, fatal=True),
    Rule(
        "repeated_words",
        "100 * n_repeat_words > 30 * n_words",
        host_limit=0.3,
        fatal=True,
    ),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines", host_limit=0.3),
    Rule("symbols", "10 * n_symbols > n_words", host_limit=0.3),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        host_limit=0.5,
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the overall failure rate thresholds for blocking or trusting a host.

    A rate must cross a threshold by more than ``deviations`` posterior standard deviations to count.
    """

    rules: Sequence[Rule] = RULES
    block_above: float = 0.5
    trust_below: float = 0.02
    deviations: float = 2.0


def evaluate_documents(
    docs: DataFrame, host: Column, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate each row of ``doc_id`` and ``text``, returning its id, ``host``, full-text metrics and:

    ``failed_rules``   the names of the rules it fails
    ``fatal_failure``  whether any failed rule is fatal
    ``host_rate``, ``host_verdict``, ``host_faults``   see :func:`classify_hosts`
    ``kept``           whether it passes the filter

    ``host`` is any expression identifying a document's origin, such as a source name or registered domain. A document
    with a null host is excluded from host statistics and treated as ``watched``. A null text is treated as empty, and
    is therefore too short. Task memory scales with the longest text. Duplicate rows are each counted and returned.
    Empty input gives empty output, and other columns are ignored.
    """
    metrics = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        inline(array(compute_text_metrics("text"))),
    )
    failed_rules = get_matching_labels(
        {rule.name: expr(rule.fails) for rule in policy.rules}
    )
    rule_results = materialize_table(metrics).withColumn("failed_rules", failed_rules)
    hosts = materialize_table(
        classify_hosts(compute_host_failure_rates(rule_results, policy.rules), policy)
    )

    fatal_rules = array(*(lit(rule.name) for rule in policy.rules if rule.fatal)).cast(
        "array<string>"
    )
    evaluated = adaptive_lookup(rule_results, hosts, "host", "doc_id").fillna(
        {"host_verdict": "watched"}
    )
    evaluated = evaluated.withColumn(
        "fatal_failure", arrays_overlap("failed_rules", fatal_rules)
    )
    status = F.col("host_verdict")
    is_valid = (status == "trusted") & ~F.col("fatal_failure") | (
        status == "watched"
    ) & (size("failed_rules") == 0)
    return evaluated.select(
        *rule_results.columns,
        "fatal_failure",
        *hosts.drop("host").columns,
        is_valid.alias("kept")
    )


def filter_by_quality_rules(
    docs: DataFrame, host: Column, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, with all columns unchanged.

    Rows with the same host and text get the same result, so they are keyed by a 128-bit hash of both and need no id.
    Rows are filtered within their partitions. Null and empty texts are dropped, long texts are never truncated,
    duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    *key_cols, flag_col = (
        get_unused_column_name(docs, hint) for hint in ("high", "low", "is_dropped")
    )
    hash_inputs = host.isNull(), host.cast("string"), "text"
    keyed = docs.withColumns(
        {name: xxhash64(lit(seed), *hash_inputs) for seed, name in enumerate(key_cols)}
    )
    rule_input = keyed.select(
        struct(*key_cols).alias("doc_id"), "text", host.alias("host")
    )
    rejected = (
        evaluate_documents(rule_input, F.col("host"), policy)
        .filter(~F.col("kept"))
        .select("doc_id.*")
        .distinct()
    )
    return (
        KeySet.of(rejected)
        .mark(keyed, key_cols, flag_col)
        .filter(~F.col(flag_col))
        .drop(*key_cols, flag_col)
    )


def compute_host_failure_rates(
    rule_results: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Aggregate rows of ``host`` and ``failed_rules`` to one row per host and ``rule``, including ``ANY_RULE``.

    Each row has ``documents`` and ``failures`` counts, and the posterior mean ``rate`` and standard ``deviation``.
    """
    predicates = {
        rule.name: array_contains("failed_rules", rule.name) for rule in rules
    }
    predicates[ANY_RULE] = size("failed_rules") > 0
    by_rule = create_map(
        *(
            col
            for name, fails in predicates.items()
            for col in (lit(name), count_if(fails))
        )
    )
    hosts = (
        rule_results.dropna(subset="host")
        .groupBy("host")
        .agg(count("*").alias("documents"), by_rule.alias("by_rule"))
    )
    counts = materialize_table(
        hosts.select("host", "documents", explode("by_rule").alias("rule", "failures"))
    )

    posterior_strength = F.col("documents") + F.col("prior_strength")
    rate = (
        F.col("failures") + F.col("prior_mean") * F.col("prior_strength")
    ) / posterior_strength
    stddev = sqrt(greatest(rate * (1 - rate), lit(0.0)) / (posterior_strength + 1))
    # Safe to broadcast: there is one prior per rule, regardless of the number of hosts.
    counts_with_priors = counts.join(broadcast(fit_beta_priors(counts)), "rule")
    return counts_with_priors.select(
        *counts.columns, rate.alias("rate"), stddev.alias("deviation")
    )


def fit_beta_priors(counts: DataFrame) -> DataFrame:
    """Fit ``prior_mean`` and ``prior_strength`` for each ``rule`` from per-host counts by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. The strength is derived from the
    overdispersion of the host rates. It is capped at the total document count, and falls back to the minimum
    when it cannot be estimated, such as with a single host.
    """
    rate, (min_strength, max_strength) = (
        F.col("failures") / F.col("documents"),
        PRIOR_STRENGTHS,
    )
    mean = avg(rate)
    sampling_noise = avg(1 / F.col("documents"))
    correlation = try_divide(
        try_divide(var_samp(rate), mean * (1 - mean)) - sampling_noise,
        1 - sampling_noise,
    )
    estimate = (
        when(correlation > 0, 1 / correlation - 1)
        .when(correlation <= 0, max_strength)
        .otherwise(min_strength)
    )
    strength = greatest(
        least(estimate, lit(max_strength), F.sum("documents")), lit(min_strength)
    )
    return counts.groupBy("rule").agg(
        mean.alias("prior_mean"), strength.alias("prior_strength")
    )


def classify_hosts(
    rates: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Classify hosts from the output of :func:`compute_host_failure_rates`, returning one row per ``host``.

    ``host_rate``     the smoothed fraction of its documents that fail any rule
    ``host_verdict``  ``blocked``, ``trusted`` or ``watched``; threshold comparisons are strict
    ``host_faults``   the rules that caused it to be blocked, sorted by name
    """
    thresholds = {rule.name: rule.host_limit for rule in policy.rules} | {
        ANY_RULE: policy.block_above
    }
    threshold = create_map(
        *(lit(value) for entry in thresholds.items() for value in entry)
    )[F.col("rule")]
    rate = F.col("rate")
    margin = policy.deviations * F.col("deviation")
    is_overall = F.col("rule") == ANY_RULE

    violations = sort_array(
        collect_list(when(rate - margin > threshold, F.col("rule")))
    )
    is_trusted = bool_or(is_overall & (rate + margin < policy.trust_below))
    status = (
        when(size(violations) > 0, "blocked")
        .when(is_trusted, "trusted")
        .otherwise("watched")
    )
    return rates.groupBy("host").agg(
        F.max(when(is_overall, rate)).alias("host_rate"),
        status.alias("host_verdict"),
        violations.alias("host_faults"),
    )
