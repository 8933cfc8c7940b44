"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Reputation is a host's rate of bad pages, estimated by empirical Bayes. The rate of a host with few labelled
pages is noisy, so it is shrunk towards that of its registered domain, the domain's towards its
suffix's, and the suffix's towards the global rate. Each step is a beta-binomial model whose prior strength is
fitted from how similar the rates at that level are. A host is blocked only if the lower bound of its
posterior exceeds the threshold, so neither a single bad page nor a lack of data blocks a site.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    when,
)

from mealgrid.llm.frames import adaptive_lookup
from mealgrid.llm.urls import add_domains, last_labels, url_host, url_path
from mealgrid.operators.skew import broadcast_if_small, lookup_join
from mealgrid.sources.storage import materialize_table

LEVELS = ("suffix", "domain", "host")
# Bounds on prior strength, as page pseudo-counts. The minimum is used when there is too little data to fit.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 200.0
# When fitting a prior, a member with this many pages gets about half the maximum weight.
HALF_WEIGHT_PAGES = 10


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    *,
    confidence: float = 0.9,
    suffixes: DataFrame | None = None
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and lower bound ``bad_bound`` for each ``host`` in the pages' ``url``.

    ``outcomes`` has ``url`` and the boolean ``is_bad``; each row is one observation, and nulls are ignored.
    The true rate exceeds the bound with the given ``confidence``. A host without outcomes falls back to its prior, and
    with no outcomes at all every rate is 0.5. ``suffixes`` is a table of public suffixes for ``add_domains``.
    """
    host = url_host("url").alias("host")
    observed = outcomes.filter(col("is_bad").isNotNull()).select(host, col("is_bad"))
    count_aggs = F.count("is_bad").alias("seen"), count_if("is_bad").alias("bad")
    hosts = (
        observed.unionByName(pages.select(host), allowMissingColumns=True)
        .groupBy("host")
        .agg(*count_aggs)
    )
    hosts = materialize_table(add_domains(hosts, suffixes))

    # Bottom-up pass: scale counts to their effective sample size so that one huge host cannot dominate its domain.
    tables, strengths = {"host": hosts}, {}
    for depth in (3, 2, 1):
        level = LEVELS[depth - 1]
        parents = LEVELS[: depth - 1]
        strength = strengths[level] = _fit_prior_strength(tables[level], parents)
        sample_weight = (strength + 1) / (strength + col("seen"))
        pooled = [
            F.sum(sample_weight * col(col_name)).alias(col_name)
            for col_name in ("seen", "bad")
        ]
        tables[parents[-1] if parents else "all"] = materialize_table(
            tables[level].groupBy(*parents).agg(*pooled)
        )

    # Top-down pass: each posterior mean becomes the prior mean of the child level.
    n_pages, n_bad = tables["all"].first()
    rates = tables["suffix"].withColumn(
        "prior", lit(((n_bad or 0) + 1) / ((n_pages or 0) + 2))
    )
    for level, child_level in zip(LEVELS, LEVELS[1:], strict=False):
        priors = materialize_table(
            rates.select(level, _posterior_mean(strengths[level]).alias("prior"))
        )
        rates = adaptive_lookup(tables[child_level], priors, level, child_level)

    rate = _posterior_mean(strengths["host"])
    weight = col("seen") + strengths["host"]
    posteriors = rates.withColumns(
        {"bad_rate": rate, "alpha": rate * weight, "beta": (1 - rate) * weight}
    )
    lower_bound = _beta_lower_bound(col("alpha"), col("beta"), confidence)
    return posteriors.select("host", "bad_rate", lower_bound.alias("bad_bound"))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: DataFrame,
    *,
    max_bad_rate: float = 0.5
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule``, ``verdict`` and reputation for each row of ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``, which is "allow" or "block". A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host,
    then to "block". If no rule matches, ``rule`` is null and a ``bad_bound`` above ``max_bad_rate`` blocks the URL.

    A URL that is null or has no ``://`` has an empty host and path, and URLs are never truncated. Rules containing
    nulls are ignored. Duplicate pages are preserved, any input may be empty, and other columns are
    ignored.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    hosts = materialize_table(parsed.select("host").distinct())
    host_lookup = hosts.join(_rules_by_host(hosts, rules), "host", "left").join(
        reputation.select("host", "bad_rate", "bad_bound"), "host", "left"
    )
    enriched = adaptive_lookup(
        parsed, materialize_table(host_lookup), "host", "page_id"
    )

    candidates = from_json(
        "rules", "array<struct<host: string, path: string, verdict: string>>"
    )
    matched_rule = get(
        F.filter(candidates, lambda rule: col("path").startswith(rule.path)), 0
    )
    reputation_verdict = when(col("bad_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return enriched.withColumn("rule", matched_rule).select(
        "page_id",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_bound",
    )


def _posterior_mean(strength: float) -> Column:
    return (col("bad") + strength * col("prior")) / (col("seen") + strength)


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Compute a lower quantile of the beta distribution using Paulson's cube-root approximation.

    The approximation requires parameters of at least 1/3. For smaller values, the bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1 / 3))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    odds = (
        alpha
        / beta
        * (margin / (mean_a * mean_b + z * sqrt(margin * var_b + mean_b**2 * var_a)))
        ** 3
    )
    return when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _fit_prior_strength(level_counts: DataFrame, parent_cols: Collection[str]) -> float:
    """Fit a level's prior strength by the method of moments, from the overdispersion of its members' rates."""
    n_pages = col("seen")
    rate = col("bad") / col("seen")
    weight = (n_pages - 1) / (n_pages + HALF_WEIGHT_PAGES)
    sampling_var = rate * (1 - rate) / (n_pages - 1)
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / F.sum(weight)

    def expected_sum_of_squares(variance: Column | int) -> Column:
        return F.sum(weight * variance) - F.sum(weight**2 * variance) / total_weight

    by_parent = level_counts.filter(n_pages >= 1.5).groupBy(*parent_cols)
    moments = by_parent.agg(
        (
            F.sum(weight * rate**2)
            - total_weight * mean**2
            - expected_sum_of_squares(sampling_var)
        ).alias("excess"),
        (mean * (1 - mean) * expected_sum_of_squares(1)).alias("scale"),
    )
    excess, scale = moments.agg(F.sum("excess"), F.sum("scale")).first()
    if (scale or 0) < 0.01:
        return LEAST_STRENGTH
    correlation = max(excess / scale, 1 / (MOST_STRENGTH + 1))
    # Round so that floating-point summation order does not affect the result.
    return round(max(1 / correlation - 1, LEAST_STRENGTH), 6)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains into a JSON array, in order of precedence."""
    labels = split("host", r"\.")
    valid_rules = rules.select("host", "path", "verdict").dropna().distinct()
    max_depth = valid_rules.agg(F.max(size(labels))).first()[0] or 1
    names = array_distinct(
        array(*(last_labels(labels, count + 1) for count in range(max_depth)))
    )

    sort_key = struct(
        -length(concat("rule.host", "rule.path")),
        -length("rule.host"),
        col("rule.verdict") != "block",
        "rule",
    )
    rules_by_name = valid_rules.select(col("host").alias("name"), "path", "verdict")
    host_names = hosts.select("host", explode(names).alias("name"))
    matches = lookup_join(host_names, broadcast_if_small(rules_by_name), ["name"])
    matches = matches.withColumn(
        "rule", struct(col("name").alias("host"), "path", "verdict")
    )
    return matches.groupBy("host").agg(
        to_json(sort_array(collect_list(sort_key)).rule).alias("rules")
    )
