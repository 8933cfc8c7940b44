"""Test URL parsing, rule precedence and Bayesian shrinkage. All hosts and outcomes are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from mealgrid.llm.queries import URL_RULES, label_pages, url_verdicts
from mealgrid.llm.url_filter import compute_host_reputation, evaluate_urls
from mealgrid.llm.urls import add_domains, domain_and_suffix, read_suffix_list
from mealgrid.sources.literals import create_literal_df
from tests.checks import collect_sorted_rows
from tests.llm.corpus import documents, with_extra_columns

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, host_counts, rules=()):
    """Evaluate ``urls`` given labelled page counts in the form ``{host: (bad, total)}``."""
    pages = with_extra_columns(
        create_literal_df(spark, enumerate(urls), "page_id bigint, url string"),
        "host",
        "rule",
        "verdict",
    )
    labelled_urls = [
        (f"http://{host}/{page}", page < bad)
        for host, (bad, total) in host_counts.items()
        for page in range(total)
    ]
    outcomes = create_literal_df(
        spark,
        [*labelled_urls, ("http://unlabelled.test", None)],
        "url string, is_bad boolean",
    )
    return evaluate_urls(
        pages,
        create_literal_df(spark, rules, RULE_SCHEMA),
        compute_host_reputation(pages, outcomes),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#a": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(
        spark, [*cases, *cases], {}, [*URL_RULES, *URL_RULES, (None, "/", "block")]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == [*cases.values()] * 2


def test_extracts_domains_and_suffixes(spark):
    cases = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("a.co.il", "a.co.il", "co.il"),
        ("localhost", "localhost", "localhost"),
        ("me@www.site.org.:8080", "site.org", "org"),
    ]
    hosts = create_literal_df(spark, [case[:1] for case in cases], "host string")
    assert (
        sorted(
            map(tuple, hosts.select("host", *domain_and_suffix(col("host"))).collect())
        )
        == cases
    )


def test_rule_length_ties_prefer_longer_host_then_block(setting):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/ab", "block"),
        ("org", "/", "allow"),
        ("org", "/", "block"),
    ]
    result_df = run_url_filter(
        setting[0],
        ["http://a.net/ab", *(f"http://{host}.org/" for host in "abc")],
        {},
        rules,
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [
        ("a.net/", "allow"),
        *[("org/", "block")] * 3,
    ]


def test_domain_extraction_applies_suffix_list_wildcards_and_exceptions(
    spark, tmp_path
):
    (tmp_path / "list.dat").write_text(
        "// a comment.\n\njp\nPages.Test\n*.kobe.jp\n!city.kobe.jp\n*.ck\n"
    )
    cases = [
        ("a.b.c.kobe.jp", "b.c.kobe.jp", "c.kobe.jp"),
        ("a.b.ck", "a.b.ck", "b.ck"),
        ("a.city.kobe.jp", "city.kobe.jp", "kobe.jp"),
        ("a.co.il", "co.il", "il"),
        ("me.pages.test:80", "me.pages.test", "pages.test"),
    ]
    hosts = create_literal_df(spark, [case[:1] for case in cases], "host string")
    assert (
        collect_sorted_rows(
            add_domains(hosts, read_suffix_list(spark, tmp_path / "list.dat"))
        )
        == cases
    )


def reference_posteriors(counts_by_key):
    """Compute each key's posterior mean and weight by hierarchical shrinkage of ``{(suffix, domain, host): (bad, total)}``."""
    if () in counts_by_key:
        bad, total = counts_by_key[()]
        return {(): ((bad + 1) / (total + 2), None)}
    counts_by_parent = defaultdict(list)
    excess_variance = 0
    scale = 0
    for key, counts in counts_by_key.items():
        counts_by_parent[key[:-1]].append(counts)
    for child_counts in counts_by_parent.values():
        bad, total = (
            np.array([counts for counts in child_counts if counts[1] >= 1.5])
            .reshape(-1, 2)
            .T
        )
        if len(total):
            rate = bad / total
            weight = (total - 1) / (total + 10)
            mean = np.average(rate, weights=weight)
            dof = weight * (1 - weight / weight.sum())
            excess_variance += weight @ (rate - mean) ** 2 - dof @ (
                rate * (1 - rate) / (total - 1)
            )
            scale += mean * (1 - mean) * dof.sum()
    prior_strength = max(1 / max(excess_variance / scale, 1 / 201) - 1, 2)

    def pool_counts(child_counts):
        return sum(
            np.array([bad, total]) * (prior_strength + 1) / (prior_strength + total)
            for bad, total in child_counts
        )

    priors = reference_posteriors(
        {
            key: pool_counts(child_counts)
            for key, child_counts in counts_by_parent.items()
        }
    )
    return {
        key: (
            (bad + prior_strength * priors[key[:-1]][0]) / (total + prior_strength),
            total + prior_strength,
        )
        for key, (bad, total) in counts_by_key.items()
    }


def test_job_matches_reference_hierarchical_shrinkage(spark, tmp_path):
    rng, host_counts = random.Random(3), {}
    for suffix, beta_params in [("org", (1, 5)), ("co.uk", (2, 2)), ("test", (5, 2))]:
        for domain in (f"d{i}.{suffix}" for i in range(12)):
            rate = rng.betavariate(*beta_params)
            for host in range(rng.randint(1, 5)):
                total, host_rate = rng.choice([0, 1, 5, 40]), rng.betavariate(
                    8 * rate, 8 * (1 - rate)
                )
                host_counts[suffix, domain, f"h{host}.{domain}"] = (
                    sum(rng.random() < host_rate for _ in range(total)),
                    total,
                )
    pages = [
        (page_id, f"http://{host}/") for page_id, (*_, host) in enumerate(host_counts)
    ]
    outcomes = [
        (f"http://{key[-1]}/", page < bad)
        for key, (bad, total) in host_counts.items()
        for page in range(total)
    ]
    create_literal_df(spark, pages, "page_id bigint, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    create_literal_df(spark, outcomes, "url string, is_bad boolean").write.parquet(
        str(tmp_path / "seen.parquet")
    )

    posteriors = reference_posteriors(host_counts)
    rows = (
        url_verdicts(spark, str(tmp_path), outcome_table="seen")
        .orderBy("page_id")
        .collect()
    )
    for row, (rate, weight) in zip(rows, posteriors.values(), strict=True):
        lower_bound = np.quantile(
            np.random.default_rng(0).beta(rate * weight, (1 - rate) * weight, 50_000),
            0.1,
        )
        assert row.bad_rate == pytest.approx(rate) and row.bad_bound == pytest.approx(
            lower_bound, abs=0.02
        )
        assert abs(lower_bound - 0.5) < 0.02 or row.verdict == (
            "block" if lower_bound > 0.5 else "allow"
        )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_host_rates_shrink_toward_domain_prior(setting):
    session, _ = setting
    host_counts = {
        f"h{host}.site{site}.test": (host % 3, 20)
        for site in range(12)
        for host in range(5)
    }
    host_counts |= {
        f"h{host}.farm{farm}.test": (18, 20) for farm in range(3) for host in range(8)
    }
    host_counts |= {
        "unlucky.site0.test": (2, 2),
        "rogue.site1.test": (290, 300),
        "honest.farm0.test": (3, 300),
    }
    expected = {
        "h0.farm1.test/": "block",
        "new.farm1.test/": "block",
        "new.farm1.test/vouched/": "allow",
        "honest.farm0.test/": "allow",
        "rogue.site1.test/": "block",
        "new.site1.test/": "allow",
        "unlucky.site0.test/": "allow",
        "unheard-of.invalid/": "allow",
    }
    result_df = run_url_filter(
        session,
        [f"http://{url}" for url in expected],
        host_counts,
        [("farm1.test", "/vouched/", "allow")],
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(result_df, "page_id", "verdict")
    ] == [*expected.values()]


def test_lower_bound_matches_posterior_quantile(spark):
    # With a single host, the prior has the minimum strength: a pseudo-count of two pages.
    rate, lower_bound = (
        run_url_filter(spark, ["http://a.test"], {"a.test": (7, 10)})
        .select("bad_rate", "bad_bound")
        .first()
    )
    samples = np.random.default_rng(0).beta(12 * rate, 12 * (1 - rate), 200_000)
    assert lower_bound == pytest.approx(np.quantile(samples, 0.1), abs=0.005)


def test_pages_inherit_labels_from_matching_documents(spark):
    bodies = ["<h1>title</h1><p>rude<p>words", "<p>kind words", "<p>other words", None]
    rows = [(page_id, str(page_id), html) for page_id, html in enumerate(bodies)]
    pages = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    labels = create_literal_df(
        spark,
        [(0, 1, 0), (1, 1, 1), (3, 0, 0)],
        "doc_id bigint, quality int, toxic int",
    )
    docs = documents(spark, ["kind words", "rude\nwords", "other words", ""])
    assert collect_sorted_rows(label_pages(pages, docs, labels)) == [
        ("0", True),
        ("1", False),
    ]


def test_job_evaluates_every_sample_page(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    for row in rows:
        host_rules = [
            (host, path)
            for host, path, _ in URL_RULES
            if f".{row.host}".endswith(f".{host}")
        ]
        assert row.rule == max(
            (host + path for host, path in host_rules if row.path.startswith(path)),
            key=len,
            default=None,
        )
        assert 0 <= row.bad_bound < row.bad_rate < 1


def test_empty_tables(spark):
    assert run_url_filter(spark, [], {}).collect() == []
