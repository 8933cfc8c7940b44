"""Test text metrics against a Python reference, and quality rules on synthetic good, bad and low-volume hosts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from mealgrid.llm import quality_rules
from mealgrid.llm.quality_rules import (
    QualityPolicy,
    Rule,
    fit_beta_priors,
    evaluate_documents,
    filter_by_quality_rules,
)
from mealgrid.llm.queries import rule_verdicts
from mealgrid.llm.text_measures import compute_text_metrics
from mealgrid.sources.literals import create_literal_df
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, prose, run_reference_sql, with_extra_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
TEXTS = {
    "clean": prose(1, 40),
    "symbols": prose(2, 40).replace(" ", "# "),
    "short": prose(3, 5),
}


def counted(text):
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_text_metrics(spark, texts):
    return [
        tuple(row[1])
        for row in collect_sorted_rows(
            documents(spark, texts).select(
                "doc_id", compute_text_metrics("text").alias("m")
            )
        )
    ]


def make_host_documents(spark, counts_by_host):
    """Build documents from ``{host: {text kind: count}}``; return the DataFrame and each row's ``(host, kind)``."""
    doc_specs = [
        (host, kind)
        for host, counts in counts_by_host.items()
        for kind in Counter(counts).elements()
    ]
    return (
        create_literal_df(
            spark,
            [(n, TEXTS[kind], host) for n, (host, kind) in enumerate(doc_specs)],
            DOCUMENT_SCHEMA,
        ),
        doc_specs,
    )


def random_texts():
    rng = random.Random(4)
    words = [
        "a",
        "a",
        "a",
        "a",
        "A",
        "é😀",
        "#|",
        "b\xa0c",
        "\x85",
        "\u2028",
        "\x1c",
        "<&>",
    ]
    separators = [" ", " ", " ", "\n", "\n", "\r\n", "\t", "\v", "\f", " \n \n"]

    def generate_text():
        vocabulary = rng.sample(words, rng.randint(1, 4))
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randint(0, 70))
        )

    return [generate_text() for _ in range(400)]


def test_metrics_match_python_reference(spark):
    texts = [
        None,
        "",
        "\n\n",
        "a " * 7,
        "a " * 8,
        "a " * 9,
        "ab c d e f g h i a bc d e f g h i",
        *random_texts(),
    ]
    assert collect_text_metrics(spark, texts) == list(map(counted, texts))


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    assert collect_text_metrics(spark, random_texts()) == list(
        map(counted, random_texts())
    )


def test_metrics_do_not_truncate_long_texts(spark):
    multiline_text = "\n".join(prose(seed % 30_000, 5) for seed in range(40_000))
    texts = [multiline_text, "x " * 200_000, f"{prose(1, 200_000)} {prose(1, 9)}"]
    assert collect_text_metrics(spark, texts) == list(map(counted, texts))


def test_fitted_prior_recovers_beta_parameters(spark):
    rng = random.Random(5)
    hosts = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(5_000)]
    rows = [
        ("r", size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in hosts
    ]
    outlier = ("r", 10**6, 10**6)
    [prior] = fit_beta_priors(
        create_literal_df(
            spark, [*rows, outlier], "rule string, documents long, failures long"
        )
    ).collect()
    assert prior.prior_mean == pytest.approx(0.2, abs=0.01)
    assert prior.prior_strength == pytest.approx(10, rel=0.15)


def test_host_reputation_determines_which_documents_are_kept(setting, tmp_path):
    session, _ = setting
    counts_by_host = {
        "spam": {"clean": 20, "symbols": 180},
        "stubs": {"clean": 10, "short": 90},
        "careful": {"clean": 600, "symbols": 1, "short": 1},
        "unlucky": {"clean": 1, "symbols": 2},
        "lucky": {"clean": 3},
        None: {"clean": 1, "symbols": 50},
        **{f"usual{i}": {"clean": 27, "symbols": 2, "short": 1} for i in range(30)},
    }
    docs, doc_specs = make_host_documents(session, counts_by_host)
    results = evaluate_documents(docs, col("source")).orderBy("doc_id").collect()

    verdicts = {
        row.host: (row.host_verdict, row.host_faults)
        for row in results
        if row.host_verdict != "watched"
    }
    assert verdicts == {
        "spam": ("blocked", ["any_rule", "symbols"]),
        "stubs": ("blocked", ["any_rule", "too_short"]),
        "careful": ("trusted", []),
    }
    kept_specs = {doc_specs[row.doc_id] for row in results if row.kept}
    assert kept_specs == {
        (host, "clean") for host in counts_by_host.keys() - {"spam", "stubs"}
    } | {("careful", "symbols")}
    rates = {row.host: row.host_rate for row in results}
    assert (
        0
        < rates["careful"]
        < rates["lucky"]
        < rates["usual0"]
        < rates["unlucky"]
        < 0.5
        < rates["spam"]
        < 0.9
    )

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        rule_verdicts(session, str(tmp_path))
    ) == run_reference_sql(str(tmp_path), "rule_verdicts")


def test_supports_custom_rules(spark):
    docs, _ = make_host_documents(spark, {"a": {"clean": 1, "short": 1}})
    policy = QualityPolicy([Rule("too_long", "n_words > 10", host_limit=1.0)])
    result_df = evaluate_documents(docs, upper("source"), policy).select(
        "doc_id", "host", "failed_rules", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (0, "A", ["too_long"], False),
        (1, "A", [], True),
    ]


def test_filter_works_without_ids_preserves_columns_and_avoids_text_shuffle(setting):
    session, _ = setting
    docs, _ = make_host_documents(
        session,
        {"spam": {"clean": 5, "symbols": 95}, "usual": {"clean": 9, "short": 1}},
    )
    edge_case_rows = [
        (None, TEXTS["clean"], None),
        (None, None, TEXTS["clean"]),
        (None, "", "usual"),
    ]
    docs = with_extra_columns(
        docs.union(create_literal_df(session, edge_case_rows, DOCUMENT_SCHEMA)).drop(
            "doc_id"
        ),
        "host",
        "kept",
        "_high",
    )
    filtered_df = filter_by_quality_rules(docs, col("source"))
    assert (
        filtered_df.columns == docs.columns
        and "hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df, "source", "text") == [
        (None, TEXTS["clean"]),
        *[("usual", TEXTS["clean"])] * 9,
    ]
    assert filter_by_quality_rules(docs.limit(0), col("source")).collect() == []


def test_handles_edge_case_rows(setting):
    session, _ = setting
    rows = [
        (None, TEXTS["clean"], None),
        (1, None, "a"),
        (2, "", "a"),
        *[(3, TEXTS["clean"], "a")] * 2,
    ]
    docs = with_extra_columns(
        create_literal_df(session, rows, DOCUMENT_SCHEMA),
        "host",
        "kept",
        "n_words",
        "rule",
        "failed_rules",
    )
    expected = [
        (None, 40, True),
        (1, 0, False),
        (2, 0, False),
        (3, 40, True),
        (3, 40, True),
    ]
    assert (
        collect_sorted_rows(
            evaluate_documents(docs, col("source")), "doc_id", "n_words", "kept"
        )
        == expected
    )
    assert evaluate_documents(docs.limit(0), col("source")).collect() == []


def test_job_matches_reference_sql_with_one_text_scan_and_no_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_materialize = quality_rules.materialize_table
    monkeypatch.setattr(
        quality_rules,
        "materialize_table",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    verdicts = rule_verdicts(spark, sample_dir)
    assert collect_sorted_rows(verdicts) == run_reference_sql(
        sample_dir, "rule_verdicts"
    )

    metrics_plan, *downstream_plans = *plans, get_physical_plan(verdicts)
    assert "Exchange" not in metrics_plan and not any(
        "text:string" in plan for plan in downstream_plans
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        "".join([metrics_plan, *downstream_plans]),
    )
