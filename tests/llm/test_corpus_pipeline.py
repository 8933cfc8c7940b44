"""End-to-end tests for the corpus pipeline, using documents that target each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import materialize_table
from tests.llm.corpus import replace_random_words, prose, with_extra_columns

CLEAN = set(range(60))
JUNK = set(range(100, 130))
COPIES = {200, 201}
LEAKS = {300}
ODD = {400, 401, 402}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    question = prose(999, 25)
    texts = {doc_id: prose(doc_id, 120) for doc_id in CLEAN}
    texts |= {doc_id: prose(doc_id, 120).replace(" ", "### ") for doc_id in JUNK}
    texts |= {
        200: texts[1],
        201: replace_random_words(texts[2], 1, 1),
        300: f"{prose(300, 90)} {question}",
    }
    texts |= {400: None, 401: "", 402: prose(402, 50_000)}
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    tables = {
        "documents": with_extra_columns(
            create_literal_df(spark, rows, "doc_id long, text string, source string"),
            "score",
            "mix",
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n in CLEAN)) for n in CLEAN | JUNK],
            "doc_id long, quality int",
        ),
        "benchmark": create_literal_df(
            spark, [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(base_dir / "full" / f"{name}.parquet"))
        df.limit(0).write.parquet(str(base_dir / "empty" / f"{name}.parquet"))
    return base_dir


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(str(corpus_dir / "full" / "documents.parquet"))
    columns, id_counts_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_table(stage(spark, docs_df, str(corpus_dir / "full")))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    quality_filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert quality_filtered == Counter([*CLEAN, *COPIES, *LEAKS, *ODD, 3])
    assert deduplicated == Counter(CLEAN | LEAKS | ODD)
    assert decontaminated == Counter(CLEAN | ODD)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert (
        sharded == mixed
        and docs_df.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_tables(spark, corpus_dir):
    assert corpus_pipeline.run(spark, str(corpus_dir / "empty")).collect() == []
