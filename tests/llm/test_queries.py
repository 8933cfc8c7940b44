"""Test every job on empty tables and on rows that are null except for their IDs, with conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from mealgrid.llm import queries
from mealgrid.registry import find_module_jobs
from tests.llm.corpus import with_extra_columns

TABLES = ["documents", "labels", "pages", "benchmark", "embeddings", "conversations"]
CONFLICTING_COLUMNS = [
    "size",
    "score",
    "host",
    "count",
    "key",
    "weight",
    "overlap",
    "vector",
    "licenses",
    "shard",
    "is_bad",
]


@pytest.mark.parametrize("rows", [0, 3])
def test_jobs_return_expected_row_counts_for_empty_and_null_inputs(
    spark, sample_dir, tmp_path, rows
):
    for name in TABLES:
        key_field, *value_fields = spark.read.parquet(
            f"{sample_dir}/{name}.parquet"
        ).schema
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in value_fields
        }
        df = spark.range(rows).toDF(key_field.name).withColumns(null_columns)
        with_extra_columns(df, *CONFLICTING_COLUMNS).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    jobs = find_module_jobs(queries)
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, str(tmp_path)).collect()), jobs.values()
                ),
            )
        )
    assert row_counts == dict.fromkeys(jobs, rows) | {
        "nearest_vectors": 0,
        "compressed_vectors": 0,
    }
