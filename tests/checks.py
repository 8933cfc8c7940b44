"""Test helpers for checking results, output files and query plans."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from mealgrid.sources.tables import SCHEMAS
from mealgrid.specs import load_sql


class Stop(Exception):
    """Raised to simulate the process being killed."""


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to ignore differences caused by summation order."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_spec(result: pa.Table, job_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the job's reference SQL."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {load_sql(job_name)}")
    actual, expected = (
        connection.execute(f"DESCRIBE {table}").fetchall()
        for table in ("actual", "expected")
    )
    assert [column[:2] for column in actual] == [column[:2] for column in expected], (
        actual,
        expected,
    )
    actual, expected = (
        to_multiset(connection.execute(f"FROM {table}").fetchall())
        for table in ("actual", "expected")
    )
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def list_data_files(directory: Path) -> set[Path]:
    """List data files recursively. Spark never reuses a file name, so a rewrite changes the result."""
    return set(directory.rglob("part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


def stop(*_, **__):
    """Raise ``Stop``. Patch this over any function to abort the run at that call."""
    raise Stop


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def sum_scan_metric(df: DataFrame, metric: str, column: str) -> int:
    """Execute ``df`` and sum a metric over the scans that read ``column``. Requires a non-adaptive plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if column in scan.schema().fieldNames()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows written by all its shuffles. Requires a non-adaptive plan."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
