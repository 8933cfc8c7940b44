"""Helpers for building small test corpora. All generated text is synthetic and meaningless."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mealgrid.sources.literals import create_literal_df
from mealgrid.specs import load_sql

SYLLABLES = "ka lo mi ter ré su van dö pi na or ble".split()


def prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add passthrough columns that an operator must accept and leave unchanged."""
    return df.withColumns({name: lit("extra") for name in ("_salt", "a.b", *names)})


def run_reference_sql(data_dir: str, job_name: str) -> list[tuple]:
    """Run a job's reference SQL against the tables in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return sorted(connection.execute(load_sql(job_name)).fetchall())
