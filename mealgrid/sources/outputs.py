"""Job output directories and the plain Parquet or CSV tables stored in them."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import Location, materialize, ensure_shared_dir

OWNER_MARKER_FILE = "_MEALGRID"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})
CSV = FileFormat(
    "csv",
    options={
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # Null is written as an empty field and '' as a pair of quotes. The reader distinguishes them only if
    # nullValue is some other string, so use a sentinel that never occurs in the data.
    read_options={
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
)
# Multiline CSV is not splittable anyway, so gzip compression costs no parallelism.
GZIP_CSV = FileFormat("csv", {**CSV.options, "compression": "gzip"}, CSV.read_options)


def prepare_output_dir(spark: SparkSession, output_dir: str | None = None) -> Location:
    """Prepare and return a job's output directory, defaulting to a new one under the shared directory.

    Reruns overwrite tables, so a non-empty directory without the mealgrid owner marker is rejected.
    """
    if output_dir is None:
        location = (
            Location(spark, ensure_shared_dir(spark)) / f"mealgrid-{uuid.uuid4().hex}"
        )
    else:
        location = Location(spark, str(output_dir))
    entries = location.children()
    if OWNER_MARKER_FILE not in entries:
        if entries:
            raise ValueError(
                f"{location.path} is not empty and was not made by mealgrid"
            )
        (location / OWNER_MARKER_FILE).touch()
    return location


def get_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct values of a day, week or month column, formatted as in partition paths.

    Collecting them is safe because their cardinality depends on the date range, not the row count.
    """
    return sorted(
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    )


@dataclass(frozen=True)
class OutputTable:
    """A table stored as plain files that any tool can read. Every write returns the rows read back from storage.

    Rows are rebalanced by the partition column before writing. Disable ``regroup`` to skip this shuffle for
    tables with few partitions. With ``sort_by``, each partition's files are sorted by those columns.
    """

    location: Location
    file_format: FileFormat = PARQUET
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    regroup: bool = True

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        spark = self.location.spark
        if not self.location.exists():
            return create_literal_df(spark, [], schema)
        reader = spark.read.format(self.file_format.name).schema(schema)
        reader = reader.options(
            **self.file_format.options, **self.file_format.read_options
        )
        return reader.load(self.location.path).select(*schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()
        return self.read(df.schema)

    def replace_partitions(
        self, df: DataFrame, covering: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` or ``covering``.

        ``covering`` is the input that ``df`` was derived from. It is used to clear partitions that no longer
        have any rows, where a dynamic overwrite alone would leave stale data.
        """
        column = self.partition_by
        existing_dirs = {
            name for name in self.location.children() if name.startswith(f"{column}=")
        }
        # Materialize if the input is evaluated twice: to sample it for a sort, or to identify the written partitions.
        df = materialize(df) if existing_dirs or self.sort_by else df
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()
        if not existing_dirs:
            return self.read(df.schema)

        written = get_partition_values(df, column)
        covered = (
            written if covering is None else get_partition_values(covering, column)
        )
        empty_df = create_literal_df(df.sparkSession, [], df.drop(column).schema)
        for name in existing_dirs & {
            f"{column}={value}" for value in covered if value not in written
        }:
            OutputTable(self.location / name, self.file_format).replace(empty_df)
        return self.read(df.schema).filter(col(column).cast("string").isin(written))

    def replace_groups(self, df: DataFrame, groups: DataFrame) -> DataFrame:
        """Replace only the rows matching the keys in ``groups``, which must include the partition column.

        Every row of ``df`` must belong to one of those groups, so a new table can be read back without a join.
        """
        if not self.location.exists():
            return self.replace_partitions(df).dropna(subset=groups.columns)
        stored_df = self._stored_beside(groups, self.partition_by, df.schema)
        unchanged_df = stored_df.join(groups, groups.columns, "left_anti")
        written_df = self.replace_partitions(
            df.unionByName(unchanged_df), covering=groups
        )
        return written_df.join(groups, groups.columns, "left_semi").select(*df.columns)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], date_column: str | None = None
    ) -> DataFrame:
        """Append rows whose keys are not yet in the table, and return the stored row for every key in ``df``.

        Only stored rows with matching dates are checked, using ``date_column`` or, by default, the partition column.
        """
        if not self.location.exists():
            self._writer(df).mode("append").save()
            return self.read(df.schema)
        column = date_column or self.partition_by
        new_df = df.join(
            self._stored_beside(df, column, df.schema), list(keys), "left_anti"
        )
        self._writer(new_df.select(*df.columns)).mode("append").save()
        stored_df = self._stored_beside(df, column, df.schema)
        return stored_df.join(df, list(keys), "left_semi").select(*df.columns)

    def _stored_beside(
        self, df: DataFrame, date_column: str, schema: StructType
    ) -> DataFrame:
        return self.read(schema).filter(
            col(date_column).isin(get_partition_values(df, date_column))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Sorting and rebalancing both produce few, well-sized files and spread a skewed partition over many tasks.
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            df = df.orderBy(*partition_columns, *self.sort_by)
        elif partition_columns and self.regroup:
            df = df.hint("rebalance", *partition_columns)
        writer = df.write.format(self.file_format.name).partitionBy(*partition_columns)
        return writer.options(path=self.location.path, **self.file_format.options)


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, location: Location
) -> DataFrame:
    """Overwrite the ``verdict=clean`` and ``verdict=quarantined`` partitions, and return the quarantined rows.

    A single write produces both, so validation runs once and every row lands in exactly one partition.
    """
    classified_df = df.withColumn(
        "verdict", when(is_invalid, "quarantined").otherwise("clean")
    )
    stored_df = OutputTable(location, partition_by="verdict", regroup=False).replace(
        classified_df
    )
    return stored_df.filter(col("verdict") == "quarantined").drop("verdict")
