"""File I/O for raw OCR output. Both readers preserve document text unchanged, even if it is malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    substring,
    when,
)

from mealgrid.sources.outputs import JSON_LINES, OutputTable
from mealgrid.sources.storage import Location
from mealgrid.sources.tables import stored_in

# Captures the first page from an OCR output file name, e.g. output-3-to-4.json for pages 3 and 4.
FIRST_PAGE_PATTERN = r"(\d+)-to-\d+[^/]*\z"
# Captures the labels embedded at the start of a file: {"file_id": 7, "part": 2, "responses": ...
BODY_LABEL_PATTERN = (
    r'\A\s*\{\s*"file_id"\s*:\s*(-?\d+)\s*,\s*"part"\s*:\s*(\d+)\s*[,}]'
)
LABEL_BYTES = 256

# Spark estimates the cost of opening a file at 4 MB, so a split holds at most 32 files however small they are.
SPLITS_PER_TASK = 8


def land_documents(documents: DataFrame, folder: Location) -> DataFrame:
    """Write documents to ``folder`` as JSON Lines and read them back with their declared schema.

    Each document is one record with escaped line breaks, so files hold many documents and remain
    splittable. One file per document would make file listing too expensive.
    """
    return OutputTable(folder, JSON_LINES).replace(documents)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read OCR service output from ``site_id=<n>/file_id=<n>/*.json``, with each file's full content in ``body``.

    A file may hold only part of a document. ``part`` is the 1-based index of its first response, taken from a
    ``part=<n>`` subdirectory or a name like ``output-3-to-4.json``, and defaults to 1. The site directory is optional.
    Directory markers and unrelated files are skipped, and files are opened only if the query needs ``body``.
    """
    return _read_with_path_labels(spark, folder).filter(isnotnull("file_id"))


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read like :func:`read_delivery_folder`, but open every file and include those with embedded labels.

    These files are outside any ``file_id=<n>`` directory and have ``file_id`` and ``part`` as their first two fields.
    They can share a directory, which avoids creating and listing one per document and part.
    """
    files = _read_with_path_labels(spark, folder)
    header = substring(col("body").cast("binary"), 1, LABEL_BYTES)

    def get_label(name: str, group: int) -> Column:
        body_label = regexp_extract(
            header.cast("string"), BODY_LABEL_PATTERN, group
        ).try_cast(files.schema[name].dataType)
        return when(isnull("file_id"), body_label).otherwise(col(name))

    parts = files.withColumns(
        {"file_id": get_label("file_id", 1), "part": get_label("part", 2)}
    ).filter(isnotnull("file_id"))
    return parts.coalesce(
        max(
            files.rdd.getNumPartitions() // SPLITS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
    )


def _read_with_path_labels(spark: SparkSession, folder: str) -> DataFrame:
    def extract_number(pattern: str, data_type: str) -> Column:
        return regexp_extract("_metadata.file_path", pattern, 1).try_cast(data_type)

    part = coalesce(
        extract_number(r".*/file_id=.*/part=(\d+)/", "int"),
        extract_number(FIRST_PAGE_PATTERN, "int"),
        lit(1),
    )
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select(
        *(
            extract_number(rf".*/{name}=(-?\d+)/", "bigint").alias(name)
            for name in ("site_id", "file_id")
        ),
        part.alias("part"),
        col("content").cast("string").alias("body"),
        stored_in(),
        stored_in().alias("delivery_id"),
    )
