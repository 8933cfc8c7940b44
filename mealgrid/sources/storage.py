"""Utilities for the cluster's shared file system: the scratch directory, checkpoints and marker files."""

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes, and use it for checkpoints if no directory is set.

    Only local mode, which runs on a single machine, may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="mealgrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet. Prefer this to :func:`materialize` for large rows and in loops.

    A checkpoint retains its plan's size estimate, which every join multiplies; after a dozen iterations, just
    computing the estimate stalls the optimizer. A Parquet table's estimate comes from its file sizes instead.
    Each call writes to a new directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = (
        Location(spark, ensure_shared_dir(spark))
        / "mealgrid-scratch"
        / uuid.uuid4().hex
    )
    rows.write.parquet(scratch_dir.path, compression=compression)
    fs, path = scratch_dir._resolve()
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@dataclass(frozen=True)
class Location:
    """A path on any file system accessible to Spark. ``location / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file at this path, overwriting any existing content."""
        fs, path = self._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        """Create an empty marker file at this path if it does not exist."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def _resolve(self):
        # PySpark has no file system API, so this is the single entry point to Hadoop's.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
