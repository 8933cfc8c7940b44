"""A log-structured Parquet table whose merge cost scales with the batch size, not the table size.

A merge writes only the incoming rows, as a new *layer* in each affected partition. Readers resolve a
partition's layers into one row per key (merge-on-read). Layers of the same tier are periodically compacted,
so a partition has few layers and a row is rewritten only a logarithmic number of times::

    layer=9f1c/week_start=2023-04-17/
    layer=9f1c/week_start=2023-04-24/
    layer=e07b/week_start=2023-04-24/
    log/2.json                            manifest of every partition's layers after the second commit
    log/2.done                            commit marker, written last; without it the commit is ignored

Commits are atomic: an interrupted merge neither loses data nor exposes partial results. Concurrent
writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mealgrid.operators.skew import repartition_by_size
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.storage import Location

# Number of same-tier layers that are compacted into one layer of the next tier.
COMPACTION_LAYER_THRESHOLD = 4


@dataclass
class Manifest:
    """Table state: each partition's layers as [name, tier], oldest first, and the last merged batch ID."""

    version: int = 0
    batch_id: int = -1
    layers: dict[str, list[list]] = field(default_factory=dict)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table partitioned by a non-null date column.

    ``resolve`` reduces rows to one per key and must be commutative and associative, like a sum.
    If it is also idempotent, like a maximum, the same data can safely be merged more than once.
    Set ``split_by`` to a subset of the key columns to resolve stored rows in tasks of bounded size.
    """

    location: Location
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]
    partition_by: str = "week_start"
    split_by: Sequence[str] = ()

    def read(
        self, partitions: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the given ``partitions`` and ``keys``."""
        single_layer, multi_layer = {}, {}
        for partition, layers in self._manifest().layers.items():
            if partitions is None or partition in partitions:
                (multi_layer if len(layers) > 1 else single_layer)[partition] = layers
        resolved_df, raw_df = (
            df if keys is None else df.join(keys, keys.columns, "left_semi")
            for df in map(self._scan, (single_layer, multi_layer))
        )
        result = (
            resolved_df.unionByName(self.resolve(self._split(raw_df, multi_layer)))
            if multi_layer
            else resolved_df
        )
        return result.select(*self.schema.names)

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> list[str]:
        """Merge ``updates`` and return the affected partitions. Each ``batch_id`` is merged at most once."""
        manifest = self._manifest()
        if batch_id is not None:
            if batch_id <= manifest.batch_id:
                return []
            manifest.batch_id = batch_id
        layer_id, written = self._write(updates)
        for partition in written:
            manifest.layers.setdefault(partition, []).append([layer_id, 0])
        self._fold(manifest)

        manifest.version += 1
        (self.location / "log" / f"{manifest.version}.json").write_text(
            json.dumps(asdict(manifest))
        )
        (self.location / "log" / f"{manifest.version}.done").touch()
        return written

    def stored_rows(self, partitions: Collection[str]) -> int:
        """Count the rows in all layers of the given partitions, before they are resolved."""
        layers = self._manifest().layers
        return self._scan(
            {partition: layers.get(partition, []) for partition in partitions}
        ).count()

    def current_folders(self) -> list[str]:
        """Return the directories in the current manifest. A retention job may delete other partition directories."""
        return self._folders(self._manifest().layers)

    def _fold(self, manifest: Manifest) -> None:
        while to_compact := {
            partition: layers[-COMPACTION_LAYER_THRESHOLD:]
            for partition, layers in manifest.layers.items()
            if len(layers) >= COMPACTION_LAYER_THRESHOLD
            and layers[-COMPACTION_LAYER_THRESHOLD][1] == layers[-1][1]
        }:
            layer_id, written = self._write(
                self._split(self._scan(to_compact), to_compact)
            )
            for partition, layers in to_compact.items():
                manifest.layers[partition][-COMPACTION_LAYER_THRESHOLD:] = (
                    [[layer_id, layers[-1][1] + 1]] if partition in written else []
                )

    def _split(self, df: DataFrame, layers: Mapping[str, Sequence]) -> DataFrame:
        # Keys are unique within a layer, so map-side aggregation would only buffer a whole input split in memory.
        return (
            repartition_by_size(df, self.split_by, self._scan(layers).count())
            if self.split_by
            else df
        )

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        layer_id = uuid.uuid4().hex
        prefix = f"{self.partition_by}="
        layer_dir = self.location / f"layer={layer_id}"
        resolved_df = self.resolve(df).hint("rebalance", self.partition_by)
        resolved_df.write.partitionBy(self.partition_by).parquet(layer_dir.path)
        return layer_id, [
            child.removeprefix(prefix)
            for child in layer_dir.children()
            if child.startswith(prefix)
        ]

    def _scan(self, layers: Mapping[str, Sequence]) -> DataFrame:
        spark = self.location.spark
        paths = self._folders(layers)
        if not paths:
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.schema(StructType([*self.schema]).add("layer", "string"))
        return (
            reader.option("basePath", self.location.path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _folders(self, layers: Mapping[str, Sequence]) -> list[str]:
        return [
            (
                self.location / f"layer={layer_id}" / f"{self.partition_by}={partition}"
            ).path
            for partition in layers
            for layer_id, _ in layers[partition]
        ]

    def _manifest(self) -> Manifest:
        """Load the last committed manifest. Versions are contiguous, so exponential search avoids listing the log."""
        log_dir = self.location / "log"
        version = 0
        step = 1
        while (log_dir / f"{step}.done").exists():
            version, step = step, 2 * step
        while step := step // 2:
            if (log_dir / f"{version + step}.done").exists():
                version += step
        return (
            Manifest(**json.loads((log_dir / f"{version}.json").read_text()))
            if version
            else Manifest()
        )
