"""Parquet tables with atomic commits, so an interrupted job never leaves a partial update.

Spark's overwrite mode deletes before it writes. Here every write goes to a new directory instead,
and is committed by renaming a small numbered manifest of the current directories into place.
Uncommitted writes stay invisible and active readers keep their files. Nothing is ever deleted, so
cleaning up superseded directories is left to a retention policy. Concurrent writers to the same
table are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platterwatch.functions.columns import quoted
from platterwatch.sources.filesystem import Folder


class RevisionLog:
    """A commit log of numbered manifests. The latest describes the dataset's current state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._records = Folder(spark, self.root / "_revisions")
        self._known = 0

    def count(self) -> int:
        """Count the revisions. Numbering is contiguous, so exponential search avoids a listing."""
        count, step = self._known, 1
        while step:
            if self._records.has(f"{count + step:08d}.json"):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known = count
        return count

    def latest(self) -> dict[str, Any]:
        """Return the latest manifest, or an empty dict if nothing has been committed."""
        count = self.count()
        return json.loads(self._records.read_text(f"{count:08d}.json")) if count else {}

    def current(self) -> dict[str, Any]:
        """Return the latest manifest, raising FileNotFoundError if there is none."""
        manifest = self.latest()
        if not manifest:
            raise FileNotFoundError(f"nothing is stored in {self.root.path}")
        return manifest

    def publish(self, manifest: dict[str, Any]) -> None:
        temp_name = f"{uuid.uuid4().hex}.draft"
        self._records.write_text(temp_name, json.dumps(manifest))
        self._records.move_in(self._records / temp_name, f"{self.count() + 1:08d}.json")

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted writes, safe to delete while no job uses the table."""
        manifest_json = json.dumps(self.latest())
        return [
            self.root / name
            for name in self.root.names("write=*")
            if name not in manifest_json
        ]

    @staticmethod
    def new_folder_name() -> str:
        """Return a unique partition-style directory name, so one scan can span multiple writes."""
        return f"write=w{uuid.uuid4().hex}"


class SnapshotTable:
    """A table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self._revisions = RevisionLog(spark, root)

    def exists(self) -> bool:
        return self._revisions.count() > 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        folder = self._revisions.new_folder_name()
        rows.write.parquet(self._revisions.root / folder)
        self._revisions.publish({"schema": rows.schema.jsonValue(), "folder": folder})

    def read(self) -> DataFrame:
        manifest = self._revisions.current()
        reader = self._revisions.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        )
        return reader.parquet(self._revisions.root / manifest["folder"])


class PartitionedTable:
    """A table partitioned by the integer or date column ``key``, with per-partition overwrites.

    ``split_by`` adds subpartition columns, which let readers prune files within a partition.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, split_by: Sequence[str] = ()
    ):
        self._revisions = RevisionLog(spark, root)
        self._key = key
        self._split_by = split_by

    def exists(self) -> bool:
        return self._revisions.count() > 0

    def keys(self) -> list[str]:
        """Return the stored partition values as strings, including those of empty partitions."""
        return list(self._revisions.latest().get("partitions", {}))

    def missing[Key](self, keys: Iterable[Key]) -> list[Key]:
        """Return the ``keys`` that have no stored partition."""
        stored_keys = set(self.keys())
        return [key for key in keys if str(key) not in stored_keys]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the data, such as the last merged batch ID."""
        return self._revisions.latest().get("notes", {}).get(name, default)

    def replace(
        self,
        rows: DataFrame,
        keys: Iterable[Any] = (),
        retire: Iterable[Any] = (),
        **notes: Any,
    ) -> None:
        """Atomically overwrite the partitions in ``rows`` and store any other ``keys`` as empty.

        Partitions in ``retire`` are dropped from the manifest.
        """
        revisions = self._revisions
        folder = revisions.new_folder_name()
        rows.write.partitionBy(self._key, *self._split_by).parquet(
            revisions.root / folder
        )
        partition_dirs = Folder(revisions.spark, revisions.root / folder).names(
            f"{self._key}=*"
        )

        manifest = revisions.latest()
        existing_partitions = manifest.get("partitions", {})
        dropped_keys = set(map(str, retire))
        partitions = {
            key: path
            for key, path in existing_partitions.items()
            if key not in dropped_keys
        }
        partitions |= {str(key): None for key in keys}
        partitions |= {
            name.removeprefix(f"{self._key}="): f"{folder}/{name}"
            for name in partition_dirs
        }
        revisions.publish(
            {
                "schema": rows.schema.jsonValue(),
                "partitions": partitions,
                "notes": manifest.get("notes", {}) | notes,
            }
        )

    def read(self, keys: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others."""
        root = self._revisions.root
        manifest = self._revisions.current()
        schema = StructType.fromJson(manifest["schema"])
        partitions = manifest["partitions"]
        selected_keys = partitions if keys is None else {str(key) for key in keys}
        paths = [
            root / path
            for key, path in partitions.items()
            if path and key in selected_keys
        ]
        reader = self._revisions.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))
