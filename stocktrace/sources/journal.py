"""Versioned Parquet tables with exactly-once writes, for streaming and merge jobs.

Files are never overwritten or deleted. Each write goes to its own folder and becomes visible only
once its commit marker exists, so an interrupted write leaves the last committed state readable.
Each table assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from stocktrace.model import BIGINT, BOOLEAN
from stocktrace.operators.core.joins import (
    Keys,
    join,
    to_key_list,
    union_all,
    anti_join,
)
from stocktrace.sources import filesystem

VERSION = "_version"

_LIVE = "_live"
_COMMIT_MARKER = "_COMMITTED"


class AppendOnlyTable:
    """An append-only table. Appending an already committed version is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def entries(self) -> dict[int, str]:
        """Map each committed version to its folder, in ascending version order."""
        markers = filesystem.glob_paths(self.spark, self.path, f"*/{_COMMIT_MARKER}")
        folders = sorted(
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        )
        return {
            int(folder.rsplit("/", 1)[-1].split("-")[0]): folder for folder in folders
        }

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(self.entries(), default=None)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max(self.entries(), default=-1) + 1

    def append(self, version: int, df: DataFrame) -> None:
        """Commit the DataFrame as the given version, unless that version is already committed."""
        prefix = f"{version:012d}"
        if filesystem.glob_paths(self.spark, self.path, f"{prefix}-*/{_COMMIT_MARKER}"):
            return
        folder = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(folder)
        filesystem.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        entries = self.entries()
        selected_versions = entries if versions is None else versions
        folders = [
            filesystem.escape_glob(entries[version]) for version in selected_versions
        ]
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)


class KeyedTable:
    """A merge-on-read table with upserts by key, stored as a snapshot plus a change log.

    An upsert writes only the changed rows, regardless of table size. Changes are merged at read
    time and compacted into a new snapshot after ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Keys,
        compact_after: int = 100,
    ):
        self.schema = schema
        self.key = to_key_list(key)
        self.compact_after = compact_after
        versioned_schema = StructType([*schema, StructField(VERSION, BIGINT)])
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", versioned_schema)
        self._changes = AppendOnlyTable(
            spark,
            f"{path}/changes",
            StructType([*versioned_schema, StructField(_LIVE, BOOLEAN)]),
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless a snapshot already exists."""
        if not self._snapshots.entries():
            self._write_snapshot(0, df.withColumn(VERSION, lit(0)))

    def latest_version(self) -> int:
        """Return the version of the latest upsert, or 0 if there is none."""
        return max(
            self._snapshots.latest_version() or 0, self._changes.latest_version() or 0
        )

    def upsert(
        self, version: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. Versions increase from 1.

        Existing rows for the keys in ``clear`` are deleted even if they have no replacement.
        Versions at or below the latest version are skipped, so replays are idempotent.
        """
        if version <= self.latest_version():
            return
        changes = [df.withColumn(_LIVE, lit(True))]
        if clear is not None:
            changes.append(clear.select(*self.key, lit(False).alias(_LIVE)))
        self._changes.append(
            version, union_all(changes).withColumn(VERSION, lit(version))
        )
        if len(self._pending()) >= self.compact_after:
            self.compact()

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self.read_versioned().drop(VERSION)

    def read_versioned(self) -> DataFrame:
        """Read the current rows, each with the ``_version`` that wrote it."""
        snapshot_version = self._snapshots.latest_version()
        snapshot = self._snapshots.read(
            [] if snapshot_version is None else [snapshot_version]
        )
        pending_versions = self._pending()
        if not pending_versions:
            return snapshot
        changes = latest_changes = self._changes.read(pending_versions)
        if len(pending_versions) > 1:
            latest_versions = changes.groupBy(*self.key).agg(
                F.max(VERSION).alias(VERSION)
            )
            latest_changes = join(
                changes, latest_versions, [*self.key, VERSION], "left_semi"
            )
        return anti_join(snapshot, changes, self.key).unionByName(
            latest_changes.filter(_LIVE).drop(_LIVE)
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._changes.read([version]).filter(_LIVE).drop(_LIVE, VERSION)

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so that reads can skip the merge."""
        if self._pending():
            self._write_snapshot(self.latest_version(), self.read_versioned())

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to expire."""
        snapshot_version = self._snapshots.latest_version() or 0
        snapshots = self._snapshots.entries()
        changes = self._changes.entries()
        return [
            *(
                folder
                for version, folder in snapshots.items()
                if version < snapshot_version
            ),
            *(
                folder
                for version, folder in changes.items()
                if version <= snapshot_version
            ),
        ]

    def _write_snapshot(self, version: int, df: DataFrame) -> None:
        # Sort by key to enable data skipping for key range queries.
        self._snapshots.append(version, df.sortWithinPartitions(*self.key))

    def _pending(self) -> list[int]:
        snapshot_version = self._snapshots.latest_version() or 0
        return [
            version for version in self._changes.entries() if version > snapshot_version
        ]
