"""Durable staging for loads that read from the same tables they overwrite."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocktrace.session import run_concurrently
from stocktrace.sources import filesystem

_COMPLETE, _APPLIED = "_COMPLETE", "_APPLIED"


class StagingArea:
    """A directory that retains staged tables, even across failures, until the load is verified."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own_folder: str | None = None

    def unapplied(self) -> dict[str, DataFrame]:
        """Return the fully staged tables whose load has not been verified."""
        return {
            path.rsplit("/", 1)[-1]: self._spark.read.parquet(
                filesystem.escape_glob(path)
            )
            for folder in self._unapplied_folders()
            for path in filesystem.glob_paths(self._spark, folder, "tables/*")
        }

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage the tables and return the copies, committing only after all writes succeed."""
        folder = self._own_folder = f"{self._path}/{uuid.uuid4().hex}"
        run_concurrently(
            self._spark,
            *(
                partial(df.write.parquet, f"{folder}/tables/{name}")
                for name, df in tables.items()
            ),
        )
        filesystem.touch(self._spark, f"{folder}/{_COMPLETE}")
        return self.unapplied()

    def release(self) -> None:
        """Delete this instance's staged tables. Those of earlier runs are only marked applied."""
        for folder in self._unapplied_folders():
            filesystem.touch(self._spark, f"{folder}/{_APPLIED}")
        if self._own_folder:
            fs, hadoop_path = filesystem.resolve(self._spark, self._own_folder)
            fs.delete(hadoop_path, True)

    def _unapplied_folders(self) -> list[str]:
        markers = filesystem.glob_paths(self._spark, self._path, f"*/{_COMPLETE}")
        paths = (marker.removesuffix(f"/{_COMPLETE}") for marker in markers)
        return [
            path
            for path in paths
            if not filesystem.exists(self._spark, f"{path}/{_APPLIED}")
        ]
