"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss and gives the planner
its actual size, so later broadcast decisions do not rely on estimates.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from stocktrace.session import (
    run_concurrently,
    get_max_group_rows,
    get_shuffle_partitions,
)
from stocktrace.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "STOCKTRACE_LOCAL_FOLDER"

# Without dictionary encoding, writes are faster and file size better reflects the data volume.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# A hash table cannot spill, so cap its narrow rows per task at this multiple of the max group size.
_GROUPS_PER_HASH_TABLE = 8

_scopes: ContextVar[tuple[list[ScratchTable], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a checkpoint directory that all executors can access.

    If none is configured, fall back to a directory in the warehouse, unless that is a local path
    on a cluster. In local mode, ``STOCKTRACE_LOCAL_FOLDER`` overrides the fallback.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local" and LOCAL_FOLDER_VARIABLE in os.environ:
        return os.environ[LOCAL_FOLDER_VARIABLE]
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or ""
    if urlsplit(warehouse).scheme in ("", "file") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"{warehouse}/stocktrace-checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    root = get_shared_folder(spark).rstrip("/")
    return f"{root}/stocktrace-{app_id}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized as Parquet and retained until it is discarded or Spark stops.

    ``count`` and any aggregate ``measures`` are observed during the write, without an extra scan.
    """

    def __init__(self, rows: DataFrame, /, **measures: Column):
        self._spark = rows.sparkSession
        self._path = new_scratch_path(self._spark, "scratch")
        self._schema = rows.schema
        observation = Observation()
        metric_cols = [measure.alias(name) for name, measure in measures.items()]
        observed_df = rows.observe(observation, count("*").alias("count"), *metric_cols)
        observed_df.write.options(**_WRITE_OPTIONS).parquet(self._path)
        self.measures = observation.get
        self.count: int = self.measures["count"]
        self.rows = self.read(self._spark)

        fs, hadoop_path = filesystem.resolve(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)
        if scopes := _scopes.get():
            scopes[-1].append(self)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session."""
        return spark.read.schema(self._schema).parquet(
            filesystem.escape_glob(self._path)
        )

    def broadcast_if_few(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit in one task. Rows must be narrow."""
        return (
            broadcast(self.rows)
            if self.count <= get_max_group_rows(self._spark)
            else self.rows
        )

    def as_lookup(self) -> DataFrame:
        """Return the rows with a broadcast or shuffle hash hint, to avoid sorting the probe side.

        Rows must be narrow and have unique keys. If the session has too few shuffle partitions
        for the row count, Spark chooses the join strategy.
        """
        limit = get_max_group_rows(self._spark)
        if self.count <= limit:
            return broadcast(self.rows)
        fits = self.count <= _GROUPS_PER_HASH_TABLE * limit * get_shuffle_partitions(
            self._spark
        )
        return self.rows.hint("shuffle_hash") if fits else self.rows

    def outlive_scope(self) -> ScratchTable:
        """Move the table to the enclosing scope so that it can be returned as a result."""
        *outer_scopes, current_scope = _scopes.get()
        current_scope.remove(self)
        if outer_scopes:
            outer_scopes[-1].append(self)
        return self

    def discard(self) -> None:
        """Delete the table's files. The table cannot be read afterwards."""
        fs, hadoop_path = filesystem.resolve(self._spark, self._path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame so that it can be reused without recomputation."""
    return ScratchTable(rows).rows


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    materialized = run_concurrently(
        spark, *(partial(materialize, df) for df in tables.values())
    )
    return dict(zip(tables, materialized))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch tables created in this scope. Required for long-running jobs."""
    scope_tables: list[ScratchTable] = []
    token = _scopes.set((*_scopes.get(), scope_tables))
    try:
        yield
    finally:
        _scopes.reset(token)
        for table in scope_tables:
            table.discard()
