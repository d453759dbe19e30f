"""Catalog writer for a fixed set of tables, with overwrite protection and write verification."""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from stocktrace.errors import VerificationError, WriteRejectedError
from stocktrace.model import BUSINESS_SCHEMAS, Tables
from stocktrace.operators.core.compare import checksum, count_differences
from stocktrace.session import run_concurrently
from stocktrace.sources.scratch import new_scratch_path
from stocktrace.sources.staging import StagingArea
from stocktrace.sources.tables import CATALOG_PREFIX

log = logging.getLogger(__name__)

CREATE = "create"
REPLACE = "replace"
WRITE_MODES = (CREATE, REPLACE)

OWNER_PROPERTY = "dataset.owner"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*", re.ASCII)

# Stores may share view names, so block other threads from replacing views during query analysis.
_VIEWS_LOCK = threading.RLock()


@dataclass(frozen=True)
class LoadedTable:
    """Load result for one table: the action (``created`` or ``replaced``) and read-back metrics."""

    action: str
    row_count: int
    differing_rows: int
    measures: Mapping[str, Any] = field(default_factory=dict, hash=False)


class TableStore:
    """Managed tables with declared schemas in one namespace, tagged with their owner.

    A load validates all targets before writing and only overwrites tables created by this owner.
    Loads are not atomic across tables and assume a single writer. To recover from an interrupted
    load, rerun it in ``replace`` mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        schemas: Mapping[str, StructType] = BUSINESS_SCHEMAS,
        *,
        location: str | None = None,
        owner: str = "stocktrace",
        provider: str = "parquet",
        view_prefix: str = "stored_",
    ):
        """Configure the store without accessing the catalog.

        The namespace must exist unless ``location`` is set, in which case the first load creates it.
        """
        for name in (
            namespace,
            owner,
            provider,
            *(view_prefix + table for table in schemas),
        ):
            if not _IDENTIFIER_PATTERN.fullmatch(name):
                raise WriteRejectedError(
                    f"Names take only letters, digits and underscores: {name!r}"
                )
        self.spark = spark
        self.namespace = namespace
        self.schemas = dict(schemas)
        self.location = location
        self.owner = owner
        self.provider = provider
        self.view_prefix = view_prefix

    def table(self, name: str) -> DataFrame:
        """Return a stored table by name."""
        return self.spark.table(self._qualified(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all stored tables, raising an error if any is missing."""
        return {name: self.table(name) for name in self.schemas}

    def existing(self) -> list[str]:
        """Return the names of the tables that already exist."""
        return [
            name
            for name in self.schemas
            if self.spark.catalog.tableExists(self._qualified(name))
        ]

    def register_views(self) -> None:
        """Register each table as the temporary view ``<view_prefix><table>``."""
        with _VIEWS_LOCK:
            for name, df in self.tables().items():
                df.createOrReplaceTempView(self.view_prefix + name)

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Run SQL with ``:named`` parameters against this store's views."""
        with _VIEWS_LOCK:
            self.register_views()
            return self.spark.sql(statement, args=parameters)

    def check_intent(self, mode: str, confirm: str | None) -> None:
        """Validate the write mode and namespace confirmation without calling Spark."""
        if mode not in WRITE_MODES:
            raise WriteRejectedError(
                f"The mode must be one of {WRITE_MODES}, not {mode!r}"
            )
        if confirm != self.namespace:
            raise WriteRejectedError(
                f"Confirm the write by repeating the namespace {self.namespace!r}"
            )

    def load(
        self,
        tables: Tables,
        *,
        mode: str = CREATE,
        confirm: str | None = None,
        measures: Mapping[str, Mapping[str, Column]] | None = None,
    ) -> dict[str, LoadedTable]:
        """Run a full load, verify each table by reading it back, and register the views.

        ``create`` fails if any target exists. ``replace`` overwrites owned tables and creates
        missing ones. ``confirm`` must match the namespace to guard against accidental writes.
        ``measures`` defines per-table aggregates to compute on read-back, without an extra scan.

        Inputs that read from the target tables are first staged in ``_staged`` under the namespace
        location. An interrupted load may leave the targets corrupt, so the next load that reads
        from them completes the interrupted load from the staged copies instead.
        """
        self.check_intent(mode, confirm)
        self._check_inputs(tables)
        existing = self.existing()
        if existing and mode == CREATE:
            raise WriteRejectedError(
                f"Mode {CREATE} never overwrites, and these exist: {existing}"
            )
        locations = [self._check_replaceable(name) for name in existing]
        self._ensure_namespace()

        namespace_uri = self.spark.catalog.getDatabase(self.namespace).locationUri
        staging = StagingArea(self.spark, f"{namespace_uri}/_staged")
        sources = {name: tables[name] for name in self.schemas}
        if inputs_to_stage := {
            n: df for n, df in sources.items() if self._reads(df, locations)
        }:
            if staged := staging.unapplied():
                log.warning(
                    "Completing a stopped load of %s from its staged copies",
                    list(staged),
                )
            sources |= staged or staging.stage(inputs_to_stage)
        measures = measures or {}
        writes = (
            partial(self._write, name, df, name in existing, **measures.get(name, {}))
            for name, df in sources.items()
        )
        results = dict(zip(sources, run_concurrently(self.spark, *writes)))
        for name, result in results.items():
            if result.differing_rows:
                raise VerificationError(
                    f"The stored {name} differs from its input in {result.differing_rows} rows"
                )
            log.info(
                "Stored and verified %s: %d rows",
                self._qualified(name),
                result.row_count,
            )
        staging.release()
        self.register_views()
        return results

    def _reads(self, df: DataFrame, locations: list[str]) -> bool:
        """Return whether the DataFrame reads from the target tables, by name or by file path."""
        if not locations:
            return False
        plan = df._jdf.queryExecution().analyzed().toString().lower()
        if any(f".{self.namespace}.{name}".lower() in plan for name in self.schemas):
            return True
        # Input files and table locations differ in URI scheme and escaping, so compare only the
        # folder name. A false positive only costs an extra copy.
        folders = [
            f"/{location.rstrip('/').rsplit('/', 1)[-1]}/" for location in locations
        ]
        return any(folder in file for file in df.inputFiles() for folder in folders)

    def _qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def _check_inputs(self, tables: Tables) -> None:
        if set(tables) != set(self.schemas):
            raise WriteRejectedError(
                f"Expected the tables {list(self.schemas)}, got {list(tables)}"
            )
        for name in self.schemas:
            self._check_schema(name, tables[name], "The input")

    def _check_schema(self, name: str, df: DataFrame, error_prefix: str) -> None:
        actual = df.schema.simpleString()
        expected = self.schemas[name].simpleString()
        if actual != expected:
            raise WriteRejectedError(
                f"{error_prefix} {name} has the schema {actual}, not {expected}"
            )

    def _check_replaceable(self, name: str) -> str:
        """Validate that the table's metadata and schema match this store; return its location."""
        describe_sql = f"DESCRIBE TABLE EXTENDED {self._qualified(name)} AS JSON"
        metadata = json.loads(self.spark.sql(describe_sql).first()[0])
        properties = metadata.get("table_properties", {})
        checks = {
            "type": (metadata.get("type"), "MANAGED"),
            "format": (metadata.get("provider", "").lower(), self.provider.lower()),
            "owner": (properties.get(OWNER_PROPERTY), self.owner),
            "column mapping": (
                properties.get("delta.columnMapping.mode", "none"),
                "none",
            ),
        }
        for attribute, (actual, expected) in checks.items():
            if actual != expected:
                raise WriteRejectedError(
                    f"The stored {name} has the {attribute} {actual}, not {expected}"
                )
        self._check_schema(name, self.table(name), "The stored")
        return metadata["location"]

    def _ensure_namespace(self) -> None:
        if self.spark.catalog.databaseExists(self.namespace):
            return
        if self.location is None:
            raise WriteRejectedError(
                f"Namespace {self.namespace} does not exist and has no location"
            )
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION '{location}'"
        )

    def _write(
        self, name: str, df: DataFrame, exists: bool, /, **measures: Column
    ) -> LoadedTable:
        target = self._qualified(name)
        if not exists:
            self.spark.sql(
                f"CREATE TABLE {target} ({self.schemas[name].toDDL()}) USING {self.provider} "
                f"TBLPROPERTIES ('{OWNER_PROPERTY}' = '{self.owner}')"
            )
        # Compute a row count and a checksum over all columns on write and again on read-back.
        # The source is recomputed for a row-level diff only if they do not match.
        metric_exprs = (
            count("*").alias("rows"),
            checksum(df.columns).alias("checksum"),
        )
        observation = Observation()
        df.observe(observation, *metric_exprs).write.insertInto(target, overwrite=True)
        stored_df = self.table(name)
        row_count, stored_checksum, *measure_values = stored_df.agg(
            *metric_exprs, *measures.values()
        ).first()
        metrics_match = observation.get == {
            "rows": row_count,
            "checksum": stored_checksum,
        }
        return LoadedTable(
            action="replaced" if exists else "created",
            row_count=row_count,
            differing_rows=0 if metrics_match else count_differences(df, stored_df),
            measures=dict(zip(measures, measure_values)),
        )


@dataclass(frozen=True)
class Target:
    """A job's output namespace and write confirmation."""

    namespace: str
    confirm: str | None = None
    location: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Target:
        """Return a target for a new scratch namespace, pre-confirmed because it is empty."""
        namespace = f"stocktrace_{uuid.uuid4().hex}"
        return cls(
            namespace, confirm=namespace, location=new_scratch_path(spark, "tables")
        )

    def require_other_source(self, source: str) -> None:
        """Reject the target namespace as a source, since a rerun would read different input."""
        source = str(source).lower().replace("`", "")
        namespace = source.removeprefix(CATALOG_PREFIX).rpartition(".")[2].strip()
        if source.startswith(CATALOG_PREFIX) and namespace == self.namespace.lower():
            raise WriteRejectedError(
                "The job starts from the delivered tables, not from its target"
            )

    def store(
        self, spark: SparkSession, schemas: Mapping[str, StructType] = BUSINESS_SCHEMAS
    ) -> TableStore:
        """Return a :class:`TableStore` for the given tables in this namespace."""
        return TableStore(spark, self.namespace, schemas, location=self.location)
