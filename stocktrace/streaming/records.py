"""Streaming jobs that consume raw change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from stocktrace.model import (
    BIGINT,
    BUSINESS_SCHEMAS,
    REPORT_SCHEMA,
    REPORTING_WEEK,
    Period,
    Tables,
)
from stocktrace.operators.changes import get_latest_per_key, get_latest_changes
from stocktrace.operators.core.joins import join, semi_join
from stocktrace.operators.orders import (
    filter_due_in_period,
    filter_open_orders,
    short_lines,
)
from stocktrace.session import run_concurrently
from stocktrace.sources.journal import AppendOnlyTable, KeyedTable
from stocktrace.sources.records import (
    REJECTED_SCHEMA,
    select_accepted_rows,
    validate_changes,
    rejected_records,
)
from stocktrace.streaming.base import UpsertJob
from stocktrace.streaming.lookup import key_range_predicate, materialize_sorted_by


class LatestInventoryTracker(UpsertJob):
    """Maintains the latest snapshot of each inventory item and quarantines invalid records."""

    SCHEMA = StructType(
        [*BUSINESS_SCHEMAS["inventory"], StructField("record_id", BIGINT)]
    )

    def __init__(self, inventory: DataFrame, folder: str):
        super().__init__(inventory.sparkSession, folder)
        self.inventory = KeyedTable(
            self.spark, f"{folder}/inventory", self.SCHEMA, "inventory_id"
        )
        self.quarantine = AppendOnlyTable(
            self.spark, f"{folder}/quarantine", REJECTED_SCHEMA
        )
        self.inventory.initialize(
            inventory.withColumn("record_id", lit(None).cast(BIGINT))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_changes(stream, "inventory")

    def apply(self, batch: DataFrame, version: int) -> None:
        incoming_df = select_accepted_rows(batch, "record_id")
        pruned_df = self.inventory.read().filter(
            key_range_predicate(incoming_df, "inventory_id")
        )
        existing_df = semi_join(pruned_df, incoming_df, "inventory_id")
        # Rank existing and incoming rows together. Initial rows have a null record id, so they
        # rank last on ties. If an initial row is still the latest, its key is left unchanged.
        latest_df = get_latest_per_key(
            incoming_df.unionByName(existing_df),
            ["inventory_id"],
            ("snapshot_at", "record_id"),
        )
        run_concurrently(
            self.spark,
            lambda: self.inventory.upsert(
                version, latest_df.filter(col("record_id").isNotNull())
            ),
            lambda: self.quarantine.append(version, rejected_records(batch)),
        )

    def result(self) -> DataFrame:
        """Return the current inventory. ``record_id`` is null for rows that were never updated."""
        return self.inventory.read()


class ShortageReportUpdater(UpsertJob):
    """Incrementally updates the shortage report as orders are opened, closed or rescheduled."""

    def __init__(self, tables: Tables, folder: str, period: Period = REPORTING_WEEK):
        super().__init__(tables["sales_orders"].sparkSession, folder)
        self._period = period
        # Only orders change, so join short lines to products and suppliers once, up front.
        product_suppliers = join(tables["products"], tables["suppliers"], "supplier_id")
        shortages = join(
            short_lines(tables["order_lines"]), product_suppliers, "product_id"
        )
        self._short_lines = materialize_sorted_by(
            "order_id", shortages.select(*REPORT_SCHEMA.names)
        )
        self.report = KeyedTable(
            self.spark, f"{folder}/shortage_report", REPORT_SCHEMA, "order_id"
        )
        self.report.initialize(
            self._report_rows(self._short_lines, tables["sales_orders"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The state store holds each order's latest version, so a stale record cannot overwrite it.
        return get_latest_changes(
            validate_changes(stream, "sales_orders"), "sales_orders"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        pruned_df = self._short_lines.filter(key_range_predicate(batch, "order_id"))
        self.report.upsert(version, self._report_rows(pruned_df, batch), clear=batch)

    def result(self) -> DataFrame:
        """Return the current shortage report."""
        return self.report.read()

    def _report_rows(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        return join(
            lines,
            filter_due_in_period(filter_open_orders(orders), self._period),
            "order_id",
        )
