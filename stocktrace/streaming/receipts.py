"""Streaming jobs that consume receipts. Late-arriving receipts are not dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stocktrace.functions.instants import shift_timestamp, utc_hour
from stocktrace.model import (
    BIGINT,
    BUSINESS_SCHEMAS,
    BOOLEAN,
    TIMESTAMP,
    SCHEMAS,
    TEXT,
    struct_of,
)
from stocktrace.operators.core.joins import join, semi_join, anti_join
from stocktrace.operators.core.ordered import with_window_columns, running_sum
from stocktrace.operators.orders import get_primary_suppliers, short_lines
from stocktrace.operators.replenishment import aggregate_receipts_by_line
from stocktrace.operators.shortages import with_shortage
from stocktrace.session import run_concurrently
from stocktrace.sources.journal import AppendOnlyTable, KeyedTable
from stocktrace.sources.scratch import ScratchTable, materialize
from stocktrace.streaming.base import UpsertJob, deduplicate_stream
from stocktrace.streaming.lookup import key_range_predicate, materialize_sorted_by

_LINE_KEY = "order_line_id"


class ReceiptJob(UpsertJob):
    """Base job that drops null quantities and deduplicates receipts without a watermark."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter(col("qty").isNotNull()), "receipt_id")


class ReplenishmentProcessor(ReceiptJob):
    """Adds receipts to order line allocations and quarantines receipts for unknown lines."""

    SCHEMA = StructType(
        [
            *BUSINESS_SCHEMAS["order_lines"],
            *struct_of(receipt_count=BIGINT, last_received_at=TIMESTAMP),
        ]
    )

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        self.lines = KeyedTable(
            self.spark, f"{folder}/order_lines", self.SCHEMA, _LINE_KEY
        )
        self.unknown = AppendOnlyTable(
            self.spark, f"{folder}/unknown_receipts", SCHEMAS["receipts"]
        )
        defaults = {
            "receipt_count": lit(0),
            "last_received_at": lit(None).cast(TIMESTAMP),
        }
        self.lines.initialize(lines.withColumns(defaults))

    def apply(self, batch: DataFrame, version: int) -> None:
        pruned_df = self.lines.read().filter(key_range_predicate(batch, _LINE_KEY))
        existing_df = materialize(semi_join(pruned_df, batch, _LINE_KEY))
        totals_df = aggregate_receipts_by_line(batch).select(
            _LINE_KEY, struct("*").alias("batch")
        )
        updated_df = join(existing_df, totals_df, _LINE_KEY).withColumns(
            {
                "allocated_qty": col("allocated_qty") + col("batch.received_qty"),
                "receipt_count": col("receipt_count") + col("batch.receipt_count"),
                "last_received_at": greatest(
                    "last_received_at", "batch.last_received_at"
                ),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.upsert(version, with_shortage(updated_df)),
            lambda: self.unknown.append(
                version, anti_join(batch, existing_df, _LINE_KEY)
            ),
        )

    def result(self) -> DataFrame:
        """Return the order lines with at least one receipt."""
        return (
            self.lines.read()
            .filter(col("receipt_count") > 0)
            .drop("order_id", "product_id")
        )


class HourlyReceiptAggregator(ReceiptJob):
    """Aggregates receipts by supplier and UTC hour. Late receipts update their event-time hour."""

    KEY = ("supplier_id", "hour_start")
    TOTALS = ("receipt_count", "received_qty", "late_count")
    SCHEMA = struct_of(
        supplier_id=TEXT, hour_start=TIMESTAMP, **dict.fromkeys(TOTALS, BIGINT)
    )

    def __init__(self, lines: DataFrame, products: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        # Keep duplicate line ids here. Each batch deduplicates only the lines that it references.
        suppliers = ScratchTable(get_primary_suppliers(products)).as_lookup()
        line_products = lines.select(_LINE_KEY, "product_id").dropna()
        self._suppliers = materialize_sorted_by(
            _LINE_KEY, join(line_products, suppliers, "product_id", "left")
        )
        self.totals = KeyedTable(
            self.spark, f"{folder}/hourly_receipts", self.SCHEMA, self.KEY
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        pruned_df = self._suppliers.filter(key_range_predicate(batch, _LINE_KEY))
        batch_keys = ScratchTable(batch.select(_LINE_KEY).distinct()).as_lookup()
        line_suppliers = (
            join(pruned_df, batch_keys, _LINE_KEY, "left_semi")
            .groupBy(_LINE_KEY)
            .agg(min_by("supplier_id", "product_id").alias("supplier_id"))
            .dropna()
        )
        received_at = col("received_at")
        is_late = col("recorded_at") > shift_timestamp(received_at, hours=1)
        batch_totals = materialize(
            join(batch.filter(received_at.isNotNull()), line_suppliers, _LINE_KEY)
            .groupBy("supplier_id", utc_hour(received_at).alias("hour_start"))
            .agg(
                count("*").alias("receipt_count"),
                F.sum("qty").alias("received_qty"),
                count_if(is_late).alias("late_count"),
            )
        )
        merged_totals = (
            batch_totals.unionByName(
                semi_join(self.totals.read(), batch_totals, self.KEY)
            )
            .groupBy(*self.KEY)
            .agg(*(F.sum(name).alias(name) for name in self.TOTALS))
        )
        self.totals.upsert(version, merged_totals)

    def result(self) -> DataFrame:
        """Return the current hourly totals for each supplier."""
        return self.totals.read()


class ClearedShortageTracker(ReceiptJob):
    """Tracks the receipt that first cleared each order line's shortage.

    A late receipt or a correction can change when, or whether, a shortage cleared. Receipts for
    short lines are therefore stored in a ledger, and each batch recomputes the affected lines.
    """

    SCHEMA = struct_of(
        order_line_id=TEXT,
        shortage_qty=BIGINT,
        receipt_id=BIGINT,
        cleared_at=TIMESTAMP,
        still_clear=BOOLEAN,
    )

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        max_shortage = F.max("shortage_qty").alias("shortage_qty")
        self._shortages = materialize_sorted_by(
            _LINE_KEY, short_lines(lines).groupBy(_LINE_KEY).agg(max_shortage)
        )
        self.ledger = KeyedTable(
            self.spark, f"{folder}/ledger", SCHEMAS["receipts"], _LINE_KEY
        )
        self.cleared = KeyedTable(
            self.spark, f"{folder}/cleared_lines", self.SCHEMA, _LINE_KEY
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        in_range = key_range_predicate(batch, _LINE_KEY)
        shortages = materialize(
            semi_join(self._shortages.filter(in_range), batch, _LINE_KEY)
        )
        existing_receipts = self.ledger.read().filter(in_range)
        receipts = existing_receipts.unionByName(batch.dropna(subset="received_at"))
        self.ledger.upsert(version, semi_join(receipts, shortages, _LINE_KEY))
        history = with_window_columns(
            join(self.ledger.written_by(version), shortages, _LINE_KEY),
            _LINE_KEY,
            ["received_at", "receipt_id"],
            covered=running_sum("qty"),
        )
        shortage_qty = col("shortage_qty")
        receipt = struct(col("received_at").alias("cleared_at"), "receipt_id")
        cleared_lines = (
            history.groupBy(_LINE_KEY, "shortage_qty")
            .agg(
                F.min(when(col("covered") >= shortage_qty, receipt)).alias("first"),
                (F.sum("qty") >= shortage_qty).alias("still_clear"),
            )
            .filter(col("first").isNotNull())
            .select(_LINE_KEY, "shortage_qty", "first.*", "still_clear")
        )
        self.cleared.upsert(
            version, cleared_lines, clear=history.select(_LINE_KEY).distinct()
        )

    def result(self) -> DataFrame:
        """Return the current row for each line whose shortage has been cleared."""
        return self.cleared.read()
