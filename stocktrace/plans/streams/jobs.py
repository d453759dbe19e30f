"""Jobs that consume a table's files as a stream and then stop.

Rerunning a job with the same ``output`` reads only new files. The backlog is processed in a single
micro-batch unless limited by ``files_per_batch``. To run a job continuously, call ``start`` on
its class in :mod:`stocktrace.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.sources.scratch import new_scratch_path
from stocktrace.sources.tables import open_tables
from stocktrace.streaming.lines import LineValidator
from stocktrace.streaming.receipts import (
    ClearedShortageTracker,
    HourlyReceiptAggregator,
    ReplenishmentProcessor,
)
from stocktrace.streaming.records import LatestInventoryTracker, ShortageReportUpdater
from stocktrace.streaming.responses import RunRecorder


def stream_replenish_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply each incoming receipt to the stored order line allocations exactly once.

    Receipts for unknown lines are quarantined. Returns the stored lines with at least one receipt.
    """
    tables = open_tables(spark, source)
    job = ReplenishmentProcessor(
        tables["order_lines"], _resolve_output_folder(spark, output)
    )
    return job.drain(tables.stream("receipts", files_per_batch))


def stream_receipts_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly receipt totals per supplier, including late-arriving receipts.

    A late receipt updates the hour in which its goods arrived. Returns one row per supplier and
    UTC hour, including a count of receipts booked more than an hour late.
    """
    tables = open_tables(spark, source)
    job = HourlyReceiptAggregator(
        tables["order_lines"], tables["products"], _resolve_output_folder(spark, output)
    )
    return job.drain(tables.stream("receipts", files_per_batch))


def stream_shortage_cleared(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track when receipts fully cleared each order line's shortage.

    Returns one row per cleared line with the receipt that cleared it and whether the line is still
    covered after later corrections.
    """
    tables = open_tables(spark, source)
    job = ClearedShortageTracker(
        tables["order_lines"], _resolve_output_folder(spark, output)
    )
    return job.drain(tables.stream("receipts", files_per_batch))


def stream_latest_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest snapshot of each inventory item from a stream of raw records.

    An older snapshot never overwrites a newer one, regardless of arrival order. Invalid records are
    quarantined. Returns the full stored inventory.
    """
    tables = open_tables(spark, source)
    job = LatestInventoryTracker(
        tables["inventory"], _resolve_output_folder(spark, output)
    )
    return job.drain(tables.stream("source_records", files_per_batch))


def stream_shortage_watch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = REPORTING_WEEK,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the shortage report as orders are opened, closed or rescheduled.

    Only rows for changed orders are recomputed or deleted. Returns the stored report.
    """
    tables = open_tables(spark, source)
    job = ShortageReportUpdater(tables, _resolve_output_folder(spark, output), period)
    return job.drain(tables.stream("source_records", files_per_batch))


def stream_line_checks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming order lines and quarantine invalid ones with their rejection reasons.

    Valid lines go to an accepted folder without waiting for batch checks. Returns quarantined rows.
    """
    tables = open_tables(spark, source)
    job = LineValidator(
        tables["sales_orders"],
        tables["products"],
        _resolve_output_folder(spark, output),
    )
    return job.drain(tables.stream("order_lines", files_per_batch))


def stream_record_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Record one answer per run from incoming agent responses, skipping runs already logged.

    Responses with a mismatched context are quarantined. Returns one row per run with its attempt
    count and first valid answer.
    """
    tables = open_tables(spark, source)
    job = RunRecorder(
        tables["run_logs"], tables["logged_runs"], _resolve_output_folder(spark, output)
    )
    return job.drain(tables.stream("agent_responses", files_per_batch))


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")
