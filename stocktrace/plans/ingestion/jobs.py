"""Jobs that ingest raw change records into tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stocktrace.model import BUSINESS_SCHEMAS, REPORTING_WEEK, Period
from stocktrace.operators.changes import (
    MergeTarget,
    build_order_history,
    get_tables_as_of,
)
from stocktrace.operators.core.joins import union_all
from stocktrace.operators.shortages import REPORT_TABLES, shortage_report
from stocktrace.sources import records
from stocktrace.sources.catalog import CREATE, Target
from stocktrace.sources.scratch import materialize_all, new_scratch_path
from stocktrace.sources.tables import open_tables

QUARANTINE_TABLE = "quarantined_records"
INGESTED_SCHEMAS = {**BUSINESS_SCHEMAS, QUARANTINE_TABLE: records.REJECTED_SCHEMA}


def ingest_source_records(
    spark: SparkSession, source: str, mode: str = CREATE, target: Target | None = None
) -> DataFrame:
    """Load raw JSON records into the five business tables and quarantine invalid records.

    There is no schema inference or type coercion, so a quantity such as ``4.5`` or ``"4"`` is never
    silently cast to 4. Returns each record's outcome.
    """
    target = target or Target.fresh(spark)
    store = target.store(spark, INGESTED_SCHEMAS)
    store.check_intent(mode, target.confirm)
    raw = open_tables(spark, source)["source_records"]
    parsed = materialize_all(
        {table: _parse_table_records(raw, table) for table in BUSINESS_SCHEMAS}
    )
    tables = {table: records.select_accepted_rows(df) for table, df in parsed.items()}
    validation_results = [*parsed.values(), records.find_unknown_target_records(raw)]
    tables[QUARANTINE_TABLE] = union_all(
        map(records.rejected_records, validation_results)
    )
    store.load(tables, mode=mode, confirm=target.confirm)
    return union_all(map(records.summarize_records, validation_results))


def merge_order_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed or new order into the stored orders.

    Invalid records are quarantined alongside the table in ``output``. Returns the full table, with
    each row marked ``kept``, ``updated`` or ``inserted``. The merge is idempotent.
    """
    return _merge_changes(spark, source, "sales_orders", output)


def merge_line_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert changes to requested and allocated quantities into the stored order lines.

    A record whose allocation is negative or exceeds the request is quarantined, even if it is the
    latest. Returns the full table, with each row marked ``kept``, ``updated`` or ``inserted``.
    """
    return _merge_changes(spark, source, "order_lines", output)


def order_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each order's status and due time.

    Use it to explain why an earlier report included or excluded an order. Each order's validity
    intervals have no gaps or overlaps, and the last one is open-ended.
    """
    return build_order_history(open_tables(spark, source)["source_records"])


def shortage_report_as_of(
    spark: SparkSession,
    source: str,
    period: Period = REPORTING_WEEK,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build a point-in-time shortage report, by default as of the period's midpoint.

    Replays every valid change up to ``as_of`` on top of the source tables. Nothing is persisted, so
    any past timestamp can be queried.
    """
    data = open_tables(spark, source)
    as_of = as_of or period.start + (period.end - period.start) / 2
    tables = get_tables_as_of(data.pick(*REPORT_TABLES), data["source_records"], as_of)
    return shortage_report(tables, period)


def _parse_table_records(raw: DataFrame, table: str) -> DataFrame:
    """Parse and validate a table's records, keeping the raw payload only for rejected records."""
    payload = when(~records.is_accepted(), col("payload"))
    return records.validate_records(raw, table).withColumn("payload", payload)


def _merge_changes(
    spark: SparkSession, source: str, table: str, output: str | None
) -> DataFrame:
    data = open_tables(spark, source)
    merge_target = MergeTarget(spark, output or new_scratch_path(spark, "merge"), table)
    merge_target.initialize(data[table])
    return merge_target.merge(data["source_records"])
