"""Jobs that load the five business tables into the catalog and switch them between scenarios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from stocktrace.functions.quantities import total
from stocktrace.model import (
    BIGINT,
    INITIAL,
    PRIMARY_KEYS,
    REPORTING_WEEK,
    Period,
    Tables,
)
from stocktrace.operators.core.compare import require_same_rows, count_table_rows
from stocktrace.operators.core.joins import union_all
from stocktrace.operators.replenishment import replenish
from stocktrace.operators.shortages import (
    SHORTAGE_REPORT_SQL,
    shortage_report,
    sort_report,
)
from stocktrace.operators.validation import require_valid
from stocktrace.sources.catalog import CREATE, REPLACE, LoadedTable, TableStore, Target
from stocktrace.sources.generator import Sizes, expected_shortages, generate_tables
from stocktrace.sources.scratch import materialize
from stocktrace.sources.tables import TableSource, open_tables

# The quantity column that receipts increment in each table.
REPLENISHED_COLUMNS = {"inventory": "on_hand_qty", "order_lines": "allocated_qty"}


def seed_load_verify(
    spark: SparkSession,
    source: str | None = None,
    sizes: Sizes | None = None,
    scenario: str = INITIAL,
    mode: str = CREATE,
    target: Target | None = None,
) -> DataFrame:
    """Generate, validate and load a dataset, then run the shortage report and verify its output.

    The expected output is known in advance, so this serves as an end-to-end installation test.
    Logs the row count of each loaded table.

    If ``sizes`` is omitted, uses the supplier, product and order row counts from ``source``, or the
    default sizes if ``source`` is also omitted.
    """
    target = target or Target.fresh(spark)
    store = target.store(spark)
    store.check_intent(mode, target.confirm)
    sizes = sizes or (
        _get_dataset_sizes(open_tables(spark, source)) if source else Sizes()
    )
    tables = generate_tables(spark, sizes, scenario)
    require_valid(tables)
    store.load(tables, mode=mode, confirm=target.confirm)
    report = materialize(_run_query(store, SHORTAGE_REPORT_SQL, REPORTING_WEEK))
    require_same_rows(
        expected_shortages(spark, sizes, scenario), report, "The shortage report"
    )
    return sort_report(report)


def load_create_tables(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Run the initial load of the five business tables, then read them back for auditing.

    Nothing is written if any target table exists. Rows are loaded as is, including invalid ones.
    Returns one row of metrics per table for reconciliation with the source system.
    """
    target = target or Target.fresh(spark)
    store = target.store(spark)
    store.check_intent(CREATE, target.confirm)
    tables = open_tables(spark, source).business_tables()
    load_results = store.load(tables, mode=CREATE, confirm=target.confirm)
    measures = {
        name: {
            "row_count": count("*"),
            "has_rows": count("*") > 0,
            "key_count": count_distinct(PRIMARY_KEYS[name]),
            "null_cells": total(
                sum(isnull(column).cast("int") for column in df.columns)
            ),
        }
        for name, df in tables.items()
    }
    return _build_load_audit(store, load_results, measures)


def recover_load(spark: SparkSession, source: str, target: Target) -> DataFrame:
    """Recover an interrupted load by overwriting the owned tables and creating the missing ones.

    Loads are not atomic, so an interruption can leave a mix of loaded, empty and missing tables.
    Returns one row per table with the action taken and the row counts before and after.
    """
    store = target.store(spark)
    store.check_intent(REPLACE, target.confirm)
    target.require_other_source(source)
    tables = open_tables(spark, source).business_tables()
    counts_before = _collect_aggregates(
        {name: store.table(name).agg(count("*")) for name in store.existing()}
    )
    load_results = store.load(tables, mode=REPLACE, confirm=target.confirm)
    measures = {
        name: {
            "action": lit(result.action),
            "rows_before": lit(counts_before.get(name)).cast(BIGINT),
            "rows_after": count("*"),
        }
        for name, result in load_results.items()
    }
    return _build_load_audit(store, load_results, measures)


def reset_tables(spark: SparkSession, source: str, target: Target) -> DataFrame:
    """Overwrite the stored tables with the initial data and report the change in quantities.

    This rolls back a replenishment so that a scenario can be rerun. Returns one row per table with
    its total allocated or on-hand quantity before and after.
    """
    store = target.store(spark)
    store.check_intent(REPLACE, target.confirm)
    target.require_other_source(source)
    tables = open_tables(spark, source).business_tables()
    quantity_cols = {
        name: col(REPLENISHED_COLUMNS[name]) if name in REPLENISHED_COLUMNS else lit(0)
        for name in tables
    }
    totals_before = _collect_aggregates(
        {
            name: store.table(name).agg(total(quantity_cols[name]))
            for name in store.existing()
        }
    )
    load_results = store.load(tables, mode=REPLACE, confirm=target.confirm)
    measures = {
        name: {
            "row_count": count("*"),
            "quantity_before": lit(totals_before.get(name, 0)).cast(BIGINT),
            "quantity_after": total(quantity_cols[name]),
        }
        for name in tables
    }
    return _build_load_audit(store, load_results, measures)


def stored_shortage_sql(
    spark: SparkSession,
    source: str,
    period: Period = REPORTING_WEEK,
    target: Target | None = None,
    statement: str = SHORTAGE_REPORT_SQL,
) -> DataFrame:
    """Run the shortage SQL on the stored tables, loading them first if the namespace is empty.

    A custom ``statement`` can use the ``stored_*`` views, ``:window_start`` and ``:window_end``.
    """
    store = _ensure_store_loaded(
        open_tables(spark, source), target or Target.fresh(spark)
    )
    return _run_query(store, statement, period)


def replenish_and_report(
    spark: SparkSession,
    source: str,
    period: Period = REPORTING_WEEK,
    target: Target | None = None,
) -> DataFrame:
    """Overwrite the stored tables with the replenished scenario and report remaining shortages.

    The scenario is always derived from the source tables rather than the stored ones, so the job is
    idempotent: a rerun never applies a receipt twice, even after an interruption.
    """
    target = target or Target.fresh(spark)
    target.require_other_source(source)
    data = open_tables(spark, source)
    store = _ensure_store_loaded(data, target)
    replenished = replenish(data.business_tables(), data["receipts"])
    store.load(replenished, mode=REPLACE, confirm=target.confirm)
    return shortage_report(store.tables(), period)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the five source tables to detect empty tables before loading.

    No columns are scanned, so this is cheap enough to run before every load.
    """
    return count_table_rows(open_tables(spark, source).pick(*PRIMARY_KEYS))


def _ensure_store_loaded(data: TableSource, target: Target) -> TableStore:
    store = target.store(data.spark)
    if not store.existing():
        store.load(data.business_tables(), confirm=target.confirm)
    return store


def _run_query(store: TableStore, statement: str, period: Period) -> DataFrame:
    return store.sql(statement, window_start=period.start, window_end=period.end)


def _get_dataset_sizes(data: TableSource) -> Sizes:
    counts_df = count_table_rows(data.pick("suppliers", "products", "sales_orders"))
    row_counts = {row.table_name: row.row_count for row in counts_df.collect()}
    return Sizes(
        row_counts["suppliers"], row_counts["products"], row_counts["sales_orders"]
    )


def _collect_aggregates(aggregates: Tables) -> dict[str, int]:
    """Eagerly collect one scalar aggregate per table, before the tables are overwritten."""
    labelled_dfs = [
        df.toDF("figure").select(lit(name).alias("name"), "figure")
        for name, df in aggregates.items()
    ]
    return dict(union_all(labelled_dfs).collect()) if labelled_dfs else {}


def _build_load_audit(
    store: TableStore,
    load_results: Mapping[str, LoadedTable],
    measures: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per loaded table with its measures and the load's mismatched row count."""
    return union_all(
        store.table(name).agg(
            lit(name).alias("table_name"),
            *(measure.alias(column) for column, measure in measures[name].items()),
            lit(result.differing_rows).cast(BIGINT).alias("differing_rows"),
        )
        for name, result in load_results.items()
    )
