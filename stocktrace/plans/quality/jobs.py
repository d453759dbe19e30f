"""Jobs that check data quality before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import BUSINESS_SCHEMAS
from stocktrace.operators import (
    diagnostics,
    quarantine,
    replenishment,
    shortages,
    stock,
    validation,
)
from stocktrace.sources.catalog import REPLACE, Target
from stocktrace.sources.scratch import new_scratch_path
from stocktrace.sources.tables import open_tables


def validate_dataset(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """List all violations of the key, not-null, referential integrity, quantity and stock rules.

    A row is listed once per rule it violates, so it can be fixed in one pass. With ``strict``, the
    job acts as a pre-load check instead and raises on the first violation.
    """
    tables = open_tables(spark, source).delivered_business_tables()
    violations = validation.find_violations(tables)
    if not strict:
        return violations
    validation.fail_on_first(violations)
    return violations.limit(0)


def quarantine_and_publish(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Publish the rows that form a valid dataset, quarantine the rest and return counts of both.

    This prevents one invalid row from blocking a load. Each table has a matching ``quarantined_*``
    table with the rejection reasons. The published data is verified with strict validation.
    """
    target = target or Target.fresh(spark)
    store = target.store(spark, quarantine.PUBLICATION_SCHEMAS)
    store.check_intent(REPLACE, target.confirm)
    target.require_other_source(source)
    split_tables = quarantine.split_dataset(
        open_tables(spark, source).business_tables()
    )
    # The load already reads back every row, so count rows and run row-level checks in that pass.
    checks = {
        name: {"broken": validation.count_invalid_rows(name)}
        for name in BUSINESS_SCHEMAS
    }
    loaded = store.load(
        split_tables, mode=REPLACE, confirm=target.confirm, measures=checks
    )
    stored = store.tables()
    validation.require_valid(
        stored, {name: loaded[name].measures["broken"] for name in checks}
    )
    return quarantine.count_outcomes(
        stored, {name: loaded[name].row_count for name in checks}
    )


def repair_stored_shortage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all lines with recomputed shortages to a new directory and return the stale lines.

    The source's precomputed shortage column can drift out of sync with the quantities and mislead
    downstream consumers. Each returned line includes the stored and recomputed values.
    """
    lines = open_tables(spark, source)["order_lines"]
    output_dir = output or new_scratch_path(spark, "repaired")
    shortages.with_shortage(lines).write.parquet(f"{output_dir}/order_lines.parquet")
    return shortages.find_stale_shortages(lines)


def table_diff(spark: SparkSession, source: str) -> DataFrame:
    """Diff the order lines before and after replenishment.

    Previews exactly what applying the receipts would change. Old row versions are marked
    ``missing`` and new ones ``unexpected``, each with its occurrence count.
    """
    data = open_tables(spark, source)
    return replenishment.compute_replenishment_diff(
        data["order_lines"], data["receipts"]
    )


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each table's duplicate keys and whether their rows are identical or conflicting.

    Exact duplicates can be dropped, but conflicts must be resolved, so each key is listed with the
    columns on which its rows differ.
    """
    return diagnostics.build_duplicate_key_report(open_tables(spark, source))


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """List foreign keys that reference missing suppliers, products or orders, with row counts.

    Orphaned rows are silently dropped from the shortage report. The counts show which missing IDs
    to investigate first.
    """
    return diagnostics.find_orphan_references(open_tables(spark, source))


def over_committed_stock(spark: SparkSession, source: str) -> DataFrame:
    """Find products whose allocations to open orders exceed their on-hand stock.

    These orders appear covered even though there is not enough stock. Returns one row per product
    with the excess quantity.
    """
    data = open_tables(spark, source)
    return stock.find_over_committed_stock(
        data["sales_orders"], data["order_lines"], data["inventory"]
    )


def receipt_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check receipts for unknown lines, orders that are not open and excess quantities.

    Replenishment applies receipts without validation, so use this job to catch invalid ones.
    Returns one row per receipt with its verdict and the running total for its line.
    """
    data = open_tables(spark, source)
    return replenishment.audit_receipts(
        data["receipts"], data["order_lines"], data["sales_orders"]
    )


def quantity_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag unusually high requested quantities per product, which can cause false shortages.

    Each flagged line includes its product's median requested quantity and the typical deviation
    from that median. Products with fewer than ten lines are skipped.
    """
    return diagnostics.find_quantity_outliers(open_tables(spark, source)["order_lines"])
