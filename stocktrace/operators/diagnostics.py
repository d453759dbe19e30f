"""Data quality reports for troubleshooting duplicate keys, orphan references and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    lit,
    try_multiply,
    when,
)

from stocktrace.model import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey, Tables
from stocktrace.operators.core.joins import join, union_all
from stocktrace.operators.core.keys import find_duplicate_keys
from stocktrace.operators.core.ordered import (
    group_sum,
    with_window_columns,
    running_sum,
)
from stocktrace.operators.orders import filter_has_product
from stocktrace.sources.scratch import ScratchTable


def summarize_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``copies``, ``variants`` and ``differing_columns`` for each duplicate ``row_key``.

    A single variant means the rows are harmless exact duplicates; more mean that they conflict.
    """
    differing = (
        when(_has_multiple_values(column), column)
        for column in df.columns
        if column != key
    )
    return (
        df.filter(col(key).isNotNull())
        .groupBy(*df.columns)
        .count()
        .groupBy(col(key).alias("row_key"))
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            concat_ws(",", *differing).alias("differing_columns"),
        )
        .filter(col("copies") > 1)
    )


def build_duplicate_key_report(tables: Tables) -> DataFrame:
    """Summarize duplicate keys across all five tables, comparing only the affected rows."""
    reports = []
    for table, duplicate_keys in find_duplicate_keys(tables).items():
        duplicate_rows = join(
            tables[table], duplicate_keys, PRIMARY_KEYS[table], "left_semi"
        )
        report = summarize_duplicate_keys(duplicate_rows, PRIMARY_KEYS[table])
        reports.append(report.select(lit(table).alias("table_name"), "*"))
    return union_all(reports)


def find_orphan_references(tables: Tables) -> DataFrame:
    """Return each unmatched foreign key value (``missing_id``) and its orphan ``row_count``."""
    return union_all(_find_missing_parents(tables, fk) for fk in FOREIGN_KEYS)


def find_quantity_outliers(
    lines: DataFrame, min_lines: int = 10, mad_multiplier: int = 10
) -> DataFrame:
    """Find lines with an unusually high quantity for their product, likely data entry errors.

    A quantity is an outlier if it exceeds the product's median by more than ``mad_multiplier``
    times the median absolute deviation (MAD), floored at 1. Both medians are exact. They are
    computed from per-product quantity histograms, so the lines themselves are never sorted.
    """
    valid_lines = filter_has_product(lines).filter(col("requested_qty") > 0)
    histogram = ScratchTable(
        valid_lines.groupBy("product_id", col("requested_qty").alias("value")).count()
    )
    medians = _compute_lower_median(histogram, "median_qty").filter(
        col("lines") >= min_lines
    )
    with_median = join(histogram.rows, medians.drop("lines"), "product_id")
    product_stats = _compute_lower_median(
        with_median.withColumn("value", F.abs(col("value") - col("median_qty"))),
        "spread_qty",
        "median_qty",
    )
    threshold = try_multiply(greatest("spread_qty", lit(1)), lit(mad_multiplier))
    return (
        join(
            valid_lines.filter(col("requested_qty") > mad_multiplier),
            product_stats,
            "product_id",
        )
        .filter(col("requested_qty") - col("median_qty") > threshold)
        .select(
            "order_line_id",
            "order_id",
            "product_id",
            "requested_qty",
            "median_qty",
            "spread_qty",
        )
    )


def _find_missing_parents(tables: Tables, fk: ForeignKey) -> DataFrame:
    child_counts = (
        tables[fk.child].select(fk.column).dropna().groupBy(fk.column).count()
    )
    parent_counts = (
        tables[fk.parent].groupBy(fk.column).agg(count("*").alias("parent_rows"))
    )
    # Spark would push an anti join below the aggregate, sending a hot key's rows to one task.
    return (
        child_counts.join(parent_counts, fk.column, "left")
        .filter(col("parent_rows").isNull())
        .select(
            lit(fk.child).alias("table_name"),
            lit(fk.column).alias("column_name"),
            col(fk.column).alias("missing_id"),
            col("count").alias("row_count"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    is_partly_null = count(column).between(1, count("*") - 1)
    return (F.min(column) != F.max(column)) | is_partly_null


def _compute_lower_median(
    histogram: DataFrame | ScratchTable, output_column: str, *extra_keys: str
) -> DataFrame:
    window_fns = {"reached": running_sum("count"), "size": group_sum("count")}
    return (
        with_window_columns(histogram, "product_id", ["value"], **window_fns)
        .filter(col("reached") * 2 >= col("size"))
        .groupBy("product_id", *extra_keys)
        .agg(F.min("value").alias(output_column), F.max("size").alias("lines"))
    )
