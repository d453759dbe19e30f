"""The core shortage report: under-allocated lines of open orders and their suppliers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from stocktrace.functions.quantities import is_short, zero_if_null, shortage_qty
from stocktrace.model import REPORT_SCHEMA, REPORTING_WEEK, Period, Tables
from stocktrace.operators.core.joins import join
from stocktrace.operators.orders import (
    filter_due_in_period,
    filter_open_orders,
    short_lines,
)

REPORT_TABLES = ("sales_orders", "order_lines", "products", "suppliers")

# Spark SQL version of the report, which queries the views of a table store.
SHORTAGE_REPORT_SQL = """
SELECT order_id, order_line_id, product_id, supplier_id,
       requested_qty - allocated_qty AS shortage_qty
FROM stored_order_lines
JOIN stored_sales_orders USING (order_id)
JOIN (stored_products JOIN stored_suppliers USING (supplier_id)) USING (product_id)
WHERE requested_qty > allocated_qty
  AND status = 'Open' AND due_at >= :window_start AND due_at < :window_end
ORDER BY order_id, order_line_id
"""


def get_open_shortages(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return the report rows for all due times, with ``due_at`` and any ``extra_columns``.

    All joins are inner joins: a missing order, product or supplier drops a line, and duplicate
    rows duplicate it. Products are joined to suppliers first, so lines are shuffled only twice.
    """
    lines = join(
        short_lines(tables["order_lines"]),
        filter_open_orders(tables["sales_orders"]),
        "order_id",
    )
    product_suppliers = join(tables["products"], tables["suppliers"], "supplier_id")
    return join(lines, product_suppliers, "product_id").select(
        *REPORT_SCHEMA.names, "due_at", *extra_columns
    )


def get_shortages_with_counts(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return the distinct rows of :func:`get_open_shortages`, with their counts in ``copies``.

    Duplicate orders, products and suppliers are pre-aggregated and their counts multiplied, which
    avoids join fan-out on the duplicates.
    """
    columns_by_table = {
        "sales_orders": ("order_id", "status", "due_at"),
        "products": ("product_id", "supplier_id"),
        "suppliers": ("supplier_id",),
    }
    counts_by_table = {
        name: tables[name].groupBy(*columns).agg(count("*").alias(name))
        for name, columns in columns_by_table.items()
    }
    return (
        get_open_shortages(
            {**counts_by_table, "order_lines": tables["order_lines"]},
            *extra_columns,
            *counts_by_table,
        )
        .groupBy(*REPORT_SCHEMA.names, "due_at", *extra_columns)
        .agg(F.sum(math.prod(map(col, counts_by_table))).alias("copies"))
    )


def get_shortages_in_period(
    tables: Tables, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Return the short lines of open orders due in the period, unsorted."""
    return filter_due_in_period(get_open_shortages(tables), period).drop("due_at")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report for output by order id and order line id."""
    # The partition id only breaks ties. It lets the sort spread a skewed key across many tasks.
    return report.orderBy("order_id", "order_line_id", spark_partition_id())


def shortage_report(tables: Tables, period: Period = REPORTING_WEEK) -> DataFrame:
    """Return the short lines of open orders due in the period, sorted by order and line."""
    return sort_report(get_shortages_in_period(tables, period))


def with_shortage(lines: DataFrame) -> DataFrame:
    """Compute each line's ``shortage_qty``, replacing any stored value."""
    return lines.withColumn("shortage_qty", shortage_qty())


def find_stale_shortages(lines: DataFrame) -> DataFrame:
    """Return lines whose stored shortage (``stored_qty``) differs from the recomputed value."""
    return lines.filter(~col("shortage_qty").eqNullSafe(shortage_qty())).select(
        "order_line_id",
        "requested_qty",
        "allocated_qty",
        col("shortage_qty").alias("stored_qty"),
        shortage_qty().alias("shortage_qty"),
    )


def flag_short_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line counts, short line counts and a shortage flag for orders of any status."""
    line_counts = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), count_if(is_short()).alias("short_lines")
    )
    # Both sides have one row per order and are co-partitioned, so the join needs no extra shuffle.
    return (
        orders.select("order_id")
        .dropna()
        .distinct()
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("short_lines").alias("short_lines"),
            (zero_if_null("short_lines") > 0).alias("has_shortage"),
        )
    )
