"""Business logic shared by reports: order status, due times and product suppliers.

Source tables may contain duplicate keys. Except for the plain row filters, these helpers
deduplicate to one row per key, so joining them to order lines never causes fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stocktrace.functions.instants import within
from stocktrace.functions.quantities import is_short, unallocated_qty
from stocktrace.model import CLOSED, OPEN, Period
from stocktrace.operators.core.joins import join, semi_join


def filter_open_orders(orders: DataFrame) -> DataFrame:
    """Return the order rows whose status is exactly ``Open``."""
    return orders.filter(col("status") == OPEN)


def filter_placed_orders(orders: DataFrame) -> DataFrame:
    """Return the open and closed order rows, which represent actual demand."""
    return orders.filter(col("status").isin(OPEN, CLOSED))


def filter_due_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the order rows due in the period."""
    return orders.filter(within(col("due_at"), period))


def short_lines(lines: DataFrame) -> DataFrame:
    """Return the under-allocated lines, with ``shortage_qty`` recomputed."""
    return lines.filter(is_short()).withColumn("shortage_qty", unallocated_qty())


def filter_has_product(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``product_id``, whether or not the product exists."""
    return lines.filter(col("product_id").isNotNull())


def open_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines whose order has at least one open row."""
    return semi_join(lines, filter_open_orders(orders), "order_id")


def get_earliest_due_times(orders: DataFrame) -> DataFrame:
    """Return the earliest ``due_at`` per order, or null if none of its rows has a due time."""
    orders_with_id = orders.filter(col("order_id").isNotNull())
    return orders_with_id.groupBy("order_id").agg(F.min("due_at").alias("due_at"))


def join_due_times(
    lines: DataFrame, orders: DataFrame, period: Period | None = None
) -> DataFrame:
    """Inner join lines to their order's earliest ``due_at``, optionally filtered to a period."""
    if period is None:
        return join(lines, get_earliest_due_times(orders), "order_id")
    # Later rows cannot be the earliest of a matching order, so push this filter down to the scan.
    candidates = orders.filter(col("due_at") < lit(period.end))
    return join(
        lines,
        filter_due_in_period(get_earliest_due_times(candidates), period),
        "order_id",
    )


def get_primary_suppliers(products: DataFrame) -> DataFrame:
    """Return the lowest ``supplier_id`` for each product that has a supplier."""
    return (
        products.filter(col("supplier_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("supplier_id").alias("supplier_id"))
    )


def get_product_supplier_pairs(products: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(product_id, supplier_id)`` pairs."""
    return products.select("product_id", "supplier_id").dropna().distinct()


def get_max_lead_times(suppliers: DataFrame, max_days: int | None = None) -> DataFrame:
    """Return each supplier's maximum lead time, ignoring values below 0 or above ``max_days``."""
    days = col("lead_time_days")
    return (
        suppliers.filter(days >= 0 if max_days is None else days.between(0, max_days))
        .groupBy("supplier_id")
        .agg(F.max(days).alias("lead_time_days"))
    )
