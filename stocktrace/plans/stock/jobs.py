"""Jobs that compare inventory with demand and apply receipts to both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators import lookups, replenishment, stock
from stocktrace.sources.tables import open_tables


def replenish_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Add receipts to order line allocations and recompute the shortage column.

    Returns every order line with its received quantity. Receipts are deduplicated, and the result
    is not persisted.
    """
    tables = open_tables(spark, source)
    return replenishment.replenish_lines(tables["order_lines"], tables["receipts"])


def replenish_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Add receipts to product inventory and advance the snapshot timestamps.

    Mirrors the order line update so that inventory still covers the new allocations.
    Returns every inventory row with its received quantity.
    """
    tables = open_tables(spark, source)
    return replenishment.replenish_inventory(
        tables["inventory"], tables["order_lines"], tables["receipts"]
    )


def scenario_order_changes(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Compare each order's shortage in the period before and after applying receipts.

    Returns one row per open order with a shortage in either scenario, with both quantities and the
    effect, ranging from ``resolved`` to ``worse``.
    """
    tables = open_tables(spark, source)
    return replenishment.compare_order_scenarios(
        tables["sales_orders"], tables["order_lines"], tables["receipts"], period
    )


def shortage_burndown(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Compute the daily burndown of open shortages as receipts arrive.

    Returns one row per UTC date in the period with the lines, orders and units short at end of day.
    """
    tables = open_tables(spark, source)
    return replenishment.compute_shortage_burndown(
        tables["sales_orders"], tables["order_lines"], tables["receipts"], period
    )


def derive_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Derive one inventory row per product that exactly covers its allocations.

    Intended for sources without inventory counts. The result is the minimum stock implied by the
    allocations.
    """
    tables = open_tables(spark, source)
    return stock.derive_inventory(tables["products"], tables["order_lines"])


def product_stock_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the warehouse and on-hand quantity of each requested product.

    Every product request gets a result, which distinguishes unknown products from known products
    with no inventory rows.
    """
    tables = open_tables(spark, source)
    return lookups.product_stock(
        tables["lookup_requests"], tables["products"], tables["inventory"]
    )


def product_stock_position(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's stock with its requested, allocated and short units on open orders.

    Returns one row per product, splitting the shortage into what unallocated stock could cover now
    and what requires replenishment.
    """
    return stock.compute_stock_position(open_tables(spark, source))


def projected_stock_daily(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Project each product's daily stock over the period as open demand becomes due.

    Returns one row per product and UTC date, showing the stockout date assuming no new receipts.
    """
    tables = open_tables(spark, source)
    return stock.project_stock(
        tables["sales_orders"], tables["order_lines"], tables["inventory"], period
    )


def reorder_proposals(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Propose reorders with a supplier and deadline, flagging those overdue at the period start.

    Returns one row per product whose open demand exceeds its stock. The order deadline is the
    stockout time minus the supplier's lead time.
    """
    return stock.build_reorder_proposals(open_tables(spark, source), period.start)
