"""Jobs that propose stock allocations, releases and transfers without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators import allocation
from stocktrace.sources.tables import open_tables


def allocate_free_stock(spark: SparkSession, source: str) -> DataFrame:
    """Allocate free stock to open lines with a shortage, earliest due first.

    Returns one row per short line with the quantity allocated, which may be partial or zero.
    No unit is allocated twice.
    """
    return allocation.allocate_free_stock(*_read_demand_and_stock(spark, source))


def release_over_commitments(spark: SparkSession, source: str) -> DataFrame:
    """Release allocations that exceed on-hand stock, starting with the open orders due last.

    Returns one row per affected product and order. The released quantities sum to exactly the
    excess.
    """
    return allocation.release_over_commitments(*_read_demand_and_stock(spark, source))


def reallocation_transfers(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Propose transferring allocations from orders due after the period to short orders within it.

    Later orders can release stock because there is time to replenish them. Returns one row per
    product, donor order and recipient order.
    """
    data = open_tables(spark, source)
    return allocation.reallocation_transfers(
        data["sales_orders"], data["order_lines"], period
    )


def whole_order_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate free stock only to orders that can be filled completely, earliest due first.

    Use this when orders must ship complete, since a partial allocation would only tie up stock.
    Returns one row per short open order, flagging whether it is filled.
    """
    return allocation.whole_order_allocation(*_read_demand_and_stock(spark, source))


def best_stock_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate free stock to completely fill as many open orders as possible.

    Orders with low demand for scarce products take priority, regardless of due date. This heuristic
    is not guaranteed to be optimal. Returns one row per short open order, flagging whether it is
    filled.
    """
    return allocation.best_stock_allocation(*_read_demand_and_stock(spark, source))


def _read_demand_and_stock(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = open_tables(spark, source)
    return data["sales_orders"], data["order_lines"], data["inventory"]
