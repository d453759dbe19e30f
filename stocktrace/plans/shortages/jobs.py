"""Jobs that report shortages by order, product and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators import lookups, reports, shortages
from stocktrace.sources.tables import open_tables


def shortage_report(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """List the short lines of open orders due in the period, with their product and supplier.

    This is the library's core report. Shortages are computed from the requested and allocated
    quantities, and rows are sorted by order and line.
    """
    return shortages.shortage_report(open_tables(spark, source), period)


def order_status_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the status of each requested order, reporting unknown IDs as not found.

    Every order lookup returns a result, and IDs must match exactly. An order with conflicting rows
    returns one row per version.
    """
    data = open_tables(spark, source)
    return lookups.order_statuses(data["lookup_requests"], data["sales_orders"])


def order_shortage_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each order has at least one short line.

    Orders are not filtered by status or due time, so the flag can be joined to any set of orders.
    """
    data = open_tables(spark, source)
    return shortages.flag_short_orders(data["sales_orders"], data["order_lines"])


def supplier_short_orders(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """List open orders due in the period that are short on each requested supplier's products.

    Use this when following up with a supplier. Returns one row per distinct supplier-order pair.
    """
    data = open_tables(spark, source)
    return lookups.supplier_short_orders(data["lookup_requests"], data, period)


def supplier_window_shortages(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Run all supplier lookups in one batch, using ``period`` for requests without a window.

    Returns one row per request with counts of short lines, orders and units. The cost is
    O(lines + requests) rather than O(lines * requests).
    """
    data = open_tables(spark, source)
    return lookups.supplier_window_shortages(data["lookup_requests"], data, period)


def supplier_shortage_scorecard(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Aggregate the period's open demand and shortages by supplier, and rank the suppliers.

    Includes every supplier, even those with no shortage. Rank 1 has the largest shortage quantity,
    and ties share a rank.
    """
    return reports.build_supplier_scorecard(open_tables(spark, source), period)


def shortage_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up open shortages by due week, supplier and product, with subtotals for drill-down.

    ``grain`` identifies each row's aggregation level. Line counts and quantities are additive
    across levels; order counts are not, since an order can be short on several products.
    """
    data = open_tables(spark, source)
    return reports.build_shortage_rollup(
        data["sales_orders"], data["order_lines"], data["products"]
    )


def top_short_products(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Return each supplier's top three products to expedite.

    Products are ranked by shortage quantity on open orders due in the period, with ties broken by
    the earliest due time.
    """
    data = open_tables(spark, source)
    return reports.find_top_short_products(
        data["sales_orders"], data["order_lines"], data["products"], period
    )


def shortage_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Assign products an ABC class by their cumulative share of the total open shortage.

    Class A covers the first 80% of the shortage quantity and class B the next 15%, highlighting the
    few products that need the most attention.
    """
    data = open_tables(spark, source)
    return reports.build_shortage_pareto(data["sales_orders"], data["order_lines"])


def backlog_ageing(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Group open orders and their shortages into age buckets as of the period's first day.

    Returns one row per bucket, showing whether shortages are concentrated in overdue or upcoming
    orders.
    """
    data = open_tables(spark, source)
    return reports.build_backlog_ageing(
        data["sales_orders"], data["order_lines"], period.dates[0]
    )


def supplier_fill_rate_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each supplier's weekly fill rate (allocated quantity / requested quantity).

    Includes a rolling four-week rate to distinguish a sustained decline from a single bad week.
    Covers both open and closed orders.
    """
    data = open_tables(spark, source)
    return reports.build_fill_rate_trend(
        data["sales_orders"], data["order_lines"], data["products"]
    )


def sole_blocking_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Count the open orders for which each supplier is the only blocker to full allocation.

    A delivery from that supplier completes these orders, so it takes priority over deliveries for
    orders that are also blocked by other suppliers.
    """
    data = open_tables(spark, source)
    return reports.find_sole_blocking_suppliers(
        data["sales_orders"], data["order_lines"], data["products"]
    )
