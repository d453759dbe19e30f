"""Jobs that aggregate with bounded-size sketches, at the cost of a small approximation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.operators import estimates
from stocktrace.sources.tables import open_tables


def approx_supplier_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of orders and short orders per supplier, to within 10%.

    One sketch per supplier avoids shuffling every supplier-order pair. Line counts are exact.
    """
    data = open_tables(spark, source)
    return estimates.estimate_supplier_exposure(data["order_lines"], data["products"])


def approx_shortage_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of line shortages for each due week.

    These distinguish many small shortages from a few large ones. Each percentile is the smallest
    observed shortage whose cumulative share of the week's lines reaches that level.
    """
    data = open_tables(spark, source)
    return estimates.compute_shortage_quantiles(
        data["sales_orders"], data["order_lines"]
    )


def approx_often_short_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 50 products by shortage frequency.

    Frequent shortages indicate a persistent supply problem rather than one large order. Lines are
    counted regardless of order status.
    """
    return estimates.find_frequently_short_products(
        open_tables(spark, source)["order_lines"]
    )


def approx_rolling_shortages(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct short orders and products per rolling seven-day window, to within 5%.

    Returns one row per start date, showing how sensitive the report is to the choice of window.
    """
    data = open_tables(spark, source)
    return estimates.estimate_rolling_shortages(
        data["sales_orders"], data["order_lines"]
    )


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every business table column: row, null, empty-string and distinct counts.

    Run this before a load to detect columns that have become empty or constant. Distinct counts are
    estimated to within 5%; all other counts are exact.
    """
    return estimates.profile_columns(open_tables(spark, source).business_tables())
