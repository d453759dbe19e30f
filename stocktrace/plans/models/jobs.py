"""Jobs for model training and pattern mining on historical orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators.models import baskets, forecast, risk, segments
from stocktrace.sources.tables import open_tables


def shortage_risk_model(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Train a shortage classifier on lines due before the period and score all later lines.

    The features are product, supplier, lead time and line size; a line's own allocation is excluded.
    Returns each scored line's predicted probability alongside its actual outcome.
    """
    return risk.score_upcoming_lines(open_tables(spark, source), period.start)


def product_demand_forecast(
    spark: SparkSession, source: str, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Forecast each product's demand for the period's first week from the previous 12 weeks.

    Returns one row per product with the forecast, plus the previous week's demand and the actual
    demand for evaluation.
    """
    data = open_tables(spark, source)
    return forecast.forecast_demand(
        data["sales_orders"], data["order_lines"], period.start
    )


def supplier_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster suppliers into four segments by lead time, order volume and share of short lines.

    Suppliers in the same segment can be managed similarly. Segment numbers are arbitrary labels.
    """
    data = open_tables(spark, source)
    profiles = segments.supplier_profiles(
        data["suppliers"], data["products"], data["order_lines"]
    )
    return segments.segment_suppliers(profiles)


def co_ordered_products(spark: SparkSession, source: str) -> DataFrame:
    """Mine association rules between products to show which others a shortage may delay.

    A rule requires at least three shared orders and 20% confidence. Returns one row per product and
    co-ordered product, with confidence and lift.
    """
    return baskets.find_co_ordered_products(open_tables(spark, source)["order_lines"])
