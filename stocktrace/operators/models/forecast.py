"""Weekly demand forecasting per product, based on the preceding weeks."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import fmean, linear_regression

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    sort_array,
    unix_micros,
    when,
)

from stocktrace.functions.quantities import total
from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators.orders import (
    join_due_times,
    filter_placed_orders,
    filter_has_product,
)
from stocktrace.sources.scratch import ScratchTable

WEEK = timedelta(weeks=1)


def forecast_demand(
    orders: DataFrame,
    lines: DataFrame,
    start: datetime = REPORTING_WEEK.start,
    weeks: int = 12,
) -> DataFrame:
    """Return each product's ``forecast_qty`` and actual demand for the week beginning at ``start``.

    The forecast is the product's median weekly demand, scaled by the trend in line counts across
    all products. The median minimizes absolute error, is 0 for products that sell in fewer than
    half the weeks, and is robust to outliers such as mistyped quantities.
    """
    if weeks < 2:
        raise ValueError("A trend needs at least two weeks of history")
    period = Period(start - weeks * WEEK, start + WEEK)
    elapsed_micros = unix_micros("due_at") - unix_micros(lit(period.start))
    week = col("week")
    demand = filter_has_product(lines).filter(col("requested_qty") > 0)
    weekly_demand = ScratchTable(
        join_due_times(demand, filter_placed_orders(orders), period)
        .groupBy(
            "product_id",
            floor(elapsed_micros / (WEEK // timedelta.resolution)).alias("week"),
        )
        .agg(F.sum("requested_qty").alias("units"), count("*").alias("lines")),
        **{f"week_{n}": total(when(week == n, col("lines"))) for n in range(weeks)},
    )
    trend_factor = _compute_trend_factor(
        [weekly_demand.measures[f"week_{n}"] for n in range(weeks)]
    )

    *history, actual = (total(when(week == n, col("units"))) for n in range(weeks + 1))
    sorted_history = sort_array(array(*history))
    median = sorted_history[(weeks - 1) // 2] / 2 + sorted_history[weeks // 2] / 2
    return (
        weekly_demand.rows.groupBy("product_id")
        .agg(
            total(when(week < weeks, col("units"))).alias("history_qty"),
            history[-1].alias("last_week_qty"),
            actual.alias("actual_qty"),
            (median * trend_factor).alias("forecast_qty"),
        )
        .filter(col("history_qty") > 0)
    )


def _compute_trend_factor(weekly_lines: list[int]) -> float:
    """Predict next week's volume by linear regression, as a multiple of the weekly mean."""
    if not any(weekly_lines):
        return 1.0
    slope, intercept = linear_regression(range(len(weekly_lines)), weekly_lines)
    return max(intercept + slope * len(weekly_lines), 0.0) / fmean(weekly_lines)
