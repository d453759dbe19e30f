"""Approximate metrics that accept a small, documented error in exchange for bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from stocktrace.functions.instants import utc_date, utc_week
from stocktrace.functions.quantities import is_short
from stocktrace.functions.sketches import (
    COARSE_PRECISION,
    distinct_sketch,
    estimate_distinct,
    estimate_merged_distinct,
)
from stocktrace.model import TEXT, Tables
from stocktrace.operators.core.joins import join, union_all
from stocktrace.operators.core.ordered import (
    group_sum,
    with_window_columns,
    running_sum,
)
from stocktrace.operators.orders import (
    join_due_times,
    get_product_supplier_pairs,
    filter_open_orders,
    short_lines,
    filter_has_product,
)

QUANTILES = {"p50_qty": 0.5, "p90_qty": 0.9, "p99_qty": 0.99}


def estimate_supplier_exposure(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each supplier's exact line count and approximate order and short order counts."""
    order_id = col("order_id")
    return (
        join(
            lines.filter(order_id.isNotNull()),
            get_product_supplier_pairs(products),
            "product_id",
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("line_count"),
            estimate_distinct(order_id, COARSE_PRECISION).alias("approx_orders"),
            estimate_distinct(when(is_short(), order_id), COARSE_PRECISION).alias(
                "approx_short_orders"
            ),
        )
    )


def compute_shortage_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of shortages on open lines, per due week.

    Uses a histogram, which stays small because shortage quantities have low cardinality. Spark's
    quantile sketch would lose precision on values beyond 53 bits.
    """
    week = utc_week("due_at").alias("week_start")
    histogram = (
        _get_dated_shortages(orders, lines).groupBy(week, "shortage_qty").count()
    )
    window_fns = {"reached": running_sum("count"), "size": group_sum("count")}
    shortage = col("shortage_qty")
    cume_dist = col("reached") / col("size")
    return (
        with_window_columns(histogram, "week_start", ["shortage_qty"], **window_fns)
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("short_lines"),
            *(
                F.min(when(cume_dist >= q, shortage)).alias(name)
                for name, q in QUANTILES.items()
            ),
            F.max(shortage).alias("max_qty"),
        )
    )


def find_frequently_short_products(lines: DataFrame, top: int = 50) -> DataFrame:
    """Return the ``top`` products ranked by number of short lines.

    The counts are exact. Beyond the first few products they are too uniform for a frequent-items
    sketch to rank, and an exact count per product shuffles only slightly more data.
    """
    line_count = col("approx_short_lines")
    top_products = (
        filter_has_product(short_lines(lines))
        .groupBy("product_id")
        .agg(count("*").alias("approx_short_lines"))
        .orderBy(line_count.desc(), "product_id")
        .limit(top)
    )
    entry = struct((-line_count).alias("fewest_last"), "product_id", line_count)
    return (
        top_products.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries"))
        .select(
            "col.product_id",
            "col.approx_short_lines",
            (col("pos") + 1).alias("product_rank"),
        )
    )


def estimate_rolling_shortages(
    orders: DataFrame, lines: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count short lines and estimate distinct orders and products per rolling window.

    Each window spans ``window_days`` UTC dates. Lines are pre-aggregated by day, so only the
    daily sketches are exploded across windows.
    """
    daily_sketches = (
        _get_dated_shortages(orders, filter_has_product(lines))
        .groupBy(utc_date("due_at").alias("due_date"))
        .agg(
            count("*").alias("lines"),
            distinct_sketch(col("order_id")).alias("orders"),
            distinct_sketch(col("product_id")).alias("products"),
        )
    )
    return (
        daily_sketches.withColumn(
            "days_in", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_sub("due_date", "days_in").alias("start_date"))
        .agg(
            F.sum("lines").alias("short_lines"),
            estimate_merged_distinct("orders").alias("approx_orders"),
            estimate_merged_distinct("products").alias("approx_products"),
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null, empty string and approximate distinct counts for each column.

    Each table is scanned once.
    """
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    profiles = []
    for field in df.schema:
        column = col(field.name)
        is_empty = column == "" if field.dataType == TEXT else lit(False)
        profiles.append(
            struct(
                lit(table).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                count_if(is_empty).alias("empty_count"),
                estimate_distinct(column).alias("approx_distinct"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _get_dated_shortages(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return join_due_times(
        short_lines(lines), filter_open_orders(orders).filter(col("due_at").isNotNull())
    )
