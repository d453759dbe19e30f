"""Summaries of open shortages by supplier, product and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    get,
    grouping,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from stocktrace.functions.instants import utc_date, utc_week
from stocktrace.functions.quantities import is_short, shortage_qty_or_zero, total
from stocktrace.model import REPORTING_WEEK, Period, Tables
from stocktrace.operators.core.joins import join, union_all
from stocktrace.operators.core.ordered import with_window_columns, running_sum
from stocktrace.operators.orders import (
    join_due_times,
    get_earliest_due_times,
    get_primary_suppliers,
    open_lines,
    filter_open_orders,
    filter_placed_orders,
    short_lines,
    filter_has_product,
)
from stocktrace.sources.scratch import ScratchTable, materialize

# A product is in a class if higher-ranked products total less than this percentage of the shortage.
ABC_LIMITS = {"A": 80, "B": 95}

# Inclusive upper bound of each age band, in days relative to the report date.
AGE_BANDS = {"past_over_28": -29, "past_8_28": -8, "past_1_7": -1, "window": 6}


def build_supplier_scorecard(
    tables: Tables, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Summarize each supplier's open lines and shortages in the period, ranked by shortage."""
    lines = join_due_times(
        tables["order_lines"], filter_open_orders(tables["sales_orders"]), period
    )
    supplier_metrics = (
        join(lines, get_primary_suppliers(tables["products"]), "product_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_short()).alias("short_lines"),
            count_distinct(when(is_short(), col("order_id"))).alias("short_orders"),
            count_distinct(when(is_short(), col("product_id"))).alias("short_products"),
            F.sum(shortage_qty_or_zero()).alias("shortage_qty"),
        )
    )
    suppliers = tables["suppliers"].select("supplier_id").dropna().distinct()
    scorecards = materialize(
        suppliers.join(supplier_metrics, "supplier_id", "left")
        .fillna(0)
        .withColumn("short_share", try_divide("short_lines", "line_count"))
    )
    tie_counts = scorecards.groupBy("shortage_qty").count()
    ranks = with_window_columns(
        tie_counts, [], [desc("shortage_qty")], through=running_sum("count")
    ).select("shortage_qty", (col("through") - col("count") + 1).alias("shortage_rank"))
    return join(scorecards, ranks, "shortage_qty").select(
        *scorecards.columns, "shortage_rank"
    )


def build_shortage_rollup(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up open shortages by due week, supplier and product, with subtotals and a grand total."""
    grains = ("product", "supplier", "week", "total")
    dimensions = ("week_start", "supplier_id", "product_id")
    dated_lines = join_due_times(short_lines(lines), filter_open_orders(orders))
    shortages = (
        join(dated_lines, get_primary_suppliers(products), "product_id")
        .filter(col("due_at").isNotNull())
        .withColumn("week_start", utc_week("due_at"))
    )
    # A rollup of empty input has no grand total, so add a placeholder row that affects no metric.
    placeholder = lines.sparkSession.range(1).select()
    grain_index = sum(grouping(dimension).cast("int") for dimension in dimensions)
    return (
        union_all([shortages, placeholder])
        .rollup(*dimensions)
        .agg(
            get(lit(list(grains)), grain_index).alias("grain"),
            count("order_id").alias("short_lines"),
            count_distinct("order_id").alias("short_orders"),
            total("shortage_qty").alias("shortage_qty"),
        )
        .filter((col("short_lines") > 0) | (col("grain") == "total"))
        .select("grain", *dimensions, "short_lines", "short_orders", "shortage_qty")
    )


def find_top_short_products(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    period: Period = REPORTING_WEEK,
    top_n: int = 3,
) -> DataFrame:
    """Return each supplier's ``top_n`` products, by largest shortage and then earliest due time."""
    product_shortages = (
        join_due_times(short_lines(lines), filter_open_orders(orders), period)
        .groupBy("product_id")
        .agg(
            F.sum("shortage_qty").alias("shortage_qty"),
            count_distinct("order_id").alias("short_orders"),
            F.min("due_at").alias("first_due_at"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task needs all of a supplier's rows.
    rank_window = Window.partitionBy("supplier_id").orderBy(
        desc("shortage_qty"), "first_due_at", "product_id"
    )
    return (
        product_shortages.join(get_primary_suppliers(products), "product_id")
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select("supplier_id", "product_rank", *product_shortages.columns)
    )


def build_shortage_pareto(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank products by open shortage and classify them as A, B or C by cumulative share."""
    product_shortages = ScratchTable(
        open_lines(filter_has_product(short_lines(lines)), orders)
        .groupBy("product_id")
        .agg(F.sum("shortage_qty").alias("shortage_qty")),
        units=total("shortage_qty"),
    )
    ranked = with_window_columns(
        product_shortages,
        [],
        [desc("shortage_qty"), "product_id"],
        product_rank=running_sum(lit(1)),
        cumulative_qty=running_sum("shortage_qty"),
    )
    preceding_qty = col("cumulative_qty") - col("shortage_qty")
    # Integer arithmetic avoids floating-point error at the class boundaries.
    class_exprs = (
        when(
            preceding_qty <= (product_shortages.measures["units"] * percent - 1) // 100,
            name,
        )
        for name, percent in ABC_LIMITS.items()
    )
    return ranked.withColumn("abc_class", coalesce(*class_exprs, lit("C")))


def build_backlog_ageing(
    orders: DataFrame, lines: DataFrame, as_of: date = REPORTING_WEEK.dates[0]
) -> DataFrame:
    """Group open orders and their shortages into age bands by due date relative to ``as_of``."""
    days_until_due = date_diff(utc_date("due_at"), lit(as_of))
    age_band = coalesce(
        when(days_until_due.isNull(), "undated"),
        *(
            when(days_until_due <= upper_bound, name)
            for name, upper_bound in AGE_BANDS.items()
        ),
        lit("later"),
    )
    order_shortage_qty = col("lacking")
    order_shortages = lines.groupBy("order_id").agg(
        F.sum(shortage_qty_or_zero()).alias("lacking")
    )
    return (
        get_earliest_due_times(filter_open_orders(orders))
        .join(order_shortages, "order_id", "left")
        .groupBy(age_band.alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            count_if(order_shortage_qty.isNull()).alias("empty_orders"),
            count_if(order_shortage_qty > 0).alias("short_orders"),
            total(order_shortage_qty).alias("shortage_qty"),
            try_divide(
                count_if(order_shortage_qty == 0), count(order_shortage_qty)
            ).alias("complete_share"),
        )
    )


def build_fill_rate_trend(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each supplier's fill rate by due week and over a rolling four-week window."""
    requested = col("requested_qty")
    allocated = col("allocated_qty")
    valid_lines = lines.filter((requested > 0) & allocated.between(0, requested))
    # Window partitions stay small: one row per calendar week, however many lines a supplier has.
    supplier_window = Window.partitionBy("supplier_id").orderBy(unix_date("week_start"))
    rolling_window = supplier_window.rangeBetween(-3 * 7, 0)
    return (
        join(
            join_due_times(valid_lines, filter_placed_orders(orders)),
            get_primary_suppliers(products),
            "product_id",
        )
        .filter(col("due_at").isNotNull())
        .groupBy("supplier_id", utc_week("due_at").alias("week_start"))
        .agg(
            F.sum(requested).alias("requested_qty"),
            F.sum(allocated).alias("allocated_qty"),
        )
        .withColumn("fill_rate", allocated / requested)
        .withColumn(
            "fill_rate_4w",
            F.sum(allocated).over(rolling_window)
            / F.sum(requested).over(rolling_window),
        )
    )


def find_sole_blocking_suppliers(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count, per supplier, the open orders short of its products and those that only it blocks.

    An order that has a short line with an unknown supplier has no sole blocking supplier.
    """
    blockers = materialize(
        join(
            open_lines(short_lines(lines), orders),
            get_primary_suppliers(products),
            "product_id",
            "left",
        )
        .groupBy("order_id", "supplier_id")
        .agg(F.sum("shortage_qty").alias("shortage_qty"))
    )
    is_sole_blocker = col("count") == 1
    return (
        join(
            blockers.dropna(subset="supplier_id"),
            blockers.groupBy("order_id").count(),
            "order_id",
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("short_orders"),
            count_if(is_sole_blocker).alias("sole_orders"),
            total(when(is_sole_blocker, col("shortage_qty"))).alias(
                "sole_shortage_qty"
            ),
        )
    )
