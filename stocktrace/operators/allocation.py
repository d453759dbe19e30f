"""Propose stock allocations, releases and transfers. No unit is allocated twice.

Priority-based allocation does not need a sequential loop: the quantity available to a line is
the stock minus a running sum of earlier demand, which Spark computes in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_micros, when

from stocktrace.functions.quantities import clamp_non_negative, shortage_qty_or_zero
from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators.core.joins import flag_matches, join
from stocktrace.operators.core.ordered import (
    with_window_columns,
    running_max,
    running_sum,
)
from stocktrace.operators.orders import (
    join_due_times,
    open_lines,
    filter_open_orders,
    short_lines,
    filter_has_product,
)
from stocktrace.operators.stock import aggregate_allocations_by_product, with_stock
from stocktrace.operators.turns import filter_feasible_demand, fill_orders_by_priority
from stocktrace.sources.scratch import materialize


def free_stock(orders: DataFrame, lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the unallocated ``free_qty`` of each product on open lines, floored at 0."""
    free_qty = clamp_non_negative(col("on_hand_qty") - col("allocated_qty"))
    allocations = aggregate_allocations_by_product(open_lines(lines, orders))
    return with_stock(allocations, inventory).select(
        "product_id", free_qty.alias("free_qty")
    )


def allocate_free_stock(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allocate free stock to open lines with a shortage, earliest due first, until it runs out."""
    sort_keys = ["due_at", "order_id", "order_line_id", "shortage_qty"]
    shortages = _get_open_shortages(orders, lines).select("product_id", *sort_keys)
    running_demand = with_window_columns(
        shortages, "product_id", sort_keys, claimed=running_sum("shortage_qty")
    )
    remaining_qty = col("free_qty") - (col("claimed") - col("shortage_qty"))
    return join(
        running_demand, free_stock(orders, lines, inventory), "product_id"
    ).select(
        "product_id",
        "order_id",
        "order_line_id",
        "due_at",
        "shortage_qty",
        least("shortage_qty", clamp_non_negative(remaining_qty)).alias("granted_qty"),
    )


def release_over_commitments(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Release open-order allocations that exceed a product's stock, latest due first."""
    allocated_lines = filter_has_product(lines).filter(col("allocated_qty") > 0)
    overallocated = (
        with_stock(
            aggregate_allocations_by_product(open_lines(allocated_lines, orders)),
            inventory,
        )
        .withColumn("stock_qty", clamp_non_negative("on_hand_qty"))
        .filter(col("allocated_qty") > col("stock_qty"))
        .select("product_id", "stock_qty")
    )
    allocations = (
        join(
            join_due_times(allocated_lines, filter_open_orders(orders)),
            overallocated,
            "product_id",
        )
        .groupBy("product_id", "order_id", "due_at", "stock_qty")
        .agg(F.sum("allocated_qty").alias("held_qty"))
    )
    running_allocations = with_window_columns(
        allocations,
        "product_id",
        ["due_at", "order_id"],
        claimed=running_sum("held_qty"),
    )
    released_qty = least("held_qty", col("claimed") - col("stock_qty"))
    return running_allocations.filter(released_qty > 0).select(
        "product_id",
        "order_id",
        "due_at",
        "held_qty",
        (col("held_qty") - released_qty).alias("kept_qty"),
        released_qty.alias("released_qty"),
    )


def reallocation_transfers(
    orders: DataFrame, lines: DataFrame, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Reallocate units from orders due after the period to cover shortages due within it.

    Recipients are sorted earliest due first and donors latest due first. Running sums per product
    give each order a quantity interval, and each recipient-donor overlap becomes a transfer.
    """
    is_recipient = col("takes")
    candidates = (
        join_due_times(filter_has_product(lines), filter_open_orders(orders))
        .filter(col("due_at") >= lit(period.start))
        .withColumn("takes", col("due_at") < lit(period.end))
        .withColumn(
            "qty",
            when(is_recipient, shortage_qty_or_zero()).otherwise(col("allocated_qty")),
        )
        .filter(col("qty") > 0)
        .withColumn("turn", unix_micros("due_at") * when(is_recipient, 1).otherwise(-1))
        .groupBy("product_id", "takes", "turn", "order_id")
        .agg(F.sum("qty").alias("qty"))
    )
    intervals = with_window_columns(
        candidates,
        ["product_id", "takes"],
        ["turn", "order_id"],
        end=running_sum("qty"),
    ).select(
        "product_id",
        "takes",
        (col("end") - col("qty")).alias("start"),
        struct("end", "order_id").alias("stretch"),
    )
    # Every overlap begins at the start of one of its two intervals, so a single sweep over the
    # start points finds all overlaps without joining recipients to donors.
    sweep = with_window_columns(
        intervals,
        "product_id",
        ["start", "takes"],
        taker=running_max(when(is_recipient, col("stretch"))),
        giver=running_max(when(~is_recipient, col("stretch"))),
    )
    start = col("start")
    recipient_end = col("taker.end")
    donor_end = col("giver.end")
    return sweep.filter((recipient_end > start) & (donor_end > start)).select(
        "product_id",
        col("giver.order_id").alias("from_order_id"),
        col("taker.order_id").alias("to_order_id"),
        (least(recipient_end, donor_end) - start).alias("moved_qty"),
    )


def whole_order_allocation(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allocate free stock only to orders that can be filled completely, earliest due first.

    An order that cannot be completed consumes no stock, so later orders may still be ``filled``.
    """
    demand = _compute_order_demand(orders, lines, inventory)
    return _compute_order_outcomes(demand, demand, ["due_at"])


def best_stock_allocation(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allocate free stock, aiming to maximize the number of completely ``filled`` orders.

    This is a multidimensional knapsack problem, which has no efficient exact solution. A greedy
    heuristic ranks orders by cost: the share of each product's free stock they would consume,
    weighted by how oversubscribed the product is. The result is always feasible and maximal
    (no further order can be added).
    """
    demand = _compute_order_demand(orders, lines, inventory)
    candidates = materialize(filter_feasible_demand(demand))
    demand_qty = F.sum("need_qty")
    free_qty = F.max("free_qty")
    prices = candidates.groupBy("product_id").agg(
        (clamp_non_negative(demand_qty - free_qty) / demand_qty / free_qty).alias(
            "unit_price"
        )
    )
    # Sum as decimals so the result is independent of row order and ties are deterministic.
    cost = F.sum((col("need_qty") * col("unit_price")).cast("decimal(28,9)"))
    costs = (
        join(candidates, prices, "product_id")
        .groupBy("order_id")
        .agg(cost.alias("cost"))
    )
    return _compute_order_outcomes(
        demand, join(candidates, costs, "order_id"), ["cost", "due_at"]
    )


def _get_open_shortages(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return join_due_times(
        filter_has_product(short_lines(lines)), filter_open_orders(orders)
    )


def _compute_order_demand(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    demand = (
        _get_open_shortages(orders, lines)
        .groupBy("order_id", "due_at", "product_id")
        .agg(F.sum("shortage_qty").alias("need_qty"))
    )
    return materialize(join(demand, free_stock(orders, lines, inventory), "product_id"))


def _compute_order_outcomes(
    demand: DataFrame, candidates: DataFrame, priority: Sequence[str]
) -> DataFrame:
    order_totals = demand.groupBy("order_id", "due_at").agg(
        F.sum("need_qty").alias("need_qty")
    )
    return flag_matches(
        order_totals,
        fill_orders_by_priority(candidates, priority),
        "order_id",
        "filled",
    )
