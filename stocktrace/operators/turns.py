"""Parallel greedy allocation of shared stock to orders by priority.

The input has one row per order and product: ``order_id``, ``product_id``, the order's
``need_qty``, the product's ``free_qty`` and the priority columns that rank the orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_and, coalesce, col, lit

from stocktrace.functions.quantities import zero_if_null
from stocktrace.operators.core.joins import join, union_all, anti_join
from stocktrace.operators.core.ordered import with_window_columns, running_sum
from stocktrace.operators.graph.components import find_connected_components
from stocktrace.session import get_max_group_rows
from stocktrace.sources.scratch import ScratchTable, materialize

_QUEUE = "_queue"


def filter_feasible_demand(needs: DataFrame) -> DataFrame:
    """Keep the demand of orders that free stock could fill completely, ignoring other orders."""
    return anti_join(needs, needs.filter(col("need_qty") > col("free_qty")), "order_id")


def fill_orders_by_priority(needs: DataFrame, priority: Sequence[str]) -> DataFrame:
    """Return the ids of the orders filled by all-or-nothing allocation in priority order.

    The result is identical to processing the orders sequentially. Each pass resolves the orders
    whose outcome does not depend on pending ones: those that can be filled even if all earlier
    orders are, and those that can no longer be filled. The first pass resolves nearly all orders.

    A chain of dependent orders would take one pass per order, so the remainder is split into
    queues that share no scarce product and are processed in parallel. Only a queue that is too
    large for one task needs further passes, each of which also resolves the head of that queue.
    """
    sort_columns = [*priority, "order_id"]
    max_rows = get_max_group_rows(needs.sparkSession)
    pending = ScratchTable(filter_feasible_demand(needs))
    filled_dfs = []

    def apply_allocations(
        filled_orders: DataFrame, demand: ScratchTable
    ) -> ScratchTable:
        filled_dfs.append(materialize(filled_orders))
        remaining = ScratchTable(
            filter_feasible_demand(_get_remaining_demand(demand.rows, filled_dfs[-1]))
        )
        demand.discard()
        return remaining

    while not filled_dfs or pending.count:
        pending = apply_allocations(_certain_to_fit(pending, sort_columns), pending)
        if pending.count <= max_rows:
            # With this few rows, processing a single queue is faster than splitting it.
            filled_dfs.append(
                _walk_queues(pending.rows.withColumn(_QUEUE, lit("")), sort_columns)
            )
            break
        if _QUEUE not in pending.rows.columns:
            pending = ScratchTable(_with_queues(pending.rows))
        pending = apply_allocations(
            _walk_queues(
                _get_queue_heads(pending, sort_columns, max_rows), sort_columns
            ),
            pending,
        )
    return union_all(filled_dfs)


def _with_queues(needs: DataFrame) -> DataFrame:
    """Add a queue id for each connected component of orders linked by scarce products.

    A product with enough stock for all its remaining demand blocks no order and creates no link.
    """
    is_scarce = (F.sum("need_qty") > F.max("free_qty")).alias("is_scarce")
    scarce_products = needs.groupBy("product_id").agg(is_scarce).filter("is_scarce")
    scarce_demand = materialize(
        join(needs, scarce_products, "product_id").select("order_id", "product_id")
    )
    order_vertices = scarce_demand.groupBy("order_id").agg(
        F.min("product_id").alias("vertex")
    )
    components = find_connected_components(
        join(scarce_demand, order_vertices, "order_id").select("product_id", "vertex")
    )
    labeled_demand = join(
        needs, join(order_vertices, components, "vertex", "left"), "order_id", "left"
    )
    return labeled_demand.select(
        *needs.columns, coalesce("root", "vertex", "order_id").alias(_QUEUE)
    )


def _get_queue_heads(
    needs: ScratchTable, turn: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the first ``max_rows`` rows of each queue, excluding any order split by the limit."""
    ranked = with_window_columns(needs, _QUEUE, turn, place=running_sum(lit(1)))
    overflow_orders = ranked.filter(col("place") == max_rows + 1)
    return anti_join(
        ranked.filter(col("place") <= max_rows), overflow_orders, "order_id"
    )


def _certain_to_fit(needs: ScratchTable, turn: Sequence[str]) -> DataFrame:
    return (
        with_window_columns(needs, "product_id", turn, claimed=running_sum("need_qty"))
        .groupBy("order_id")
        .agg(bool_and(col("claimed") <= col("free_qty")).alias("fits"))
        .filter("fits")
        .select("order_id")
    )


def _get_remaining_demand(needs: DataFrame, filled_orders: DataFrame) -> DataFrame:
    """Remove the filled orders from the demand and deduct their quantities from ``free_qty``.

    Deducting a lower-priority order's quantity never blocks a higher-priority one, because it was
    filled only if there was enough stock for all orders ahead of it.
    """
    used_stock = (
        join(needs, filled_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("need_qty").alias("used_qty"))
    )
    return (
        join(
            join(needs, filled_orders, "order_id", "left_anti"),
            used_stock,
            "product_id",
            "left",
        )
        .withColumn("free_qty", col("free_qty") - zero_if_null("used_qty"))
        .drop("used_qty")
    )


def _walk_queues(needs: DataFrame, turn: Sequence[str]) -> DataFrame:
    # Nested so that it is serialized by value and executors do not need this package installed.
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, queue_rows in groupby(rows, key=itemgetter(0)):
            used_stock, filled_ids = {}, []
            for order_id, order_rows in groupby(queue_rows, key=itemgetter(1)):
                totals = [
                    (product_id, used_stock.get(product_id, 0) + qty, free_qty)
                    for *_, product_id, qty, free_qty in order_rows
                ]
                if all(total_qty <= free_qty for _, total_qty, free_qty in totals):
                    used_stock.update(
                        (product_id, total_qty) for product_id, total_qty, _ in totals
                    )
                    filled_ids.append(order_id)
            yield pa.record_batch({"order_id": pa.array(filled_ids, pa.string())})

    return (
        needs.repartition(_QUEUE)
        .sortWithinPartitions(_QUEUE, *(asc_nulls_last(name) for name in turn))
        .select(_QUEUE, "order_id", "product_id", "need_qty", "free_qty")
        .mapInArrow(allocate_partition, "order_id string")
    )
