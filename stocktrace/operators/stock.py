"""Compare stock with demand for each product."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
)

from stocktrace.functions.instants import shift_timestamp, utc_date, within
from stocktrace.functions.quantities import (
    clamp_non_negative,
    zero_if_null,
    shortage_qty_or_zero,
    total,
)
from stocktrace.model import ID_PREFIXES, MAIN_WAREHOUSE, REPORTING_WEEK, Period, Tables
from stocktrace.operators.core.joins import join
from stocktrace.operators.core.ordered import with_window_columns, running_sum
from stocktrace.operators.orders import (
    join_due_times,
    get_max_lead_times,
    get_primary_suppliers,
    open_lines,
    filter_open_orders,
    filter_has_product,
)

# Lead times over ten years are treated as data entry errors.
MAX_LEAD_TIME_DAYS = 3650


def aggregate_stock_by_product(inventory: DataFrame) -> DataFrame:
    """Return each product's ``on_hand_qty`` across warehouses and its ``inventory_rows`` count."""
    return inventory.groupBy("product_id").agg(
        total("on_hand_qty").alias("on_hand_qty"), count("*").alias("inventory_rows")
    )


def aggregate_allocations_by_product(lines: DataFrame) -> DataFrame:
    """Return the total ``allocated_qty`` for each product referenced by the lines."""
    lines_by_product = filter_has_product(lines).groupBy("product_id")
    return lines_by_product.agg(total("allocated_qty").alias("allocated_qty"))


def with_stock(product_metrics: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add stock totals to a DataFrame with one row per product, using 0 if it has no inventory."""
    return product_metrics.join(
        aggregate_stock_by_product(inventory), "product_id", "left"
    ).fillna(0, ["on_hand_qty", "inventory_rows"])


def derive_inventory(
    products: DataFrame,
    lines: DataFrame,
    warehouse: str = MAIN_WAREHOUSE,
    snapshot_at: datetime = REPORTING_WEEK.start,
) -> DataFrame:
    """Build one inventory row per product, with stock equal to its allocations in any status."""
    id_suffix = substr("product_id", lit(2))
    return (
        _get_product_ids(products)
        .join(aggregate_allocations_by_product(lines), "product_id", "left")
        .select(
            concat(lit(ID_PREFIXES["inventory"]), id_suffix).alias("inventory_id"),
            "product_id",
            lit(warehouse).alias("warehouse_id"),
            zero_if_null("allocated_qty").alias("on_hand_qty"),
            lit(snapshot_at).alias("snapshot_at"),
        )
    )


def find_over_committed_stock(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return products whose allocations to open orders exceed their stock, with ``excess_qty``."""
    return (
        with_stock(
            aggregate_allocations_by_product(open_lines(lines, orders)), inventory
        )
        .withColumn("excess_qty", col("allocated_qty") - col("on_hand_qty"))
        .filter(col("allocated_qty") > col("on_hand_qty"))
        .withColumnRenamed("allocated_qty", "open_allocated_qty")
    )


def compute_stock_position(tables: Tables) -> DataFrame:
    """Return each product's stock with its open requested, allocated and shortage quantities.

    ``free_qty`` is the stock not allocated to open orders, and ``coverable_qty`` is the part of
    the shortage that this stock could cover.
    """
    demand = (
        open_lines(tables["order_lines"], tables["sales_orders"])
        .groupBy("product_id")
        .agg(
            count("*").alias("open_lines"),
            F.sum("requested_qty").alias("requested_qty"),
            F.sum("allocated_qty").alias("allocated_qty"),
            F.sum(shortage_qty_or_zero()).alias("shortage_qty"),
        )
    )
    product_metrics = (
        _get_product_ids(tables["products"])
        .join(demand, "product_id", "left")
        .fillna(0)
    )
    return (
        with_stock(product_metrics, tables["inventory"])
        .drop("inventory_rows")
        .withColumn("free_qty", col("on_hand_qty") - col("allocated_qty"))
        .withColumn(
            "coverable_qty", clamp_non_negative(least("shortage_qty", "free_qty"))
        )
    )


def project_stock(
    orders: DataFrame,
    lines: DataFrame,
    inventory: DataFrame,
    period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Project closing stock on each UTC date for products with open demand in the period.

    Overdue demand is deducted first, so ``projected_qty`` may be negative from the first date.
    """
    dates_by_column = {f"day_{index}": day for index, day in enumerate(period.dates)}
    due_date = utc_date("due_at")
    requested = col("requested_qty")
    demand = (
        _get_open_demand(orders.filter(col("due_at") < lit(period.end)), lines)
        .groupBy("product_id")
        .agg(
            bool_or(within(col("due_at"), period)).alias("is_due"),
            total(when(due_date < period.dates[0], requested)).alias("overdue"),
            *(
                total(when(due_date == day, requested)).alias(name)
                for name, day in dates_by_column.items()
            ),
        )
        .filter("is_due")
    )
    projected_qty = col("on_hand_qty") - col("overdue")
    daily_structs = []
    for name, day in dates_by_column.items():
        projected_qty = projected_qty - col(name)
        daily_structs.append(
            struct(
                lit(day).alias("stock_date"),
                col(name).alias("due_qty"),
                projected_qty.alias("projected_qty"),
            )
        )
    return with_stock(demand, inventory).select(
        "product_id", inline(array(*daily_structs))
    )


def build_reorder_proposals(
    tables: Tables, as_of: datetime = REPORTING_WEEK.start
) -> DataFrame:
    """Propose a reorder quantity, supplier and deadline where open demand exceeds stock.

    ``needed_at`` is when the stock runs out. A proposal is ``urgent`` if the supplier's lead
    time means that it should have been ordered before ``as_of``.
    """
    demand_by_due_time = (
        _get_open_demand(tables["sales_orders"], tables["order_lines"])
        .groupBy("product_id", "due_at")
        .agg(F.sum("requested_qty").alias("due_qty"))
    )
    cumulative_demand = with_window_columns(
        demand_by_due_time, "product_id", ["due_at"], demand_qty=running_sum("due_qty")
    )
    shortfall = col("demand_qty") - clamp_non_negative("on_hand_qty")
    reorders = (
        join(
            cumulative_demand,
            aggregate_stock_by_product(tables["inventory"]),
            "product_id",
            "left",
        )
        .filter(shortfall > 0)
        .groupBy("product_id")
        .agg(F.max(shortfall).alias("reorder_qty"), F.min("due_at").alias("needed_at"))
    )
    reorders_with_suppliers = join(
        reorders.join(get_primary_suppliers(tables["products"]), "product_id", "left"),
        get_max_lead_times(tables["suppliers"], MAX_LEAD_TIME_DAYS),
        "supplier_id",
        "left",
    )
    order_by_at = shift_timestamp(col("needed_at"), days=-col("lead_time_days"))
    return reorders_with_suppliers.select(
        *reorders.columns,
        "supplier_id",
        "lead_time_days",
        order_by_at.alias("order_by_at"),
        (order_by_at < lit(as_of)).alias("urgent"),
    )


def _get_product_ids(products: DataFrame) -> DataFrame:
    return filter_has_product(products).select("product_id").distinct()


def _get_open_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    demand_lines = filter_has_product(lines).filter(col("requested_qty") > 0)
    return join_due_times(
        demand_lines, filter_open_orders(orders).filter(col("due_at").isNotNull())
    )
