"""Generate a valid, deterministic demo dataset of any size, along with its expected shortages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from stocktrace.functions.instants import shift_timestamp
from stocktrace.functions.numbering import (
    block_parent,
    round_robin_parent,
    lookup_or_zero,
    format_id,
)
from stocktrace.model import (
    ID_PREFIXES,
    INITIAL,
    OPEN,
    REPLENISHED,
    REPORTING_WEEK,
    SCENARIOS,
)
from stocktrace.operators.replenishment import replenish
from stocktrace.operators.shortages import with_shortage
from stocktrace.operators.stock import derive_inventory
from stocktrace.sources.scratch import materialize

# Each demo order has two lines of ten units and is due at noon, on a repeating cycle of days.
LINES_PER_ORDER = 2
UNITS_PER_LINE = 10
DUE_DAY_CYCLE = 15
DUE_HOUR = 12

# Shortage quantity by line position within each block of sixteen lines.
SHORTAGE_CYCLE = 16
UNITS_SHORT = {1: 4, 3: 2, 5: 3}

# The replenished scenario: the first line receives four units, an hour into the reporting week.
RESTOCKED_LINE = 1
RESTOCKED_UNITS = 4
RESTOCKED_AFTER_HOURS = 1


@dataclass(frozen=True)
class Sizes:
    """Number of suppliers, products and orders to generate. The defaults yield 51 rows in total."""

    suppliers: int = 3
    products: int = 12
    orders: int = 8

    def __post_init__(self) -> None:
        if min(self.suppliers, self.products, self.orders) < 0:
            raise ValueError(f"Sizes cannot be negative: {self}")
        if (self.orders and not self.products) or (
            self.products and not self.suppliers
        ):
            raise ValueError(
                f"Orders need a product, and products need a supplier: {self}"
            )

    @property
    def lines(self) -> int:
        return self.orders * LINES_PER_ORDER

    def id_of(self, table: str, row_number: Column) -> Column:
        """Return the ID of a table's n-th row, zero-padded so that IDs sort in numeric order."""
        row_count, min_digits = {
            "suppliers": (self.suppliers, 2),
            "products": (self.products, 2),
            "inventory": (self.products, 3),
            "sales_orders": (self.orders, 3),
            "order_lines": (self.lines, 3),
        }[table]
        return format_id(
            ID_PREFIXES[table], row_number, max(len(str(row_count)), min_digits)
        )


def generate_tables(
    spark: SparkSession, sizes: Sizes = Sizes(), scenario: str = INITIAL
) -> dict[str, DataFrame]:
    """Generate the five business tables for the ``initial`` or ``replenished`` scenario.

    Values derive from row numbers alone. Only inventory, a sum over all lines, is materialized.
    """
    _validate_scenario(scenario)
    n = col("id")
    start = lit(REPORTING_WEEK.start)

    suppliers = spark.range(1, sizes.suppliers + 1).select(
        sizes.id_of("suppliers", n).alias("supplier_id"),
        format_id("Demo Supplier ", n, 1).alias("supplier_name"),
        (n + 1).alias("lead_time_days"),
    )
    products = spark.range(1, sizes.products + 1).select(
        sizes.id_of("products", n).alias("product_id"),
        sizes.id_of("suppliers", round_robin_parent(n, sizes.suppliers)).alias(
            "supplier_id"
        ),
        format_id("Demo Product ", n, 2).alias("product_name"),
    )
    orders = spark.range(1, sizes.orders + 1).select(
        sizes.id_of("sales_orders", n).alias("order_id"),
        lit(OPEN).alias("status"),
        shift_timestamp(start, days=(n - 1) % DUE_DAY_CYCLE, hours=DUE_HOUR).alias(
            "due_at"
        ),
    )
    lines = spark.range(1, sizes.lines + 1).select(
        sizes.id_of("order_lines", n).alias("order_line_id"),
        sizes.id_of("sales_orders", block_parent(n, LINES_PER_ORDER)).alias("order_id"),
        sizes.id_of("products", round_robin_parent(n, sizes.products)).alias(
            "product_id"
        ),
        lit(UNITS_PER_LINE).cast("bigint").alias("requested_qty"),
        (UNITS_PER_LINE - lookup_or_zero(UNITS_SHORT, n % SHORTAGE_CYCLE)).alias(
            "allocated_qty"
        ),
    )
    product_number = substr("product_id", lit(2)).cast("bigint")
    inventory = derive_inventory(products, lines).withColumn(
        "inventory_id", sizes.id_of("inventory", product_number)
    )
    tables = {
        "suppliers": suppliers,
        "products": products,
        "inventory": materialize(inventory),
        "sales_orders": orders,
        "order_lines": with_shortage(lines),
    }
    if scenario == INITIAL:
        return tables

    receipt = spark.range(1).select(
        n.alias("receipt_id"),
        sizes.id_of("order_lines", lit(RESTOCKED_LINE)).alias("order_line_id"),
        lit(RESTOCKED_UNITS).cast("bigint").alias("qty"),
        shift_timestamp(start, hours=RESTOCKED_AFTER_HOURS).alias("received_at"),
    )
    return replenish(tables, receipt)


def expected_shortages(
    spark: SparkSession, sizes: Sizes = Sizes(), scenario: str = INITIAL
) -> DataFrame:
    """Compute the expected shortage report for the reporting week from line numbers alone.

    Uses no table reads or joins, so it serves as an independent check of a loaded dataset.
    """
    _validate_scenario(scenario)
    line_number = col("id")
    order_number = block_parent(line_number, LINES_PER_ORDER)
    product_number = round_robin_parent(line_number, sizes.products)
    received_by_line = (
        {RESTOCKED_LINE: RESTOCKED_UNITS} if scenario == REPLENISHED else {}
    )
    shortage_qty = lookup_or_zero(
        UNITS_SHORT, line_number % SHORTAGE_CYCLE
    ) - lookup_or_zero(received_by_line, line_number)
    return (
        spark.range(1, sizes.lines + 1)
        .filter(
            (shortage_qty > 0)
            & (
                round_robin_parent(order_number, DUE_DAY_CYCLE)
                <= len(REPORTING_WEEK.dates)
            )
        )
        .select(
            sizes.id_of("sales_orders", order_number).alias("order_id"),
            sizes.id_of("order_lines", line_number).alias("order_line_id"),
            sizes.id_of("products", product_number).alias("product_id"),
            sizes.id_of(
                "suppliers", round_robin_parent(product_number, sizes.suppliers)
            ).alias("supplier_id"),
            shortage_qty.alias("shortage_qty"),
        )
    )


def _validate_scenario(scenario: str) -> None:
    if scenario not in SCENARIOS:
        raise ValueError(f"Unknown scenario {scenario!r}; choose from {SCENARIOS}")
