"""Validate goods receipts, apply them and measure their effect on shortages.

A receipt may be delivered more than once. Rows with the same ``receipt_id`` are duplicates and
are counted once. Negative receipts are corrections and are applied like any other receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stocktrace.functions.instants import utc_date
from stocktrace.functions.quantities import (
    clamp_non_negative,
    zero_if_null,
    shortage_qty,
    shortage_qty_or_zero,
    total,
    unallocated_qty,
)
from stocktrace.model import REPLENISHED, REPORTING_WEEK, SCENARIOS, Period, Tables
from stocktrace.operators.core.compare import table_diff
from stocktrace.operators.core.joins import flag_matches, join, semi_join
from stocktrace.operators.core.ordered import with_window_columns, running_sum
from stocktrace.operators.orders import (
    filter_due_in_period,
    open_lines,
    filter_open_orders,
)
from stocktrace.operators.shortages import with_shortage
from stocktrace.sources.scratch import materialize


def deduplicate_valid_receipts(receipts: DataFrame) -> DataFrame:
    """Drop receipts with a null order line id or quantity, and deduplicate the rest."""
    return (
        receipts.filter(col("order_line_id").isNotNull() & col("qty").isNotNull())
        .select("receipt_id", "order_line_id", "qty", "received_at")
        .distinct()
    )


def aggregate_receipts_by_line(receipts: DataFrame) -> DataFrame:
    """Return ``received_qty``, ``receipt_count`` and ``last_received_at`` per order line id."""
    return (
        deduplicate_valid_receipts(receipts)
        .groupBy("order_line_id")
        .agg(
            F.sum("qty").alias("received_qty"),
            count("*").alias("receipt_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def with_received_qty(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``received_qty`` to each line, defaulting to 0 for lines without receipts."""
    receipt_totals = aggregate_receipts_by_line(receipts).select(
        "order_line_id", "received_qty"
    )
    return join(lines, receipt_totals, "order_line_id", "left").select(
        *lines.columns, zero_if_null("received_qty").alias("received_qty")
    )


def replenish_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add each line's ``received_qty`` to its allocation, uncapped, and recompute its shortage."""
    return _allocate_received(with_received_qty(lines, receipts))


def compute_replenishment_diff(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the multiset difference between the lines before and after applying the receipts.

    Unchanged rows appear on both sides and cancel out, so only changed rows are compared.
    """
    is_changed = (col("received_qty") != 0) | ~col("shortage_qty").eqNullSafe(
        shortage_qty()
    )
    before = materialize(with_received_qty(lines, receipts).filter(is_changed))
    return table_diff(
        before.drop("received_qty"), _allocate_received(before).drop("received_qty")
    )


def replenish_inventory(
    inventory: DataFrame, lines: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Add each product's ``received_qty`` to its stock and advance its snapshot timestamp.

    A receipt counts once for each distinct product on its line, even if the line is duplicated.
    """
    receipts_by_product = (
        join(
            lines.select("order_line_id", "product_id"),
            aggregate_receipts_by_line(receipts),
            "order_line_id",
        )
        .distinct()
        .groupBy("product_id")
        .agg(
            F.sum("received_qty").alias("received_qty"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    received_qty = zero_if_null("received_qty")
    return (
        join(inventory, receipts_by_product, "product_id", "left")
        .withColumn("on_hand_qty", col("on_hand_qty") + received_qty)
        .withColumn("snapshot_at", greatest("snapshot_at", "last_received_at"))
        .select(*inventory.columns, received_qty.alias("received_qty"))
    )


def replenish(tables: Tables, receipts: DataFrame) -> dict[str, DataFrame]:
    """Return all tables, with the receipts applied to order lines and, if present, inventory."""
    lines = tables["order_lines"]
    updated_tables = {"order_lines": replenish_lines(lines, receipts)}
    if "inventory" in tables:
        updated_tables["inventory"] = replenish_inventory(
            tables["inventory"], lines, receipts
        )
    return {
        **tables,
        **{name: df.drop("received_qty") for name, df in updated_tables.items()},
    }


def expand_lines_by_scenario(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Explode each line into one row per ``scenario``, with that scenario's allocation."""
    allocated_qty = col("allocated_qty")
    added_qty = when(col("scenario") == REPLENISHED, col("received_qty")).otherwise(0)
    return (
        with_received_qty(lines, receipts)
        .withColumn("scenario", explode(lit(list(SCENARIOS))))
        .withColumn("allocated_qty", allocated_qty + added_qty)
        .drop("received_qty", "shortage_qty")
    )


def audit_receipts(
    receipts: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Assign each receipt a ``verdict`` before it is applied.

    The verdict is the first match among ``no_quantity``, ``unknown_line``, ``not_open`` (the line
    has no open order), ``correction`` (negative quantity), ``excess`` (the line's cumulative
    receipts exceed its unallocated quantity) and ``ok``.
    """
    deduplicated = receipts.groupBy(
        "receipt_id", "order_line_id", "qty", "received_at"
    ).agg(count("*").alias("copies"))
    running_totals = with_window_columns(
        deduplicated,
        "order_line_id",
        ["received_at", "receipt_id"],
        running_qty=running_sum("qty"),
    )
    referenced_lines = semi_join(lines, receipts, "order_line_id")
    line_summary = (
        flag_matches(
            referenced_lines, filter_open_orders(orders), "order_id", "is_open"
        )
        .groupBy("order_line_id")
        .agg(
            bool_or("is_open").alias("is_open"),
            zero_if_null(F.max(unallocated_qty())).alias("lacking"),
        )
    )
    verdict = (
        when(zero_if_null("qty") == 0, "no_quantity")
        .when(col("is_open").isNull(), "unknown_line")
        .when(~col("is_open"), "not_open")
        .when(col("qty") < 0, "correction")
        .when(col("running_qty") > col("lacking"), "excess")
        .otherwise("ok")
    )
    return join(running_totals, line_summary, "order_line_id", "left").select(
        "receipt_id",
        "order_line_id",
        "qty",
        "copies",
        when(col("order_line_id").isNotNull(), col("running_qty")).alias("running_qty"),
        verdict.alias("verdict"),
    )


def compare_order_scenarios(
    orders: DataFrame,
    lines: DataFrame,
    receipts: DataFrame,
    period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Return open orders due in the period that have a shortage before or after the receipts.

    ``effect`` is ``resolved``, ``new``, ``reduced``, ``worse`` or ``unchanged``. A surplus on one
    line does not offset a shortage on another.
    """
    due_lines = semi_join(
        lines, filter_due_in_period(filter_open_orders(orders), period), "order_id"
    )
    before = col("initial_qty")
    after = col("replenished_qty")
    effect = (
        when(after == 0, "resolved")
        .when(before == 0, "new")
        .when(after < before, "reduced")
        .when(after > before, "worse")
        .otherwise("unchanged")
    )
    return (
        with_received_qty(due_lines, receipts)
        .groupBy("order_id")
        .agg(
            F.sum(shortage_qty_or_zero()).alias("initial_qty"),
            F.sum(clamp_non_negative(unallocated_qty() - col("received_qty"))).alias(
                "replenished_qty"
            ),
        )
        .filter((before > 0) | (after > 0))
        .withColumn("effect", effect)
    )


def compute_shortage_burndown(
    orders: DataFrame,
    lines: DataFrame,
    receipts: DataFrame,
    period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Return the open shortages, net of receipts, at the end of each UTC date in the period.

    Dates stay pivoted into columns until the last step, so lines are scanned and shuffled once
    rather than once per date.
    """
    dates_by_column = {f"day_{index}": day for index, day in enumerate(period.dates)}
    cumulative_receipts = (
        deduplicate_valid_receipts(receipts)
        .groupBy("order_line_id")
        .agg(
            *(
                F.sum(when(utc_date("received_at") <= day, col("qty"))).alias(name)
                for name, day in dates_by_column.items()
            )
        )
    )
    line_shortages = (
        join(lines, cumulative_receipts, "order_line_id", "left")
        .select(
            "order_id",
            *(
                clamp_non_negative(unallocated_qty() - zero_if_null(c)).alias(c)
                for c in dates_by_column
            ),
        )
        .filter(greatest(lit(0), *dates_by_column) > 0)
    )
    order_shortages = (
        open_lines(line_shortages, orders)
        .groupBy("order_id")
        .agg(
            *(
                count_if(col(name) > 0).alias(f"{name}_lines")
                for name in dates_by_column
            ),
            *(F.sum(name).alias(name) for name in dates_by_column),
        )
    )
    daily_structs = (
        struct(
            lit(day).alias("as_of_date"),
            total(f"{name}_lines").alias("short_lines"),
            count_if(col(name) > 0).alias("short_orders"),
            total(name).alias("shortage_qty"),
        )
        for name, day in dates_by_column.items()
    )
    return order_shortages.agg(array(*daily_structs).alias("days")).select(
        inline("days")
    )


def _allocate_received(lines: DataFrame) -> DataFrame:
    allocated_qty = col("allocated_qty") + col("received_qty")
    return with_shortage(lines.withColumn("allocated_qty", allocated_qty))
