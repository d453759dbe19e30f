"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task, which does not scale to a product on a third
of all lines or to a global ranking. Here oversized groups are range-partitioned into slices that
are processed in parallel. One summary row per slice then carries results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stocktrace.functions.quantities import zero_if_null
from stocktrace.operators.core.joins import Keys, join, to_key_list
from stocktrace.session import get_max_group_rows
from stocktrace.sources.scratch import ScratchTable, materialize

_GROUP, _ROW, _SLICE = "_group", "_row", "_slice"

# Slices are hashed to tasks, so several small ones per task balance better than one large one.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's partial result, given a window over the ordered rows of its slice."""
    summary: Column
    """The per-slice aggregate that other slices depend on."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the ordered slice summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Combine the partial result and the carry-over value into the final result."""


def running_sum(value: Column | str) -> WindowFunction:
    """Sum the non-null values up to and including the current row, defaulting to 0."""
    return WindowFunction(
        within=lambda rows: zero_if_null(F.sum(value).over(_cumulative_frame(rows, 0))),
        summary=F.sum(value),
        across=lambda summary, slices: zero_if_null(
            F.sum(summary).over(_cumulative_frame(slices, -1))
        ),
        combine=lambda partial, carry: partial + carry,
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Sum the non-null values over the row's entire group, defaulting to 0."""
    end = Window.unboundedFollowing
    return WindowFunction(
        within=lambda rows: zero_if_null(
            F.sum(value).over(_cumulative_frame(rows, end))
        ),
        summary=F.sum(value),
        across=lambda summary, slices: zero_if_null(
            F.sum(summary).over(_cumulative_frame(slices, end))
        ),
        combine=lambda partial, carry: carry,
    )


def running_max(value: Column | str) -> WindowFunction:
    """Compute the maximum non-null value up to and including the current row."""
    return WindowFunction(
        within=lambda rows: F.max(value).over(_cumulative_frame(rows, 0)),
        summary=F.max(value),
        across=lambda summary, slices: F.max(summary).over(
            _cumulative_frame(slices, -1)
        ),
        combine=greatest,
    )


def previous(value: Column | str) -> WindowFunction:
    """Get the previous row's value (lag). Values must be non-null and ascend in row order."""
    return WindowFunction(
        within=lambda rows: lag(value).over(rows),
        summary=F.max(value),
        across=lambda summary, slices: lag(summary).over(slices),
        combine=coalesce,
    )


def next_value(value: Column | str) -> WindowFunction:
    """Get the next row's value (lead). Values must be non-null and ascend in row order."""
    return WindowFunction(
        within=lambda rows: lead(value).over(rows),
        summary=F.min(value),
        across=lambda summary, slices: lead(summary).over(slices),
        combine=coalesce,
    )


def with_window_columns(
    rows: DataFrame | ScratchTable,
    by: Keys,
    order: Sequence[Column | str],
    **window_fns: WindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``by`` and sorted by ``order``.

    Column names in ``order`` sort ascending with nulls last; pass sort expressions for any other
    ordering. If ``by`` is empty, the whole table is one group. The input is materialized as a
    scratch table, unless it already is one, so that group sizes are exact rather than estimated.
    """
    table = rows if isinstance(rows, ScratchTable) else ScratchTable(rows)
    keys = to_key_list(by)
    order_by = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    max_group_rows = get_max_group_rows(table.rows.sparkSession)

    # The rows are read directly from files, so their ids are deterministic across task retries.
    with_row_id = table.rows.withColumn(_ROW, monotonically_increasing_id())
    if not keys:
        return _apply_sliced_window(
            with_row_id, table.count, keys, order_by, window_fns
        )
    if table.count <= max_group_rows:
        return _apply_window(table.rows, keys, order_by, window_fns)

    # Wrap the keys in a struct to make the join null-safe.
    with_group_key = with_row_id.withColumn(_GROUP, struct(*keys))
    sizes = table.rows.groupBy(*keys).count().filter(col("count") > max_group_rows)
    hot_keys = ScratchTable(
        sizes.select(struct(*keys).alias(_GROUP), "count"), rows=F.sum("count")
    )
    if not hot_keys.count:
        return _apply_window(table.rows, keys, order_by, window_fns)

    regular_rows = join(with_group_key, hot_keys.rows, _GROUP, "left_anti").drop(
        _GROUP, _ROW
    )
    skewed_rows = join(with_group_key, hot_keys.rows, _GROUP, "left_semi").drop(_GROUP)
    return _apply_window(regular_rows, keys, order_by, window_fns).unionByName(
        _apply_sliced_window(
            skewed_rows, hot_keys.measures["rows"], keys, order_by, window_fns
        )
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _apply_window(
    rows: DataFrame,
    keys: list[str],
    order_by: list[Column],
    window_fns: dict[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: fn.within(window) for name, fn in window_fns.items()}
    )


def _apply_sliced_window(
    rows: DataFrame,
    row_count: int,
    keys: list[str],
    order_by: list[Column],
    window_fns: dict[str, WindowFunction],
) -> DataFrame:
    spark = rows.sparkSession
    num_tasks = min(
        row_count // get_max_group_rows(spark) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # The row id lets a range boundary fall between identical rows. Boundaries are sampled and so
    # non-deterministic; materialize the slices before reading them twice.
    sliced = materialize(
        rows.repartitionByRange(num_tasks * _SLICES_PER_TASK, *keys, *order_by, _ROW)
        .withColumn(_SLICE, spark_partition_id())
        .drop(_ROW)
    )
    slice_key = struct(*keys, _SLICE)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carries = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*(fn.summary.alias(name) for name, fn in window_fns.items()))
        .select(
            slice_key.alias(_GROUP),
            *(
                fn.across(col(name), summary_window).alias(f"_{name}")
                for name, fn in window_fns.items()
            ),
        )
    )
    partials = _apply_window(sliced, [*keys, _SLICE], order_by, window_fns).withColumn(
        _GROUP, slice_key
    )
    combined = {
        name: fn.combine(col(name), col(f"_{name}")) for name, fn in window_fns.items()
    }
    return (
        partials.join(carries, _GROUP)
        .withColumns(combined)
        .drop(_SLICE, *carries.columns)
    )
