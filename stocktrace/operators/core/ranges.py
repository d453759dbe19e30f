"""Aggregations over many time windows at once, without a range join.

A range join duplicates a high-volume supplier's facts for every window queried. Here the window
bounds are sorted together with the facts, and each total is the difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from stocktrace.model import Period
from stocktrace.operators.core.joins import (
    Keys,
    join,
    to_key_list,
    semi_join,
    union_all,
)
from stocktrace.operators.core.ordered import with_window_columns, previous, running_sum
from stocktrace.sources.scratch import ScratchTable, materialize

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


def has_window() -> Column:
    """Check whether both window bounds are non-null."""
    return col("window_start").isNotNull() & col("window_end").isNotNull()


def with_default_window(df: DataFrame, default: Period) -> DataFrame:
    """Set the window to the default period for rows where either bound is null."""
    return df.withColumns(
        {
            bound: when(has_window(), col(bound)).otherwise(lit(fallback))
            for bound, fallback in zip(
                WINDOW_BOUND_COLUMNS, (default.start, default.end)
            )
        }
    )


def is_in_window(at: str) -> Column:
    """Check whether timestamp ``at`` falls within ``[window_start, window_end)``."""
    return (col(at) >= col("window_start")) & (col(at) < col("window_end"))


def sum_by_window(
    facts: DataFrame, windows: DataFrame, by: Keys, at: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per group and window, over facts whose timestamp ``at`` is in the window.

    ``windows`` must have non-null ``by`` columns, ``window_start`` and ``window_end``
    (exclusive). The result has one row per distinct window; a reversed window sums to 0.
    """
    keys = to_key_list(by)
    start, end = (col(bound) for bound in WINDOW_BOUND_COLUMNS)
    bounds = (
        windows.select(*keys, *WINDOW_BOUND_COLUMNS)
        .distinct()
        .select(
            "*",
            inline(
                array(
                    struct(start.alias(at), lit(-1).alias("sign")),
                    struct(greatest(start, end).alias(at), lit(1).alias("sign")),
                )
            ),
        )
    )
    increments = (
        facts.filter(col(at).isNotNull())
        .groupBy(*keys, at)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    # Facts have a null sign and sort after bounds with the same timestamp, so the running sum at
    # a bound covers only strictly earlier facts.
    running_totals = with_window_columns(
        union_all([bounds, increments]),
        keys,
        [at, "sign"],
        **{f"{name}_before": running_sum(name) for name in measures},
    )
    return (
        running_totals.filter(col("sign").isNotNull())
        .groupBy(*keys, *WINDOW_BOUND_COLUMNS)
        .agg(
            *(
                F.sum(col("sign") * col(f"{name}_before")).alias(name)
                for name in measures
            )
        )
    )


def count_distinct_by_window(
    members: DataFrame,
    times: DataFrame,
    windows: DataFrame,
    by: Keys,
    item: str,
    at: str,
) -> DataFrame:
    """Count each group's distinct items with an event in each window, as ``items``.

    ``members`` maps groups to items, and ``times`` holds any number of event timestamps per item.

    Items with a single timestamp reduce to a sum per window. Other items are counted at their
    first event in the window: one with no predecessor, or whose predecessor is before the window
    start. This depends only on which gap between consecutive window bounds an event falls into,
    so events are deduplicated per item and gap, and gaps are compared by rank. For ranks,
    ``a < b`` if and only if they share a binary prefix followed by 0 in ``a`` and 1 in ``b``.
    Grouping by these prefixes turns the inequality into an equality, so this case also reduces
    to a sum per window.
    """
    keys = to_key_list(by)
    query_windows = windows.select(*keys, *WINDOW_BOUND_COLUMNS).distinct()
    group_items = materialize(
        semi_join(members, query_windows, keys).select(*keys, item).distinct()
    )
    item_events = semi_join(times.select(item, at).dropna(), group_items, item)
    item_stats = ScratchTable(
        item_events.groupBy(item).agg(
            F.min(at).alias(at), (F.min(at) < F.max(at)).alias("recurs")
        ),
        recurring=count_if("recurs"),
    )
    keyed_events = item_stats.rows.filter(~col("recurs")).select(
        item, at, inline(_sentinel_prefix())
    )
    keyed_windows = query_windows.select("*", inline(_sentinel_prefix()))
    if item_stats.measures["recurring"]:
        recurring = semi_join(
            times.select(item, at).dropna(), item_stats.rows.filter("recurs"), item
        )
        prefix_events, prefix_windows = _key_by_gap_prefix(
            recurring, query_windows, item, at
        )
        keyed_events = keyed_events.unionByName(prefix_events)
        keyed_windows = keyed_windows.unionByName(prefix_windows)
    facts = join(group_items, keyed_events, item).withColumn("items", lit(1))
    return (
        sum_by_window(facts, keyed_windows, [*keys, "bit", "prefix"], at, ["items"])
        .groupBy(*keys, *WINDOW_BOUND_COLUMNS)
        .agg(F.sum("items").alias("items"))
    )


def _key_by_gap_prefix(
    times: DataFrame, query_windows: DataFrame, item: str, at: str
) -> tuple[DataFrame, DataFrame]:
    """Return events and windows keyed by the binary prefixes of a gap rank.

    Events are deduplicated per item and gap, and use the gap of the item's previous event.
    Windows use the gap they start in.
    """
    bounds = query_windows.select(
        explode(array(*WINDOW_BOUND_COLUMNS)).alias(at), lit(1).alias("step")
    ).distinct()
    timeline = ScratchTable(union_all([bounds, times.distinct()]), gaps=count("step"))
    num_bits = timeline.measures["gaps"].bit_length()
    # Events have a null step, so they sort after a bound with the same timestamp.
    ranked = with_window_columns(timeline, [], [at, "step"], gap=running_sum("step"))

    first_per_gap = (
        ranked.filter(isnull("step")).groupBy(item, "gap").agg(F.min(at).alias(at))
    )
    previous_gap = col("before")
    prefixes = when(previous_gap.isNull(), _sentinel_prefix()).otherwise(
        _binary_prefixes(previous_gap, 0, num_bits)
    )
    with_previous = with_window_columns(
        first_per_gap, item, ["gap"], before=previous("gap")
    )
    starts = ranked.dropna(subset="step").select(col(at).alias("window_start"), "gap")
    return (
        with_previous.select(item, at, inline(prefixes)),
        join(query_windows, starts, "window_start").select(
            *query_windows.columns, inline(_binary_prefixes(col("gap"), 1, num_bits))
        ),
    )


def _sentinel_prefix() -> Column:
    return array(struct(lit(-1).alias("bit"), lit(0).cast("bigint").alias("prefix")))


def _binary_prefixes(number: Column, bit_value: int, num_bits: int) -> Column:
    """Return each bit position where ``number`` has ``bit_value``, with its higher-order bits."""
    positions = F.filter(
        sequence(lit(0), lit(max(num_bits - 1, 0))),
        lambda bit: getbit(number, bit) == bit_value,
    )
    return transform(
        positions,
        lambda bit: struct(
            bit.alias("bit"),
            call_function("shiftright", number, bit + 1).alias("prefix"),
        ),
    )
