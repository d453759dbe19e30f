"""Tests for core operators against brute-force references and under data skew."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from stocktrace.errors import VerificationError
from stocktrace.operators.core import compare, joins, ordered, ranges
from stocktrace.session import MAX_GROUP_ROWS
from tests.support import (
    at,
    to_multiset,
    get_executed_plan,
    create_df,
    rows,
    scratch_sizes,
    settings,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(params=[5, 10_000], ids=["split", "whole"])
def any_group_limit(request, spark):
    with settings(spark, {MAX_GROUP_ROWS: request.param}):
        yield


def create_skewed_df(spark, num_rows=60_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_skew_join_applies_between_two_aggregations(spark):
    key_counts_df = (
        spark.range(20_000).groupBy((col("id") % 5_000).alias("key")).count()
    )

    def get_join_plan(join_fn):
        joined_df = join_fn(create_skewed_df(spark), key_counts_df, "key")
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
        )

    with settings(spark, SHUFFLE_JOIN_CONF):
        assert "skew=true" in get_join_plan(joins.join)
        assert "skew=true" not in get_join_plan(
            lambda left, right, key: left.join(right, key)
        )


def test_existence_joins_do_not_duplicate_rows_or_match_null_keys(spark):
    keys_df = create_df(spark, "id string", [("a",), ("a",), ("A",), (None,)])
    lookup_df = create_df(spark, "id string", [("a",), ("a",), (None,)])
    assert to_multiset(joins.semi_join(keys_df, lookup_df, "id")) == {("a",): 2}
    assert to_multiset(joins.anti_join(keys_df, lookup_df, "id")) == {
        ("A",): 1,
        (None,): 1,
    }
    flagged_df = joins.flag_matches(keys_df, lookup_df, "id", "found")
    assert to_multiset(flagged_df) == {
        ("a", True): 2,
        ("A", False): 1,
        (None, False): 1,
    }


def test_lookup_join_returns_distinct_matches_or_one_null_row(spark):
    keys_df = create_df(spark, "id string", [("a",), ("b",), ("A",), ("A",), (None,)])
    lookup_rows = [("a", 1), ("a", 1), ("a", 2), ("b", None), ("c", 3), (None, 4)]
    result_df = joins.lookup_join_many(
        keys_df, create_df(spark, "id string, value int", lookup_rows), "id"
    )
    expected_matches = [("a", 1, True), ("a", 2, True), ("b", None, True)]
    assert to_multiset(result_df) == to_multiset(
        [*expected_matches, *[("A", None, False)] * 2, (None, None, False)]
    )


def test_lookup_join_splits_skewed_partition(spark):
    keys_df = spark.range(6_000).toDF("key")
    # AQE splits skewed partitions by map task, and would coalesce this small input into one task.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with settings(spark, SHUFFLE_JOIN_CONF | small_partition_conf):
        plan = get_executed_plan(
            joins.lookup_join_many(keys_df, create_skewed_df(spark), "key")
        )
    assert any("skew=true" in line and "Inner" in line for line in plan.splitlines())


def test_window_columns_match_sequential_reference(spark, any_group_limit):
    rng = Random(3)
    keys = rng.choices(["hot", None, "a", "b", "c"], [30, 10, 1, 1, 1], k=150)
    data = [(key, n, rng.choice([None, -3, 1, 8, n])) for n, key in enumerate(keys)]
    expected = []
    for key in set(keys):
        group = [row for row in data if row[0] == key]
        positions = [None, *(row[1] for row in group), None]
        for index, row in enumerate(group):
            values = [value for *_, value in group[: index + 1] if value is not None]
            window_values = (
                sum(values),
                max(values, default=None),
                positions[index],
                positions[index + 2],
            )
            expected.append(
                (*row, *window_values, sum(value or 0 for *_, value in group))
            )
    rng.shuffle(data)

    result_df = ordered.with_window_columns(
        create_df(spark, "key string, place int, value bigint", data),
        "key",
        ["place"],
        sum=ordered.running_sum("value"),
        max=ordered.running_max("value"),
        before=ordered.previous("place"),
        after=ordered.next_value("place"),
        whole=ordered.group_sum("value"),
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_group_of_identical_rows_is_split_across_partitions(spark):
    duplicates_df = spark.range(0, 40_000, 1, 4).select(
        lit("hot").alias("key"), lit(2).alias("value")
    )
    conf = {
        MAX_GROUP_ROWS: 1_000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        running_sum_df = ordered.with_window_columns(
            duplicates_df, "key", ["value"], sum=ordered.running_sum("value")
        )
        actual = rows(running_sum_df.select("sum", spark_partition_id()))
    assert sorted(value for value, _ in actual) == list(accumulate([2] * 40_000))
    assert (
        max(Counter(partition_id for _, partition_id in actual).values()) < 40_000 / 3
    )


def test_time_window_aggregates_match_range_join(spark, any_group_limit):
    rng = Random(5)
    timestamps = [at("1970-01-01") + timedelta(hours=hours) for hours in range(-8, 9)]
    events = [(rng.randrange(25), rng.choice([*timestamps, None])) for _ in range(90)]
    members = [(rng.choice("aab"), rng.randrange(28)) for _ in range(50)]
    windows = [(rng.choice("abc"), *rng.choices(timestamps, k=2)) for _ in range(60)]
    facts = [
        (group, item, time, 1)
        for group, item in members
        for event_item, time in events
        if event_item == item
    ]
    items_by_window = defaultdict(list)
    for group, start, end in set(windows):
        items_by_window[group, start, end] = [
            item
            for owner, item, time, _ in facts
            if owner == group and time and start <= time < end
        ]

    windows_df = create_df(
        spark, "owner string, window_start timestamp, window_end timestamp", windows
    )
    facts_df = create_df(spark, "owner string, item int, at timestamp, n int", facts)
    totals_df = ranges.sum_by_window(facts_df, windows_df, "owner", "at", ["n"])
    assert to_multiset(totals_df) == to_multiset(
        (*window, len(items)) for window, items in items_by_window.items()
    )
    counts_df = ranges.count_distinct_by_window(
        create_df(spark, "owner string, item int", members),
        create_df(spark, "item int, at timestamp", events),
        windows_df,
        by="owner",
        item="item",
        at="at",
    )
    assert to_multiset(counts_df) == to_multiset(
        (*window, len(set(items))) for window, items in items_by_window.items()
    )


def test_table_diff_counts_duplicates_and_distinguishes_null_positions(spark):
    common_rows = [("x", "y"), (None, None)]
    expected_df = create_df(
        spark, "a string, b string", [*common_rows, ("x", "y"), ("x", "y"), ("z", None)]
    )
    actual_df = create_df(spark, "a string, b string", [*common_rows, (None, "z")])
    assert to_multiset(compare.table_diff(expected_df, actual_df)) == to_multiset(
        [
            ("missing", "x", "y", 2),
            ("missing", "z", None, 1),
            ("unexpected", None, "z", 1),
        ]
    )
    assert compare.count_differences(expected_df, actual_df) == 4
    assert compare.count_differences(expected_df, expected_df.repartition(3)) == 0
    with pytest.raises(VerificationError, match="The copy differs"):
        compare.require_same_rows(expected_df, actual_df, "The copy")


def test_item_with_many_events_and_groups_does_not_cause_row_explosion(spark):
    timestamps = [at("2026-09-14") + timedelta(minutes=7 * n) for n in range(200)]
    windows = [(owner, timestamps[50], timestamps[120]) for owner in range(200)]
    with scratch_sizes() as write_sizes:
        counts_df = ranges.count_distinct_by_window(
            create_df(
                spark, "owner int, item int", [(owner, 1) for owner in range(200)]
            ),
            create_df(spark, "item int, at timestamp", [(1, ts) for ts in timestamps]),
            create_df(
                spark,
                "owner int, window_start timestamp, window_end timestamp",
                windows,
            ),
            by="owner",
            item="item",
            at="at",
        )
    assert to_multiset(counts_df) == to_multiset((*window, 1) for window in windows)
    assert sum(write_sizes) < 3_000
