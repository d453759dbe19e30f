"""Tests for query plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from stocktrace.operators.shortages import sort_report
from stocktrace.plans.acceptance.jobs import review_sample
from stocktrace.plans.quality.jobs import orphan_references
from stocktrace.plans.shortages import jobs
from stocktrace.plans.stock.jobs import product_stock_lookup
from stocktrace.sources.records import select_accepted_rows, validate_changes
from stocktrace.sources.tables import DataFolder
from tests.support import to_multiset, get_executed_plan, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(jobs.shortage_report(spark, small_dir))
    for predicate in (
        "EqualTo(status,Open)",
        "GreaterThanOrEqual(due_at",
        "LessThan(due_at",
    ):
        assert predicate in plan
    read_schemas = "".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert not re.search("shortage_qty|_name|lead_time|on_hand", read_schemas)


def test_report_is_sorted_by_order_and_line(spark, messy_dir):
    keys = [
        (order, line or "")
        for order, line, *_ in rows(jobs.shortage_report(spark, messy_dir))
    ]
    assert keys == sorted(keys)


def test_sort_distributes_duplicate_keys_across_partitions(spark):
    skewed_df = spark.range(0, 8_000, 1, 8).selectExpr(
        "if(id = 0, 'O1', 'O2') AS order_id", "'OL1' AS order_line_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_partition = to_multiset(
            sort_report(skewed_df).select(spark_partition_id())
        )
    assert max(rows_per_partition.values()) < 8_000 / 3


def test_order_flags_shuffle_each_table_once(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(jobs.order_shortage_flags(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (product_stock_lookup, 12),
        (jobs.supplier_short_orders, 11),
        (jobs.order_status_lookup, 8),
    ],
)
def test_distinct_join_keys_are_not_reshuffled(spark, small_dir, job, most):
    with settings(spark, NO_BROADCAST_CONF):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffle_count = plan.count("Exchange hashpartitioning")
    assert shuffle_count <= most


def test_foreign_keys_are_aggregated_before_parent_join(spark, small_dir):
    plan = (
        orphan_references(spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.findall(r"Join .*\n\W*(\w+)", plan) == ["Aggregate"] * 4


def test_rank_limits_apply_before_shuffle(spark, small_dir):
    for job in (jobs.top_short_products, review_sample):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, small_dir))
        )


def test_payload_is_parsed_once(spark, small_dir):
    validated_df = validate_changes(
        DataFolder(spark, small_dir)["source_records"], "order_lines"
    )
    assert get_executed_plan(select_accepted_rows(validated_df)).count("parseJson") == 1
