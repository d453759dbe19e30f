"""Tests that streaming results are independent of arrival order, batching and restarts."""

from random import Random

import pytest
from pyspark.sql.functions import input_file_name

from stocktrace.plans.streams import jobs
from stocktrace.session import MAX_GROUP_ROWS, get_shuffle_partitions
from stocktrace.sources.tables import DataFolder
from stocktrace.streaming.base import STATE_DEFAULTS
from stocktrace.streaming.lines import LineValidator
from stocktrace.streaming.receipts import (
    ClearedShortageTracker,
    HourlyReceiptAggregator,
    ReplenishmentProcessor,
)
from stocktrace.streaming.records import LatestInventoryTracker
from stocktrace.streaming.responses import RunRecorder
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    create_df,
    rows,
    scratch_plans,
    scratch_sizes,
    settings,
    get_reference_sql,
    write_tables,
)

STREAMED_TABLES = {
    jobs.stream_replenish_lines: "receipts",
    jobs.stream_receipts_hourly: "receipts",
    jobs.stream_shortage_cleared: "receipts",
    jobs.stream_latest_stock: "source_records",
    jobs.stream_shortage_watch: "source_records",
    jobs.stream_line_checks: "order_lines",
    jobs.stream_record_runs: "agent_responses",
}


def test_late_correction_retracts_cleared_shortage(spark, tmp_path):
    job = ClearedShortageTracker(
        create_df(spark, "order_lines", [("OL1", "O1", "P1", 9, 5, 4)]),
        f"{tmp_path}/out",
    )

    def process_receipt(receipt_id, quantity, hour):
        receipt = (
            receipt_id,
            "OL1",
            quantity,
            at(f"2026-09-14T{hour}"),
            at("2026-09-20"),
        )
        folder = write_tables(
            tmp_path / "data", {"receipts": [receipt]}, f"part-{receipt_id}"
        )
        return rows(job.drain(DataFolder(spark, folder).stream("receipts")))

    assert process_receipt(1, 4, "12") == [("OL1", 4, 1, at("2026-09-14T12"), True)]
    assert process_receipt(2, -1, "13") == [("OL1", 4, 1, at("2026-09-14T12"), False)]
    assert process_receipt(3, -1, "11") == []


def test_stream_reads_one_file_per_batch_and_quarantines_unmatched_receipts(
    spark, messy, tmp_path
):
    for part in range(2):
        folder = write_tables(
            tmp_path / "data", {"receipts": messy["receipts"][part::2]}, f"part-{part}"
        )
    job = ReplenishmentProcessor(
        create_df(spark, "order_lines", messy["order_lines"]), f"{tmp_path}/out"
    )
    query = job.start(DataFolder(spark, folder).stream("receipts", files_per_batch=1))
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    line_ids = {line[0] for line in messy["order_lines"]} - {None}
    unmatched = {
        row
        for row in messy["receipts"]
        if row[1] not in line_ids and row[2] is not None
    }
    assert job.lines.latest_version() == 2
    assert unmatched and to_multiset(job.unknown.read()) == to_multiset(unmatched)
    assert job.lines.read().count() == len(messy["order_lines"])
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicate, unique = (
        (receipt_id, "OL1", 2, at("2026-09-14"), at("2026-09-14"))
        for receipt_id in (1, 2)
    )
    folder = write_tables(
        tmp_path / "data", {"receipts": [duplicate] * 50_000 + [unique]}
    )
    lines_df = create_df(spark, "order_lines", [("OL1", "O1", "P1", 9, 1, 8)])
    job = ReplenishmentProcessor(lines_df, f"{tmp_path}/out")
    query = job.start(DataFolder(spark, folder).stream("receipts"), availableNow=True)
    query.awaitTermination()

    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert rows(job.result().select("allocated_qty", "receipt_count")) == [(5, 2)]


def test_every_line_is_either_accepted_or_quarantined(
    spark, messy, messy_dir, tmp_path
):
    data = DataFolder(spark, messy_dir)
    job = LineValidator(data["sales_orders"], data["products"], str(tmp_path))
    quarantined_df = job.drain(data.stream("order_lines")).drop("broken_rules")
    assert to_multiset(job.accepted()) + to_multiset(quarantined_df) == to_multiset(
        messy["order_lines"]
    )


def test_invalid_inventory_records_are_quarantined(spark, messy_dir, tmp_path):
    data = DataFolder(spark, messy_dir)
    job = LatestInventoryTracker(data["inventory"], str(tmp_path))
    job.drain(data.stream("source_records"))
    expected_outcomes = {
        "malformed",
        "missing_value",
        "wrong_type",
        "bad_time",
        "bad_quantity",
    }
    actual = set(rows(job.quarantine.read().select("target_table", "outcome")))
    assert actual == {("inventory", outcome) for outcome in expected_outcomes}


def test_answered_runs_are_pending_review_and_mismatched_responses_are_quarantined(
    spark, messy, messy_dir, tmp_path
):
    data = DataFolder(spark, messy_dir)
    job = RunRecorder(data["run_logs"], data["logged_runs"], str(tmp_path))
    job.drain(data.stream("agent_responses"))
    run_states_df = job.runs.read().selectExpr("actual IS NOT NULL", "review_result")
    assert set(rows(run_states_df)) == {(True, "pending-review"), (False, None)}

    contexts_by_log_id = {log[0]: log[2:7] for log in messy["run_logs"]}
    mismatched_ids = {
        (response_id,)
        for response_id, log_id, _, _, _, context, *_ in messy["agent_responses"]
        if not context or tuple(context.values()) != contexts_by_log_id.get(log_id)
    }
    assert to_multiset(job.foreign.read().select("response_id")) == to_multiset(
        mismatched_ids
    )


def test_batch_cost_is_independent_of_line_count_and_ledger_size(spark, tmp_path):
    lines = [(f"OL{n:04}", "O1", "P1", 2, 2 * (n % 2), 0) for n in range(2_000)]
    folder = write_tables(tmp_path / "data", {"order_lines": lines})
    for part in range(4):
        receipt_ids = range(10 * part, 10 * part + 10)
        receipts = [
            (n, f"OL{n:04}", 2, at("2026-09-14"), at("2026-09-14")) for n in receipt_ids
        ]
        write_tables(tmp_path / "data", {"receipts": receipts}, f"part-{part}")

    data = DataFolder(spark, folder)
    job = ClearedShortageTracker(data["order_lines"], f"{tmp_path}/out")
    # Truncate the source order lines: the job must not reread them after initialization.
    write_tables(tmp_path / "data", {"order_lines": []})
    with scratch_sizes() as scratch_row_counts:
        assert job.drain(data.stream("receipts", files_per_batch=1)).count() == 20
    assert max(scratch_row_counts) == 10
    assert (job.ledger.latest_version(), job.ledger.read().count()) == (4, 20)


@pytest.mark.parametrize(
    ("kind", "job", "static"),
    [
        (LineValidator, jobs.stream_line_checks, ("sales_orders", "products")),
        (RunRecorder, jobs.stream_record_runs, ("run_logs", "logged_runs")),
    ],
    ids=["lines", "responses"],
)
def test_batches_do_not_reread_static_tables(
    spark, messy, messy_dir, tmp_path, kind, job, static
):
    data = DataFolder(spark, write_tables(tmp_path / "data", messy))
    processor = kind(*data.pick(*static).values(), f"{tmp_path}/out")
    write_tables(tmp_path / "data", dict.fromkeys(static, []))
    result_df = processor.drain(data.stream(STREAMED_TABLES[job]))
    assert_matches_sql(result_df, get_reference_sql(job), messy_dir)


def test_skewed_product_and_line_ids_are_not_sorted_in_single_task(spark, tmp_path):
    lines = [(f"OL{max(n, 1_000)}", "O1", "P2", 1, 0, 1) for n in range(3_000)]
    # This line's minimum product ID has no supplier, so its receipt is excluded.
    lines.append(("OL1001", "O1", "P1", 1, 0, 1))
    hour = at("2026-09-14")
    receipts = [(n, f"OL{n}", 2, hour, hour) for n in (1_000, 1_001, 1_002)]
    tables = {
        "order_lines": lines,
        "products": [("P2", "S1", "Bolt")],
        "receipts": receipts,
    }
    data = DataFolder(spark, write_tables(tmp_path / "data", tables))
    with settings(spark, {MAX_GROUP_ROWS: 250}), scratch_plans() as plans:
        job = HourlyReceiptAggregator(
            data["order_lines"], data["products"], f"{tmp_path}/out"
        )
    file_name_dfs = [
        table.rows.select(input_file_name()) for table, plan in plans if "Sort " in plan
    ]
    assert max(max(to_multiset(df).values()) for df in file_name_dfs) <= 500
    assert rows(job.drain(data.stream("receipts"))) == [("S1", hour, 2, 4, 0)]


def test_line_validation_uses_shuffled_hash_join_for_large_lookups(
    spark, messy_dir, tmp_path
):
    data = DataFolder(spark, messy_dir)
    initial_partitions = get_shuffle_partitions(spark)
    job = LineValidator(data["sales_orders"], data["products"], str(tmp_path))
    with settings(
        spark, {MAX_GROUP_ROWS: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        query = job.start(data.stream("order_lines"), availableNow=True)
        query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert get_shuffle_partitions(spark) == initial_partitions
    assert_matches_sql(
        job.result(), get_reference_sql(jobs.stream_line_checks), messy_dir
    )
