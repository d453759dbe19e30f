"""Tests for scratch, append-only and keyed tables, and the merges that use them."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from stocktrace.errors import InvalidDataError
from stocktrace.model import BIGINT, BUSINESS_SCHEMAS, TEXT, struct_of
from stocktrace.operators.changes import MergeTarget
from stocktrace.plans.ingestion import jobs
from stocktrace.sources import filesystem
from stocktrace.sources.catalog import Target
from stocktrace.sources.journal import AppendOnlyTable, KeyedTable
from stocktrace.sources.scratch import materialize, scratch_scope, get_shared_folder
from stocktrace.sources.tables import conform_to_schema
from tests.support import (
    at,
    to_multiset,
    create_df,
    rows,
    stopping_at_commit,
    write_tables,
)

SCHEMA = struct_of(key=TEXT, value=BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *data: create_df(spark, SCHEMA.toDDL(), data)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = materialize(spark.range(3)).inputFiles()[0]
        assert get_shared_folder(spark).removeprefix("file:") in file
    assert not filesystem.exists(spark, file)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_append_is_idempotent_per_version_and_hides_uncommitted_writes(
    spark, pairs, tmp_path
):
    table = AppendOnlyTable(spark, f"{tmp_path}/odd [name]", SCHEMA)
    with stopping_at_commit("odd"), pytest.raises(InterruptedError):
        table.append(1, pairs(("lost", 0)))
    assert rows(table.read()) == []

    table.append(1, pairs(("a", 1)))
    table.append(1, pairs(("replayed", 2)))
    table.append(2, pairs(("b", 3)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 3)])
    assert table.next_version() == 3


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, pairs, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", compact_after)
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), (None, 5)]
    table.initialize(pairs(*initial_rows))
    snapshot_df = table.read()
    table.initialize(pairs(("ignored", 0)))
    table.upsert(1, pairs(("a", 10), ("d", 11), ("d", 11)))
    table.upsert(2, pairs(("b", 20)), clear=pairs(("b", 0), ("c", 0), ("d", 0)))
    table.upsert(2, pairs(("replayed", 0)))
    table.upsert(3, pairs(("c", 30)))

    assert to_multiset(table.read()) == to_multiset(
        [("a", 10), ("b", 20), ("c", 30), (None, 5), (None, 5)]
    )
    assert to_multiset(snapshot_df) == to_multiset(initial_rows)
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert len(superseded_dirs) == (3 if compact_after == 2 else 0)
    assert not active_dirs & superseded_dirs


@pytest.mark.parametrize("stop_at", ["/changes/", "/rejected_"])
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, messy_dir, tmp_path, stop_at
):
    def read_merge_output(folder):
        target = MergeTarget(spark, folder, "order_lines")
        return to_multiset(target.table.read()), to_multiset(target.rejected.read())

    baseline_dir = f"{tmp_path}/smooth"
    retry_dir = f"{tmp_path}/rough"
    jobs.merge_line_changes(spark, messy_dir, baseline_dir)
    with stopping_at_commit(stop_at), pytest.raises(InterruptedError):
        jobs.merge_line_changes(spark, messy_dir, retry_dir)
    for _ in range(2):
        jobs.merge_line_changes(spark, messy_dir, retry_dir)
    merged_rows, rejected_rows = read_merge_output(baseline_dir)
    assert read_merge_output(retry_dir) == (merged_rows, rejected_rows)
    assert {row[-1] for row in rejected_rows} == {
        "malformed",
        "missing_value",
        "wrong_type",
        "bad_quantity",
    }


def test_ingestion_routes_every_record_to_target_table_or_quarantine(
    spark, messy, messy_dir
):
    target = Target.fresh(spark)
    outcomes = rows(jobs.ingest_source_records(spark, messy_dir, target=target))
    stored_tables = target.store(spark, jobs.INGESTED_SCHEMAS).tables()
    for name in BUSINESS_SCHEMAS:
        keys = [
            key
            for _, table, outcome, key, *_ in outcomes
            if (table, outcome) == (name, "accepted")
        ]
        assert keys and sorted(row[0] for row in rows(stored_tables[name])) == sorted(
            keys
        )
    rejected = {
        record_id: outcome
        for record_id, _, outcome, *_ in outcomes
        if outcome != "accepted"
    }
    assert to_multiset(stored_tables[jobs.QUARANTINE_TABLE]) == to_multiset(
        (record_id, *rest, rejected[record_id])
        for record_id, *rest in messy["source_records"]
        if record_id in rejected
    )


def test_as_of_report_applies_changes_up_to_timestamp(spark, demo_rows, tmp_path):
    def make_change_record(record_id, day, status):
        order = {"order_id": "O001", "status": status, "due_at": "2026-09-14T12:00:00Z"}
        return record_id, "sales_orders", at(day), json.dumps(order)

    # The order is closed and then reopened, but the two changes arrive out of order.
    records = [
        make_change_record(1, "2026-09-17", "Open"),
        make_change_record(2, "2026-09-15", "Closed"),
    ]
    folder = write_tables(tmp_path, {**demo_rows, "source_records": records})
    for cutoff, is_listed in (
        ("14T23:59", True),
        ("15T00:00", False),
        ("17T00:00", True),
    ):
        report_df = jobs.shortage_report_as_of(
            spark, folder, as_of=at(f"2026-09-{cutoff}")
        )
        assert [order for order, *_ in rows(report_df)] == ["O001"] * is_listed + [
            "O002",
            "O003",
        ]


def test_conform_to_schema_rejects_lossy_casts_and_missing_columns(spark):
    schema = BUSINESS_SCHEMAS["inventory"]
    raw_df = create_df(
        spark,
        "snapshot_at string, on_hand_qty int, note string, warehouse_id string, "
        "product_id string, inventory_id string",
        [("2026-09-14T09:00:00+09:00", 4, "extra", "W01", "P1", "I1")],
    )
    assert rows(conform_to_schema(raw_df, schema)) == [
        ("I1", "P1", "W01", 4, at("2026-09-14"))
    ]
    with pytest.raises(InvalidDataError, match="on_hand_qty is double"):
        conform_to_schema(
            raw_df.withColumn("on_hand_qty", raw_df.on_hand_qty / 8), schema
        )
    with pytest.raises(InvalidDataError, match="product_id is missing"):
        conform_to_schema(raw_df.drop("product_id"), schema)


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path):
    def merge_record(record_id, status, day):
        payload = json.dumps(
            {"order_id": "O1", "status": status, "due_at": "2026-09-20T00:00:00Z"}
        )
        record = (record_id, "sales_orders", at(f"2026-09-{day}"), payload)
        merged_df = target.merge(create_df(spark, "source_records", [record]))
        return rows(merged_df.select("status", "action"))

    target = MergeTarget(spark, str(tmp_path), "sales_orders")
    target.initialize(create_df(spark, "sales_orders", [("O1", "Pending", None)]))
    assert merge_record(1, "Closed", 18) == [("Closed", "updated")]
    assert merge_record(2, "Open", 15) == [("Closed", "kept")]
    assert merge_record(3, "Cancelled", 18) == [("Cancelled", "updated")]
