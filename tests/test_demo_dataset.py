"""Tests for the generated 51-row demo dataset and its expected results."""

import pytest

from stocktrace.errors import VerificationError
from stocktrace.model import BUSINESS_SCHEMAS, Period
from stocktrace.operators import shortages
from stocktrace.plans.loading import jobs
from stocktrace.sources.generator import Sizes, expected_shortages, generate_tables
from tests.support import (
    at,
    to_multiset,
    create_df,
    create_dfs,
    rows,
    override_first_row,
)

EXPECTED_REPORTS = {
    "initial": [
        ("O001", "OL001", "P01", "S01", 4),
        ("O002", "OL003", "P03", "S03", 2),
        ("O003", "OL005", "P05", "S02", 3),
    ],
    "replenished": [
        ("O002", "OL003", "P03", "S03", 2),
        ("O003", "OL005", "P05", "S02", 3),
    ],
}


def create_lookup_requests(spark, label, *ids):
    return create_df(
        spark,
        "lookup_requests",
        [(n, label, id, None, None) for n, id in enumerate(ids)],
    )


def test_default_sizes_generate_expected_rows(spark, demo_rows):
    assert [len(table) for table in demo_rows.values()] == [3, 12, 12, 8, 16]
    assert demo_rows["suppliers"][2] == ("S03", "Demo Supplier 3", 4)
    assert demo_rows["products"][3] == ("P04", "S01", "Demo Product 04")
    assert demo_rows["sales_orders"][7] == ("O008", "Open", at("2026-09-21T12:00"))
    assert demo_rows["order_lines"][12] == ("OL013", "O007", "P01", 10, 10, 0)
    assert demo_rows["inventory"][0] == ("I001", "P01", "W01", 16, at("2026-09-14"))
    assert [row[3] for row in demo_rows["inventory"]] == [16, 20, 18, 20, 7] + [10] * 7
    for name, df in generate_tables(spark).items():
        assert df.schema.simpleString() == BUSINESS_SCHEMAS[name].simpleString()


def test_replenishment_updates_one_order_line_and_its_inventory(spark, demo_rows):
    replenished = generate_tables(spark, scenario="replenished")
    changed_rows = [
        row
        for name in replenished
        for row in to_multiset(replenished[name]) - to_multiset(demo_rows[name])
    ]
    assert changed_rows == [
        ("I001", "P01", "W01", 20, at("2026-09-14T01:00")),
        ("OL001", "O001", "P01", 10, 10, 0),
    ]


def test_rejects_unknown_scenarios_and_invalid_sizes(spark):
    with pytest.raises(ValueError, match="Unknown scenario"):
        generate_tables(spark, scenario="Initial")
    with pytest.raises(ValueError, match="need a supplier"):
        Sizes(suppliers=0)


def test_seed_verification_fails_on_result_mismatch(spark, monkeypatch):
    mismatched_shortages = expected_shortages(spark, scenario="replenished")
    monkeypatch.setattr(jobs, "expected_shortages", lambda *_: mismatched_shortages)
    with pytest.raises(VerificationError, match="OL001"):
        jobs.seed_load_verify(spark)


@pytest.mark.parametrize(
    ("status", "due_at", "is_reported"),
    [
        ("Open", "2026-09-14T00:00:00", True),
        ("Open", "2026-09-21T08:59:59+09:00", True),
        ("Open", "2026-09-21T00:00:00", False),
        ("Open", "2026-09-13T23:59:59", False),
        ("Closed", "2026-09-15T00:00:00", False),
        ("open", "2026-09-15T00:00:00", False),
    ],
)
def test_report_includes_only_open_orders_due_in_window(
    spark, demo_rows, status, due_at, is_reported
):
    tables = create_dfs(
        spark,
        override_first_row(demo_rows, "sales_orders", status=status, due_at=at(due_at)),
    )
    assert (
        rows(shortages.shortage_report(tables))
        == EXPECTED_REPORTS["initial"][0 if is_reported else 1 :]
    )


def test_reporting_window_is_configurable(spark, demo_rows):
    second_day = Period(at("2026-09-15"), at("2026-09-16"))
    report_df = shortages.shortage_report(create_dfs(spark, demo_rows), second_day)
    assert rows(report_df) == [EXPECTED_REPORTS["initial"][1]]
