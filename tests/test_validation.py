"""Tests that validation reports exactly the rules each data defect violates."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from stocktrace.errors import InvalidDataError
from stocktrace.model import BUSINESS_SCHEMAS
from stocktrace.operators import quarantine, validation
from stocktrace.operators.quarantine import (
    PUBLICATION_SCHEMAS,
    QUARANTINE_PREFIX,
    split_dataset,
)
from stocktrace.operators.validation import find_violations, require_valid
from stocktrace.plans.quality import jobs
from stocktrace.sources.catalog import Target
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_dfs,
    rows,
    count_table_scans,
    scratch_plans,
    settings,
    get_reference_sql,
    override_first_row,
    write_tables,
)

# (table, first-row overrides, expected violations); strict mode raises on the first violation.
VIOLATION_CASES = {
    "empty key": ("inventory", {"inventory_id": ""}, [("blank_key", "")]),
    "repeated key": (
        "order_lines",
        {"order_line_id": "OL002"},
        [("duplicate_key", "OL002")],
    ),
    "null name": ("suppliers", {"supplier_name": None}, [("null_value", "S01")]),
    "unknown supplier": (
        "products",
        {"supplier_id": "s01"},
        [("orphan_reference", "P01")],
    ),
    "no order": (
        "order_lines",
        {"order_id": None},
        [("null_value", "OL001"), ("orphan_reference", "OL001")],
    ),
    "no stock": ("inventory", {"on_hand_qty": 0}, [("over_committed", "P01")]),
    "negative stock": (
        "inventory",
        {"on_hand_qty": -1},
        [("negative_quantity", "I001"), ("over_committed", "P01")],
    ),
    "second stock row": (
        "inventory",
        {"product_id": "P02", "warehouse_id": "W02"},
        [
            ("duplicate_stock", "I001"),
            ("duplicate_stock", "I002"),
            ("over_committed", "P01"),
        ],
    ),
    "negative allocation": (
        "order_lines",
        {"allocated_qty": -(2**63)},
        [("negative_quantity", "OL001"), ("wrong_shortage", "OL001")],
    ),
    "excess allocation": (
        "order_lines",
        {"allocated_qty": 11},
        [
            ("over_allocated", "OL001"),
            ("wrong_shortage", "OL001"),
            ("over_committed", "P01"),
        ],
    ),
    "stale shortage": (
        "order_lines",
        {"shortage_qty": 99},
        [("wrong_shortage", "OL001")],
    ),
}


@pytest.mark.parametrize("defect", VIOLATION_CASES)
def test_defect_is_reported_and_fails_strict_validation(spark, demo_rows, defect):
    table, overrides, violations = VIOLATION_CASES[defect]
    tables = create_dfs(spark, override_first_row(demo_rows, table, **overrides))
    assert to_multiset(
        find_violations(tables).select("rule_name", "row_key")
    ) == to_multiset(violations)
    rule, key = violations[0]
    with pytest.raises(InvalidDataError, match=f"{rule} in {table}.* row '{key}'"):
        require_valid(tables)


def test_closed_orders_are_excluded_from_committed_stock(spark, demo_rows):
    closed_order_data = override_first_row(demo_rows, "sales_orders", status="Closed")
    require_valid(
        create_dfs(
            spark, override_first_row(closed_order_data, "inventory", on_hand_qty=10)
        )
    )


@pytest.mark.parametrize("kind", ["double", "string", "boolean"])
def test_quantities_require_integer_type(spark, demo_rows, kind):
    tables = create_dfs(spark, demo_rows)
    tables["inventory"] = tables["inventory"].withColumn(
        "on_hand_qty", col("on_hand_qty").cast(kind)
    )
    with pytest.raises(InvalidDataError, match=f"on_hand_qty is {kind}"):
        find_violations(tables)


def test_strict_validation_starts_with_keys_of_first_table(spark, messy_dir):
    with pytest.raises(InvalidDataError, match="blank_key in suppliers"):
        jobs.validate_dataset(spark, messy_dir, strict=True)


def test_publish_preserves_all_rows_and_is_idempotent(spark, messy, messy_dir):
    target = Target.fresh(spark)
    store = target.store(spark, PUBLICATION_SCHEMAS)
    first_run_counts = to_multiset(
        jobs.quarantine_and_publish(spark, messy_dir, target)
    )
    assert (
        to_multiset(jobs.quarantine_and_publish(spark, messy_dir, target))
        == first_run_counts
    )
    for name in BUSINESS_SCHEMAS:
        quarantined_df = store.table(QUARANTINE_PREFIX + name).drop("outcome")
        assert to_multiset(store.table(name)) + to_multiset(
            quarantined_df
        ) == to_multiset(messy[name])


def test_shortage_repair_is_idempotent(spark, messy, messy_dir, tmp_path):
    assert rows(jobs.repair_stored_shortage(spark, messy_dir, str(tmp_path)))
    repaired_df = spark.read.parquet(f"{tmp_path}/order_lines.parquet")
    assert repaired_df.count() == len(messy["order_lines"])
    assert not rows(jobs.repair_stored_shortage(spark, str(tmp_path)))


def test_line_validation_avoids_shuffle_with_few_orphans(spark, demo_rows):
    due_at = demo_rows["sales_orders"][0][2]
    orders = [(f"O{n}", "Open" if n else "Closed", due_at) for n in range(20_000)]
    lines = [(f"OL{n}", f"O{n}", "P01", 1, 0, 1) for n in range(20_001)]
    lines += [("closed", "O0", "P02", 99, 99, 0), ("open", "O1", "P02", 21, 21, 0)]
    tables = create_dfs(
        spark, {**demo_rows, "sales_orders": orders, "order_lines": lines}
    )
    # The published orders exceed this broadcast threshold.
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), scratch_plans() as plans:
        split_tables = split_dataset(tables)
    (validation_plan,) = (plan for table, plan in plans if table.count == len(lines))
    assert "Exchange hashpartitioning" not in validation_plan
    quarantined_df = split_tables[QUARANTINE_PREFIX + "order_lines"].select(
        "order_line_id", "outcome"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("OL20000", "orphan"), ("open", "over_committed")]
    )
    assert split_tables["order_lines"].count() == len(lines) - 2


def test_each_split_output_scans_validated_lines_once(spark, messy):
    split_tables = split_dataset(
        create_dfs(spark, {name: messy[name] for name in BUSINESS_SCHEMAS})
    )
    for name in ("order_lines", QUARANTINE_PREFIX + "order_lines"):
        plan = split_tables[name]._jdf.queryExecution().optimizedPlan().toString()
        scans = [
            node for node in plan.splitlines() if "Relation" in node and "_qty" in node
        ]
        # One scan of all lines, plus one of the small subset revalidated against product stock.
        assert len(scans) == 2


def test_published_rows_are_counted_and_validated_on_read_back(spark, messy_dir):
    with patch.object(
        validation, "fail_on_first", wraps=validation.fail_on_first
    ) as validation_spy:
        counts_df = jobs.quarantine_and_publish(spark, messy_dir)
    assert count_table_scans(counts_df) == {
        QUARANTINE_PREFIX + name: 1 for name in BUSINESS_SCHEMAS
    }
    # Only the stock rules still scan the published tables at this stage.
    scans = count_table_scans(*validation_spy.call_args.args)
    assert (scans["products"], scans["sales_orders"], scans["order_lines"]) == (0, 1, 1)


@pytest.mark.parametrize(
    "defect",
    ["empty key", "repeated key", "unknown supplier", "no order", "stale shortage"],
)
def test_job_fails_when_published_data_is_invalid(spark, demo_rows, messy_dir, defect):
    table, overrides, ((rule, key), *_) = VIOLATION_CASES[defect]
    split_tables = create_dfs(spark, override_first_row(demo_rows, table, **overrides))
    for name in BUSINESS_SCHEMAS:
        split_tables[QUARANTINE_PREFIX + name] = (
            split_tables[name].withColumn("outcome", lit("")).limit(0)
        )
    with (
        patch.object(quarantine, "split_dataset", return_value=split_tables),
        pytest.raises(InvalidDataError, match=f"{rule} in {table}.* row '{key}'"),
    ):
        jobs.quarantine_and_publish(spark, messy_dir)


def test_table_without_valid_rows_has_no_published_count(spark, demo_rows, tmp_path):
    # Synthetic data: empty inventory, every line duplicated, and one all-null line.
    lines = [*demo_rows["order_lines"] * 2, (None,) * 6]
    folder = write_tables(
        tmp_path, {**demo_rows, "inventory": [], "order_lines": lines}
    )
    target = Target.fresh(spark)
    counts_df = jobs.quarantine_and_publish(spark, folder, target)
    assert_matches_sql(
        counts_df, get_reference_sql(jobs.quarantine_and_publish), folder
    )
    stored_tables = target.store(spark, PUBLICATION_SCHEMAS).tables()
    assert to_multiset(quarantine.count_outcomes(stored_tables)) == to_multiset(
        counts_df
    )
