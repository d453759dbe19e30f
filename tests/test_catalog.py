"""Tests for TableStore write validation and switching stored tables between scenarios."""

from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, lit

from stocktrace.errors import InvalidDataError, VerificationError, WriteRejectedError
from stocktrace.model import BUSINESS_SCHEMAS
from stocktrace.plans.loading import jobs
from stocktrace.plans.quality.jobs import quarantine_and_publish
from stocktrace.plans.shortages.jobs import shortage_report
from stocktrace.sources.catalog import REPLACE, LoadedTable, TableStore, Target
from tests.support import to_multiset, create_dfs, rows, write_tables

SAMPLE_SCHEMAS = {name: BUSINESS_SCHEMAS[name] for name in ("suppliers", "products")}
PRODUCT_COLUMNS_DDL = "product_id string, supplier_id string, product_name string"
OWNER_PROPERTY = "'dataset.owner' = 'stocktrace'"

UNREPLACEABLE_TABLE_DDL = {
    "owner None": f"({PRODUCT_COLUMNS_DDL}) USING parquet",
    "owner other": f"({PRODUCT_COLUMNS_DDL}) USING parquet TBLPROPERTIES ('dataset.owner' = 'other')",
    "format orc": f"({PRODUCT_COLUMNS_DDL}) USING orc TBLPROPERTIES ({OWNER_PROPERTY})",
    "type EXTERNAL": f"({PRODUCT_COLUMNS_DDL}) USING parquet LOCATION '{{folder}}' TBLPROPERTIES ({OWNER_PROPERTY})",
    "column mapping": (
        f"({PRODUCT_COLUMNS_DDL}) USING parquet TBLPROPERTIES ({OWNER_PROPERTY}, 'delta.columnMapping.mode' = 'name')"
    ),
    "schema": (
        "(supplier_id string, product_id string, product_name string) "
        f"USING parquet TBLPROPERTIES ({OWNER_PROPERTY})"
    ),
}


@pytest.fixture
def pair(spark, demo_rows):
    return create_dfs(spark, {name: demo_rows[name] for name in SAMPLE_SCHEMAS})


@pytest.fixture
def store(spark):
    return Target.fresh(spark).store(spark, SAMPLE_SCHEMAS)


@pytest.mark.parametrize("namespace", ["a`; DROP TABLE b; --", "a.b", "a b", "", "a\n"])
def test_rejects_unsafe_namespace_names(namespace):
    with pytest.raises(WriteRejectedError, match="letters, digits"):
        TableStore(Mock(), namespace)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({}, "Confirm"),
        ({"confirm": "yes"}, "Confirm"),
        ({"confirm": "demo", "mode": "append"}, "mode"),
        ({"confirm": "demo"}, "Expected the tables"),
    ],
)
def test_rejects_invalid_requests_before_any_spark_call(options, message):
    mock_spark = Mock()
    with pytest.raises(WriteRejectedError, match=message):
        TableStore(mock_spark, "demo").load({"suppliers": Mock()}, **options)
    assert not mock_spark.mock_calls


def test_rejects_input_schema_mismatch(store, pair):
    pair["suppliers"] = pair["suppliers"].withColumn("lead_time_days", lit(1.5))
    with pytest.raises(WriteRejectedError, match="The input suppliers"):
        store.load(pair, confirm=store.namespace)


def test_rejects_input_with_missing_column(spark, demo_rows, pair, tmp_path):
    other_tables = {
        name: table for name, table in demo_rows.items() if name != "products"
    }
    folder = write_tables(tmp_path, other_tables)
    renamed_df = pair["products"].withColumnRenamed("supplier_id", "vendor_id")
    renamed_df.write.parquet(f"{folder}/products.parquet")
    target = Target.fresh(spark)
    with pytest.raises(
        InvalidDataError, match="products lacks the columns .'supplier_id'"
    ):
        jobs.load_create_tables(spark, folder, target)
    assert target.store(spark).existing() == []
    with pytest.raises(InvalidDataError, match="products lacks the columns"):
        shortage_report(spark, folder)


def test_missing_namespace_is_not_created_without_location(spark, pair):
    with pytest.raises(WriteRejectedError, match="does not exist"):
        TableStore(spark, "absent", SAMPLE_SCHEMAS).load(pair, confirm="absent")


def test_create_writes_nothing_if_a_later_target_exists(spark, store, pair):
    products_store = TableStore(
        spark,
        store.namespace,
        {"products": SAMPLE_SCHEMAS["products"]},
        location=store.location,
    )
    products_store.load({"products": pair["products"]}, confirm=store.namespace)
    with pytest.raises(WriteRejectedError, match="never overwrites"):
        store.load(pair, confirm=store.namespace)
    assert store.existing() == ["products"]

    load_results = store.load(pair, mode=REPLACE, confirm=store.namespace)
    assert load_results == {
        "suppliers": LoadedTable("created", row_count=3, differing_rows=0),
        "products": LoadedTable("replaced", row_count=12, differing_rows=0),
    }
    assert to_multiset(spark.table("stored_products")) == to_multiset(pair["products"])


@pytest.mark.parametrize("fault", UNREPLACEABLE_TABLE_DDL)
def test_replace_writes_nothing_on_target_metadata_mismatch(
    spark, store, pair, tmp_path, fault
):
    spark.sql(f"CREATE NAMESPACE {store.namespace} LOCATION '{store.location}'")
    spark.sql(
        f"CREATE TABLE {store.namespace}.products {UNREPLACEABLE_TABLE_DDL[fault].format(folder=tmp_path)}"
    )
    with pytest.raises(WriteRejectedError, match=fault):
        store.load(pair, mode=REPLACE, confirm=store.namespace)
    assert store.existing() == ["products"]


def test_replace_can_read_from_target_tables(store, pair):
    store.load(pair, confirm=store.namespace)
    suppliers_df = store.table("suppliers").filter("supplier_id = 'S01'")
    products_df = (
        store.table("products")
        .join(suppliers_df, "supplier_id")
        .to(SAMPLE_SCHEMAS["products"])
    )
    store.load(
        {"suppliers": suppliers_df, "products": products_df},
        mode=REPLACE,
        confirm=store.namespace,
    )
    assert [df.count() for df in store.tables().values()] == [1, 4]


def test_post_write_verification_detects_changed_value(store, pair, monkeypatch):
    read_table = store.table
    monkeypatch.setattr(
        store, "table", lambda name: read_table(name).replace("P07", "P7")
    )
    with pytest.raises(
        VerificationError, match="products differs from its input in 2 rows"
    ):
        store.load(pair, confirm=store.namespace)


def test_replenish_and_reset_are_idempotent(spark, messy, messy_dir):
    target = Target.fresh(spark)

    def snapshot_tables():
        return {
            name: to_multiset(df) for name, df in target.store(spark).tables().items()
        }

    jobs.replenish_and_report(spark, messy_dir, target=target)
    replenished = snapshot_tables()
    jobs.replenish_and_report(spark, messy_dir, target=target)
    assert snapshot_tables() == replenished

    for expected_changed in ({"inventory", "order_lines"}, set()):
        report = rows(jobs.reset_tables(spark, messy_dir, target))
        assert {
            name for name, _, before, after, _ in report if before != after
        } == expected_changed
        assert snapshot_tables() == {
            name: to_multiset(messy[name]) for name in BUSINESS_SCHEMAS
        }


def test_recovers_partial_load(spark, messy, messy_dir, pair):
    target = Target.fresh(spark)
    target.store(spark, SAMPLE_SCHEMAS).load(pair, confirm=target.confirm)
    preloaded = {"suppliers": ("replaced", 3), "products": ("replaced", 12)}
    assert to_multiset(jobs.recover_load(spark, messy_dir, target)) == to_multiset(
        (name, *preloaded.get(name, ("created", None)), len(messy[name]), 0)
        for name in BUSINESS_SCHEMAS
    )


def test_custom_query_on_stored_tables_needs_no_confirmation(spark, demo_rows):
    target = Target.fresh(spark)
    target.store(spark).load(create_dfs(spark, demo_rows), confirm=target.confirm)
    statement = "SELECT order_id FROM stored_sales_orders WHERE due_at >= :window_end"
    result_df = jobs.stored_shortage_sql(
        spark, "unused", target=Target(target.namespace), statement=statement
    )
    assert rows(result_df) == [("O008",)]


def test_retry_completes_failed_in_place_replace(store, pair, demo_rows):
    def replace_in_place(transform):
        tables = {**store.tables(), "suppliers": transform(store.table("suppliers"))}
        store.load(tables, mode=REPLACE, confirm=store.namespace)

    def increment_lead_time(suppliers_df):
        return suppliers_df.withColumn("lead_time_days", col("lead_time_days") + 1)

    def truncate_and_fail(self, name, table, exists):
        table.limit(0).write.insertInto(f"{self.namespace}.{name}", overwrite=True)
        raise InterruptedError(name)

    store.load(pair, confirm=store.namespace)
    with patch.object(TableStore, "_write", truncate_and_fail), pytest.raises(
        InterruptedError
    ):
        replace_in_place(increment_lead_time)
    assert store.table("products").count() == 0

    for added_days in (1, 2):
        replace_in_place(increment_lead_time)
        expected_suppliers = [
            (*fields, days + added_days) for *fields, days in demo_rows["suppliers"]
        ]
        assert sorted(rows(store.table("suppliers"))) == expected_suppliers
        assert sorted(rows(store.table("products"))) == demo_rows["products"]


@pytest.mark.parametrize("source", ["catalog:supply", "catalog:spark_catalog.`Supply`"])
@pytest.mark.parametrize("job", [quarantine_and_publish, jobs.recover_load])
def test_publish_and_recover_reject_same_source_and_target_namespace(
    spark, job, source
):
    with pytest.raises(WriteRejectedError, match="not from its target"):
        job(spark, source, Target("supply", confirm="supply"))
