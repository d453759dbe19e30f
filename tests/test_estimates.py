"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from stocktrace.model import BUSINESS_SCHEMAS
from stocktrace.operators.estimates import profile_columns, compute_shortage_quantiles
from stocktrace.plans.estimates import exact, jobs
from stocktrace.sources.tables import DataFolder
from tests.support import at, to_multiset, create_df, rows, run_sql


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result):
    return {key: values for key, *values in rows(result)}


def assert_counts_are_close(actual, expected, rel_tol, abs_tol):
    """Assert that each key's first count matches exactly and the rest are within tolerance."""
    assert actual.keys() == expected.keys()
    for key, (count, *other_counts) in expected.items():
        assert actual[key] == [
            count,
            *(pytest.approx(n, rel=rel_tol, abs=min(n, abs_tol)) for n in other_counts),
        ]


def test_supplier_exposure(spark, folder):
    expected = collect_by_key(run_sql(exact.SUPPLIER_EXPOSURE_SQL, folder))
    assert_counts_are_close(
        collect_by_key(jobs.approx_supplier_exposure(spark, folder)), expected, 0.1, 5
    )


def test_rolling_shortages(spark, folder):
    expected = collect_by_key(run_sql(exact.ROLLING_SHORTAGES_SQL, folder))
    assert_counts_are_close(
        collect_by_key(jobs.approx_rolling_shortages(spark, folder)), expected, 0.05, 3
    )


def test_shortage_quantiles(spark, folder):
    actual = collect_by_key(jobs.approx_shortage_quantiles(spark, folder))
    expected = collect_by_key(run_sql(exact.WEEKLY_SHORTAGES_SQL, folder))
    assert actual.keys() == expected.keys()
    for week, (values,) in expected.items():
        count, *quantiles, max_value = actual[week]
        assert (count, max_value) == (len(values), values[-1])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        rank_tolerance = 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_top_products_by_shortage_frequency(spark, folder):
    top_products = rows(run_sql(exact.SHORT_LINES_BY_PRODUCT_SQL, folder))[:50]
    expected = [(*row, rank) for rank, row in enumerate(top_products, 1)]
    assert rows(jobs.approx_often_short_products(spark, folder)) == expected


def test_column_profile(spark, folder):
    expected = []
    for table, schema in BUSINESS_SCHEMAS.items():
        table_rows = rows(DataFolder(spark, folder)[table])
        for position, column in enumerate(schema.names):
            values = [row[position] for row in table_rows]
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    values.count(""),
                    distinct_count,
                )
            )
    assert sorted(rows(jobs.approx_column_profile(spark, folder))) == sorted(expected)


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    ids_df = spark.range(200_000).select(col("id").cast("string"))
    profile_df = profile_columns(
        {"once": ids_df, "thrice": ids_df.union(ids_df).union(ids_df).repartition(5)}
    )
    ((estimate,),) = to_multiset(profile_df.select("approx_distinct"))
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_quantiles_preserve_bigint_precision(spark):
    units = 2**53 + 3
    orders_df = create_df(spark, "sales_orders", [("O1", "Open", at("2026-09-15"))])
    lines_df = create_df(spark, "order_lines", [("OL1", "O1", "P1", units, 0, units)])
    assert rows(compute_shortage_quantiles(orders_df, lines_df).drop("week_start")) == [
        (1, *[units] * 4)
    ]
