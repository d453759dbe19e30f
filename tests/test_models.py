"""Tests for models against held-out data and simple baselines."""

from collections import defaultdict
import re
from random import Random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from stocktrace.model import REPORTING_WEEK
from stocktrace.operators.models.forecast import forecast_demand
from stocktrace.operators.models.risk import score_upcoming_lines
from stocktrace.operators.orders import join_due_times
from stocktrace.plans.models import exact, jobs
from stocktrace.session import MAX_GROUP_ROWS
from stocktrace.sources.tables import DataFolder
from tests.support import (
    assert_matches_sql,
    to_multiset,
    rows,
    run_sql,
    scratch_plans,
    settings,
    get_reference_sql,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels, scores):
    is_positive = np.array(labels)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    ranks = pd.Series(scores).rank()[is_positive]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def perturb_future_lines(data, column):
    """Return order lines, adding 5 to `column` for orders due in or after the reporting week."""
    lines_df = data["order_lines"]
    is_future = col("due_at") >= lit(REPORTING_WEEK.start)
    perturbed_col = when(is_future, col(column) + 5).otherwise(col(column))
    joined_df = join_due_times(lines_df, data["sales_orders"])
    return joined_df.withColumn(column, perturbed_col).select(*lines_df.columns)


def test_every_upcoming_line_gets_one_probability(spark, folder):
    scored = rows(jobs.shortage_risk_model(spark, folder))
    labelled = rows(run_sql(exact.LABELLED_LINES_SQL, folder))
    assert to_multiset(row[:-1] for row in scored) == to_multiset(
        row[:-1] for row in labelled if not row[-1]
    )
    assert all(0 < risk < 1 for *_, risk in scored)


def test_risk_model_holdout_auc_beats_historical_shortage_rate(spark, medium_dir):
    history = defaultdict(list)
    for _, _, product, _, is_short, is_past in rows(
        run_sql(exact.LABELLED_LINES_SQL, medium_dir)
    ):
        if is_past:
            history[product].append(is_short)
    overall_rate = fmean(label for labels in history.values() for label in labels)
    product_rates = {product: fmean(labels) for product, labels in history.items()}
    _, _, products, _, labels, risks = zip(
        *rows(jobs.shortage_risk_model(spark, medium_dir))
    )
    baseline_auc = compute_roc_auc(
        labels, [product_rates.get(product, overall_rate) for product in products]
    )
    assert compute_roc_auc(labels, risks) > baseline_auc


def test_risk_model_has_no_target_leakage_from_allocations(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    perturbed_tables = {
        **data.business_tables(),
        "order_lines": perturb_future_lines(data, "allocated_qty"),
    }
    before, after = (
        to_multiset(score_upcoming_lines(tables).drop("is_short"))
        for tables in (data, perturbed_tables)
    )
    assert before == after


def test_forecast_output_includes_exact_demand_totals(spark, folder):
    forecast_df = jobs.product_demand_forecast(spark, folder)
    assert_matches_sql(
        forecast_df.drop("forecast_qty"), exact.DEMAND_TOTALS_SQL, folder
    )
    assert all(0 <= units < float("inf") for *_, units in rows(forecast_df))


def test_forecast_beats_last_week_and_zero_baselines(spark, medium_dir):
    _, _, last_week, actual, forecast = map(
        np.array, zip(*rows(jobs.product_demand_forecast(spark, medium_dir)))
    )
    assert abs(forecast - actual).sum() < min(
        abs(last_week - actual).sum(), actual.sum()
    )


def test_forecast_has_no_lookahead_bias(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    before, after = (
        to_multiset(forecast_demand(data["sales_orders"], lines_df).drop("actual_qty"))
        for lines_df in (
            data["order_lines"],
            perturb_future_lines(data, "requested_qty"),
        )
    )
    assert before == after


def test_every_profiled_supplier_gets_a_segment(spark, folder):
    segments_df = jobs.supplier_segments(spark, folder)
    assert_matches_sql(segments_df.drop("segment"), exact.SUPPLIER_PROFILES_SQL, folder)
    assert {segment for *_, segment in rows(segments_df)} <= {0, 1, 2, 3}


def test_segments_are_compact(spark, medium_dir):
    _, lead_time, line_count, shortage_rate, segment = map(
        np.array, zip(*rows(jobs.supplier_segments(spark, medium_dir)))
    )
    features = np.column_stack([np.log1p(lead_time), np.log(line_count), shortage_rate])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == segment).mean() >= 0.9
    assert ((features - centroids[segment]) ** 2).sum() <= 0.6 * (features**2).sum()


def baskets_to_order_lines(baskets):
    return [
        (None, order, f"P{item}", 1, 1, 0)
        for order, items in baskets.items()
        for item in items
    ]


def test_co_ordered_products_are_exact_when_large_baskets_are_skipped(spark, tmp_path):
    rng = Random(13)
    sizes = [2, 3, 4] * 250 + [40, 50, 70, 90, 150, 280, 290]
    baskets = {f"O{n}": rng.sample(range(300), size) for n, size in enumerate(sizes)}
    folder = write_tables(tmp_path, {"order_lines": baskets_to_order_lines(baskets)})
    result_df = jobs.co_ordered_products(spark, folder)
    assert_matches_sql(result_df, get_reference_sql(jobs.co_ordered_products), folder)


def test_large_basket_is_counted_without_pair_enumeration(spark, tmp_path):
    # Enumerating the large basket's pairs would produce 3.6 billion rows.
    num_products = 60_000
    small_baskets = {
        f"O{n}-{copy}": [n, n + 1]
        for n in range(0, num_products, 2)
        for copy in range(2)
    }
    folder = write_tables(
        tmp_path,
        {
            "order_lines": baskets_to_order_lines(
                {**small_baskets, "all": range(num_products)}
            )
        },
    )
    result_df = jobs.co_ordered_products(spark, folder)
    assert to_multiset(result_df.select("shared_orders", "confidence")) == {
        (3, 1.0): num_products
    }


def test_skips_pair_enumeration_for_large_baskets_just_below_support_threshold(
    spark, tmp_path
):
    num_products = 20_000
    single_item_baskets = {
        f"A{n}-{copy}": [n] for n in range(num_products) for copy in range(12)
    }
    two_item_baskets = {f"B{n}": [n, n + 1] for n in range(0, num_products, 2)}
    large_baskets = {f"C{copy}": range(num_products) for copy in range(3)}
    folder = write_tables(
        tmp_path,
        {
            "order_lines": baskets_to_order_lines(
                {**single_item_baskets, **two_item_baskets, **large_baskets}
            )
        },
    )
    result_df = jobs.co_ordered_products(spark, folder)
    assert to_multiset(result_df.select("shared_orders", "confidence")) == {
        (4, 0.25): num_products
    }


def test_products_only_in_large_baskets_do_not_cause_pair_explosion(spark, tmp_path):
    # Two baskets contain all 20,400 products (200 million pairs each). Few pairs share a third.
    num_products = 20_400
    shared_baskets = {
        f"T{start}": range(start, start + 40) for start in range(0, 400, 40)
    }
    filler_baskets = {
        f"A{n}": [n, *(f"{n}-{i}" for i in range(33))] for n in range(400, num_products)
    }
    baskets = {
        **shared_baskets,
        **filler_baskets,
        "all": range(num_products),
        "again": range(num_products),
    }
    result_df = jobs.co_ordered_products(
        spark, write_tables(tmp_path, {"order_lines": baskets_to_order_lines(baskets)})
    )
    assert to_multiset(result_df.select("shared_orders", "confidence")) == {
        (3, 1.0): 400 * 39
    }


def test_co_ordered_products_are_exact_for_rare_and_frequent_items_in_large_baskets(
    spark, tmp_path
):
    rng = Random(17)
    baskets = {
        f"O{n}": rng.sample(range(10, 400), size) + rng.sample(range(10), min(size, 5))
        for n, size in enumerate([35, 40, 70] * 15 + [1, 2] * 100)
    }
    folder = write_tables(tmp_path, {"order_lines": baskets_to_order_lines(baskets)})
    result_df = jobs.co_ordered_products(spark, folder)
    assert_matches_sql(result_df, get_reference_sql(jobs.co_ordered_products), folder)


def test_pair_enumeration_shuffles_small_baskets_once(spark, tmp_path):
    baskets = {f"O{n}": [n % 20, 20 + n % 20] for n in range(20_000)} | {
        "all": range(40)
    }
    folder = write_tables(tmp_path, {"order_lines": baskets_to_order_lines(baskets)})
    # The products fit under this broadcast threshold, but the full basket list does not.
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), scratch_plans() as plans:
        result_df = jobs.co_ordered_products(spark, folder)
    (pair_plan,) = (plan for table, plan in plans if "found" in table.rows.columns)
    assert pair_plan.count("Exchange hashpartitioning(order_id") == 1
    assert to_multiset(result_df.select("shared_orders", "confidence")) == {
        (1_001, 1.0): 40
    }


@pytest.mark.parametrize("count", [400, 800])
def test_partition_count_scales_with_pair_count(spark, tmp_path, count):
    # Each basket has 10 products (45 pairs), and each product appears in four baskets.
    baskets = {f"O{n}": range(n // 4 * 10, n // 4 * 10 + 10) for n in range(count)}
    folder = write_tables(tmp_path, {"order_lines": baskets_to_order_lines(baskets)})
    conf = {MAX_GROUP_ROWS: 500, "spark.sql.autoBroadcastJoinThreshold": "2k"}
    with settings(spark, conf), scratch_plans() as plans:
        result_df = jobs.co_ordered_products(spark, folder)
    (pair_plan,) = (plan for table, plan in plans if "found" in table.rows.columns)
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#.* (\d+)\), REPARTITION_BY_NUM", pair_plan
    )
    assert {key: int(num_partitions) for key, num_partitions in shuffles} == {
        "order_id": max(count * 10 // 500, spark.sparkContext.defaultParallelism),
        "product": max(count * 45 // 500, spark.sparkContext.defaultParallelism),
    }
    assert "ShuffledHashJoin [product_id" in pair_plan
    assert to_multiset(result_df.select("shared_orders", "confidence")) == {
        (4, 1.0): count // 4 * 90
    }


def test_co_ordered_products_are_exact_when_hot_keys_are_split(spark, tmp_path):
    rng = Random(19)
    baskets = {
        f"O{n}": [*rng.sample(range(6, 150), size), *rng.sample(range(6), 2)]
        for n, size in enumerate([1, 2, 3] * 200 + [35, 40, 70] * 6)
    }
    # Add synthetic duplicate lines and lines with a null order or product ID.
    lines = baskets_to_order_lines(baskets)
    lines += [*lines[:50], (None, None, "P1", 1, 1, 0), (None, "empty", None, 1, 1, 0)]
    folder = write_tables(tmp_path, {"order_lines": lines})
    # Six products appear in about 200 baskets each; any two co-occur in about a fifth of those.
    with settings(spark, {MAX_GROUP_ROWS: 60}):
        result_df = jobs.co_ordered_products(spark, folder)
    assert_matches_sql(result_df, get_reference_sql(jobs.co_ordered_products), folder)
