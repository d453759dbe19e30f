"""Compute ground-truth answers to suite questions from the source tables for agent review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_substr, when

from stocktrace.model import Tables
from stocktrace.operators.core.joins import (
    flag_matches,
    join,
    lookup_join,
    semi_join,
    union_all,
)
from stocktrace.operators.core.ranges import (
    WINDOW_BOUND_COLUMNS,
    has_window,
    count_distinct_by_window,
)
from stocktrace.operators.orders import (
    get_product_supplier_pairs,
    filter_open_orders,
    short_lines,
)
from stocktrace.sources.scratch import materialize
from stocktrace.sources.suites import explode_suite_cases


def with_subject(cases: DataFrame, kind: Column) -> DataFrame:
    """Keep cases with a non-null ``kind`` and extract ``subject_id`` from the question."""
    supplier_id, order_id = (
        regexp_substr("question", lit(f"{prefix}[0-9]+")) for prefix in "SO"
    )
    return (
        cases.withColumn("kind", kind)
        .filter(col("kind").isNotNull())
        .withColumn(
            "subject_id",
            when(col("kind") == "supplier", supplier_id).otherwise(order_id),
        )
    )


def infer_case_kind(expected_flag: Column, expected_ids: Column) -> Column:
    """Classify a case as ``short`` if it expects a flag, or ``supplier`` if it expects IDs."""
    return when(expected_flag.isNotNull(), "short").when(
        expected_ids.isNotNull(), "supplier"
    )


def get_order_statuses(requested_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``status`` of each requested order that exists, taking the minimum on conflict."""
    matched_orders = semi_join(orders, requested_orders, "order_id")
    return matched_orders.groupBy("order_id").agg(F.min("status").alias("status"))


def case_answers(suites: DataFrame, tables: Tables) -> DataFrame:
    """Return the ground-truth ``answer`` per data question, null if its subject is not ``found``.

    Status cases return the order's status and short cases ``true`` or ``false``. Supplier cases
    count the open orders in the suite's window with a shortage of the supplier's products.
    """
    id_columns = ["suite_id", "case_no", "case_id", "subject_id"]
    kind = regexp_substr("case_id", lit(r"\A(supplier|short|status)"))
    cases = with_subject(explode_suite_cases(suites).filter(has_window()), kind)
    questions = materialize(cases.select(*id_columns, "kind", *WINDOW_BOUND_COLUMNS))
    is_supplier_case = col("kind") == "supplier"
    answer_dfs = (
        _compute_order_answers(questions.filter(~is_supplier_case), tables),
        _compute_supplier_answers(questions.filter(is_supplier_case), tables),
    )
    return union_all(
        df.select(
            *id_columns, "found", when(col("found"), col("answer")).alias("answer")
        )
        for df in answer_dfs
    )


def _compute_order_answers(questions: DataFrame, tables: Tables) -> DataFrame:
    order_questions = questions.withColumn("order_id", col("subject_id"))
    statuses = get_order_statuses(order_questions, tables["sales_orders"])
    shortages = semi_join(
        short_lines(tables["order_lines"]), order_questions, "order_id"
    )
    order_facts = flag_matches(statuses, shortages, "order_id", "is_short")
    answer = when(col("kind") == "status", col("status")).otherwise(
        col("is_short").cast("string")
    )
    return lookup_join(order_questions, order_facts, "order_id").withColumn(
        "answer", answer
    )


def _compute_supplier_answers(questions: DataFrame, tables: Tables) -> DataFrame:
    supplier_questions = questions.withColumn("supplier_id", col("subject_id"))
    supplier_products = semi_join(
        get_product_supplier_pairs(tables["products"]),
        supplier_questions,
        "supplier_id",
    )
    order_counts = count_distinct_by_window(
        members=join(
            short_lines(tables["order_lines"]), supplier_products, "product_id"
        ),
        times=filter_open_orders(tables["sales_orders"]),
        windows=semi_join(supplier_questions, tables["suppliers"], "supplier_id"),
        by="supplier_id",
        item="order_id",
        at="due_at",
    )
    return lookup_join(
        supplier_questions, order_counts, ["supplier_id", *WINDOW_BOUND_COLUMNS]
    ).withColumn("answer", col("items").cast("string"))
