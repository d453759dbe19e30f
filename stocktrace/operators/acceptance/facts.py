"""Validation of tester and agent claims about orders against the tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_substr,
    size,
    sort_array,
    when,
)

from stocktrace.functions import answers
from stocktrace.functions.quantities import zero_if_null
from stocktrace.model import REPORTING_WEEK, RUN_KEY, SCENARIOS, Period, Tables
from stocktrace.operators.acceptance.truth import (
    get_order_statuses,
    infer_case_kind,
    with_subject,
)
from stocktrace.operators.core.joins import (
    get_common_keys,
    flag_matches,
    join,
    lookup_join,
    semi_join,
    union_all,
)
from stocktrace.operators.core.ranges import (
    WINDOW_BOUND_COLUMNS,
    count_distinct_by_window,
    sum_by_window,
    with_default_window,
)
from stocktrace.operators.orders import (
    get_product_supplier_pairs,
    filter_open_orders,
    short_lines,
)
from stocktrace.operators.replenishment import expand_lines_by_scenario
from stocktrace.session import run_concurrently
from stocktrace.sources.scratch import materialize
from stocktrace.sources.suites import parse_suites, explode_suite_cases

_COUNT_COLUMNS = ("claimed_orders", "actual_orders", "matched_orders")

# Infer a run's kind from its case id or question text when the suite does not declare one.
_CASE_KIND_PATTERN = r"\A(supplier|short|status)\b"
_STATUS_QUESTION_PATTERN = r"(?s)\A(?=.*O[0-9]).*\b(?i:status|state|stands?)\b"


def count_short_orders(
    claims: DataFrame, key_cols: Sequence[str], tables: Tables, receipts: DataFrame
) -> DataFrame:
    """Add the counts of claimed, actual and matched short orders to each claim.

    Each claim has ``key_cols``, a ``scenario`` and a ``subject_id``. ``flag`` states whether the
    subject order is short, regardless of due time or status. ``ids`` lists the open orders due in
    the claim's window that have a shortage from the subject supplier. Claims with neither are
    dropped. ``found`` indicates whether the subject exists in the tables.
    """
    scenario_lines = expand_lines_by_scenario(tables["order_lines"], receipts)
    shortages = materialize(
        short_lines(scenario_lines).select("scenario", "order_id", "product_id")
    )
    counted_dfs = (
        _count_flagged_orders(claims.dropna(subset="flag"), shortages, tables),
        _count_listed_orders(claims.dropna(subset="ids"), key_cols, shortages, tables),
    )
    count_cols = [
        zero_if_null(col(name).cast("bigint")).alias(name) for name in _COUNT_COLUMNS
    ]
    return union_all(
        df.select(*claims.columns, "found", *count_cols) for df in counted_dfs
    )


def claim_matches_short_orders() -> Column:
    """Return a predicate that the subject exists and claimed, actual and matched counts agree."""
    claimed, actual, matched = map(col, _COUNT_COLUMNS)
    return col("found") & (claimed == matched) & (actual == matched)


def fact_check(
    runs: DataFrame,
    run_logs: DataFrame,
    suites: DataFrame,
    tables: Tables,
    receipts: DataFrame,
    default_period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Return ``claimed``, ``truth`` and ``verdict`` for each logged answer to a data question.

    The verdict is ``correct``, ``wrong``, or ``unclear`` if the answer makes no explicit claim
    about its subject. A supplier answer is correct if it lists exactly the orders with a shortage
    from that supplier, for the run's scenario and the suite's window (falling back to
    ``default_period``). If the subject is not in the tables, only a not-found answer is correct.
    """
    logs = run_logs.select("log_id", "suite_id")
    windows = join(logs, parse_suites(suites), "suite_id").select(
        "log_id", *WINDOW_BOUND_COLUMNS
    )
    extracted_claims = _extract_claims(
        join(runs, _get_declared_kinds(logs, suites), ["log_id", "case_id"], "left")
    )
    claims = materialize(
        with_default_window(
            join(extracted_claims, windows, "log_id", "left"), default_period
        ).withColumn("claim_no", monotonically_increasing_id())
    )

    def format_count(count_col: str, exists: Column) -> Column:
        flag_text = when(col(count_col) > 0, "short").otherwise("not short")
        count_text = format_string("%d orders", count_col)
        is_flag = col("kind") == "short"
        return (
            when(~exists, answers.NOT_FOUND)
            .when(is_flag, flag_text)
            .otherwise(count_text)
        )

    found = col("found")
    claims_not_found = col("says_absent")
    shortage_results = count_short_orders(
        claims, ["claim_no"], tables, receipts
    ).withColumns(
        {
            "claimed": format_count("claimed_orders", ~claims_not_found),
            "truth": format_count("actual_orders", found),
            "is_correct": when(claims_not_found, ~found).otherwise(
                claim_matches_short_orders()
            ),
        }
    )
    status_results = _check_statuses(
        claims.dropna(subset="said_status"), tables["sales_orders"]
    )
    unclear_claims = claims.filter(
        isnull("flag") & isnull("ids") & isnull("said_status")
    )
    is_correct = col("is_correct")
    verdict = (
        when(is_correct, "correct").when(~is_correct, "wrong").otherwise("unclear")
    )
    return union_all([shortage_results, status_results, unclear_claims]).select(
        *RUN_KEY, "scenario", "subject_id", "claimed", "truth", verdict.alias("verdict")
    )


def _get_declared_kinds(logs: DataFrame, suites: DataFrame) -> DataFrame:
    """Infer ``declared_kind`` per log and case id from the first matching case's expectations."""
    flag = coalesce(*(f"{scenario}_flag" for scenario in SCENARIOS))
    ids = coalesce(*(f"{scenario}_ids" for scenario in SCENARIOS))
    first_kind = min_by(infer_case_kind(flag, ids), "case_no").alias("declared_kind")
    return join(
        logs,
        explode_suite_cases(suites).groupBy("suite_id", "case_id").agg(first_kind),
        "suite_id",
    )


def _extract_claims(runs: DataFrame) -> DataFrame:
    """Extract the distinct claims that each run's answer makes about the question's subject.

    A not-found answer (``says_absent``) is treated as claiming that no orders are short.
    """
    resolved_kind = coalesce(
        "declared_kind",
        regexp_substr("case_id", lit(_CASE_KIND_PATTERN)),
        when(col("question").rlike(_STATUS_QUESTION_PATTERN), "status"),
    )
    kind, answer, orders, claims_not_found = map(
        col, ("kind", "answer", "orders", "says_absent")
    )
    is_list = kind == "supplier"
    cited_subjects = when(is_list, answers.cited_ids("actual", ["S"])).otherwise(orders)
    is_on_subject = array_size(array_remove(cited_subjects, col("subject_id"))) == 0
    checkable_kind = when(is_on_subject & col("scenario").isin(*SCENARIOS), kind)
    claims_unknown_supplier = answer.rlike(answers.UNKNOWN_SUPPLIER_PATTERN)
    matches_not_found = when(is_list, claims_unknown_supplier).otherwise(
        answer.rlike(answers.ORDER_NOT_FOUND_PATTERN)
    )
    is_affirmative_list = when(
        size(orders) > 0, ~answer.rlike(answers.NEGATION_PATTERN) & ~claims_not_found
    )
    has_list_claim = is_affirmative_list.otherwise(
        claims_not_found | answer.rlike(answers.EMPTY_LIST_PATTERN)
    )
    flag = when(claims_not_found, False).otherwise(answers.parse_yes_no(answer))
    return (
        with_subject(runs, resolved_kind)
        .withColumn("answer", answers.normalize_text("actual"))
        .withColumn("orders", sort_array(answers.cited_ids("actual", ["O"])))
        .withColumn("says_absent", matches_not_found.eqNullSafe(True))
        .select(
            *RUN_KEY,
            "scenario",
            "kind",
            "subject_id",
            claims_not_found,
            when(checkable_kind == "short", flag).alias("flag"),
            when((checkable_kind == "supplier") & has_list_claim, orders).alias("ids"),
            when(checkable_kind == "status", answers.parse_order_status(answer)).alias(
                "said_status"
            ),
        )
        .distinct()
    )


def _check_statuses(claims: DataFrame, orders: DataFrame) -> DataFrame:
    order_claims = claims.withColumn("order_id", col("subject_id"))
    claimed = col("said_status")
    actual = when(col("found"), col("status")).otherwise(answers.NOT_FOUND)
    return lookup_join(
        order_claims, get_order_statuses(order_claims, orders), "order_id"
    ).withColumns(
        {"claimed": claimed, "truth": actual, "is_correct": claimed.eqNullSafe(actual)}
    )


def _count_flagged_orders(
    claims: DataFrame, shortages: DataFrame, tables: Tables
) -> DataFrame:
    order_claims = claims.withColumn("order_id", col("subject_id"))
    known_orders = get_common_keys(tables["sales_orders"], order_claims, "order_id")
    order_shortages = semi_join(shortages, known_orders, "order_id")
    joined_claims = lookup_join(order_claims, known_orders, "order_id")
    return flag_matches(
        joined_claims, order_shortages, ["scenario", "order_id"], "actual_orders"
    ).withColumns(
        {
            "claimed_orders": col("flag"),
            "matched_orders": col("flag") & col("actual_orders"),
        }
    )


def _count_listed_orders(
    claims: DataFrame, key_cols: Sequence[str], shortages: DataFrame, tables: Tables
) -> DataFrame:
    group_cols = ["scenario", "supplier_id"]
    supplier_claims = claims.withColumn("supplier_id", col("subject_id"))
    known_suppliers = get_common_keys(
        tables["suppliers"], supplier_claims, "supplier_id"
    )
    supplier_shortages = join(
        shortages,
        join(
            get_product_supplier_pairs(tables["products"]),
            known_suppliers,
            "supplier_id",
        ),
        "product_id",
    )
    due_times = filter_open_orders(tables["sales_orders"]).select(
        "order_id", "due_at", lit(1).alias("due")
    )
    listed_orders = semi_join(
        supplier_claims.withColumn("order_id", explode("ids")),
        supplier_shortages,
        [*group_cols, "order_id"],
    )

    def count_matches() -> DataFrame:
        short_orders = materialize(listed_orders)
        listed_due_times = semi_join(due_times, short_orders, "order_id")
        due_counts = sum_by_window(
            listed_due_times, short_orders, "order_id", "due_at", ["due"]
        )
        in_window = join(
            short_orders,
            due_counts.filter(col("due") > 0),
            ["order_id", *WINDOW_BOUND_COLUMNS],
        )
        return in_window.groupBy(*key_cols).agg(count("*").alias("matched_orders"))

    actual_counts, matched_counts = run_concurrently(
        claims.sparkSession,
        lambda: count_distinct_by_window(
            supplier_shortages,
            due_times,
            supplier_claims,
            group_cols,
            "order_id",
            "due_at",
        ),
        count_matches,
    )
    claims_with_counts = join(
        lookup_join(supplier_claims, known_suppliers, "supplier_id"),
        actual_counts,
        [*group_cols, *WINDOW_BOUND_COLUMNS],
        "left",
    )
    return claims_with_counts.join(matched_counts, list(key_cols), "left").withColumns(
        {"claimed_orders": array_size("ids"), "actual_orders": col("items")}
    )
