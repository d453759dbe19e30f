"""Validation of the suites' expected results against the tables, in both scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
)

from stocktrace.errors import VerificationError
from stocktrace.model import REPORTING_WEEK, SCENARIOS, Period, Tables
from stocktrace.operators.acceptance.facts import (
    count_short_orders,
    claim_matches_short_orders,
)
from stocktrace.operators.acceptance.listings import compare_with_report
from stocktrace.operators.acceptance.truth import infer_case_kind, with_subject
from stocktrace.operators.core.ranges import (
    WINDOW_BOUND_COLUMNS,
    has_window,
    with_default_window,
)
from stocktrace.sources.scratch import materialize
from stocktrace.sources.suites import parse_suites, explode_suite_cases

_CASE_KEY = ["suite_id", "case_no", "scenario"]


def golden_check(suites: DataFrame, tables: Tables, receipts: DataFrame) -> DataFrame:
    """Compare each suite's expected rows with the actual report for its window, per scenario."""
    listings = (
        parse_suites(suites)
        .filter(has_window())
        .withColumn("scenario", explode(lit(list(SCENARIOS))))
        .withColumn("rows", try_element_at("expected_rows", col("scenario")))
        .select("suite_id", "scenario", *WINDOW_BOUND_COLUMNS, "rows")
    )
    return compare_with_report(listings, tables, receipts).select(
        "suite_id",
        "scenario",
        col("listed_rows").alias("expected_rows"),
        col("report_rows").alias("actual_rows"),
        col("only_listed").alias("missing_rows"),
        col("only_reported").alias("unexpected_rows"),
        (col("only_listed") + col("only_reported") == 0).alias("passed"),
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``VerificationError`` for the first suite and scenario that failed the golden check."""
    failure = results.filter(~col("passed")).orderBy("suite_id", "scenario").first()
    if failure is not None:
        raise VerificationError(
            f"Suite {failure.suite_id}, scenario {failure.scenario}: {failure.missing_rows} rows are "
            f"missing and {failure.unexpected_rows} are unexpected"
        )


def check_cases(
    suites: DataFrame,
    tables: Tables,
    receipts: DataFrame,
    default_period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Compare each case's expected short orders with the actual short orders, per scenario.

    The type of expectation determines the check, regardless of the case name. An id list gives the
    open orders with a shortage from the case's supplier, due in the suite's window (falling back to
    ``default_period``). A flag indicates whether a single order is short, regardless of due time or
    status. A case always fails if its subject is not ``found`` in the tables.
    """
    scenario_structs = (
        struct(
            lit(scenario).alias("scenario"),
            col(f"{scenario}_flag").alias("flag"),
            array_distinct(array_compact(f"{scenario}_ids")).alias("ids"),
        )
        for scenario in SCENARIOS
    )
    expected = explode_suite_cases(suites).select("*", inline(array(*scenario_structs)))
    cases_with_subject = with_subject(
        expected, infer_case_kind(col("flag"), col("ids"))
    )
    cases = materialize(
        with_default_window(cases_with_subject, default_period).select(
            *_CASE_KEY, "subject_id", *WINDOW_BOUND_COLUMNS, "flag", "ids"
        )
    )
    return count_short_orders(cases, _CASE_KEY, tables, receipts).select(
        *_CASE_KEY,
        "subject_id",
        "found",
        col("claimed_orders").alias("expected_orders"),
        "actual_orders",
        (col("claimed_orders") - col("matched_orders")).alias("missing_orders"),
        (col("actual_orders") - col("matched_orders")).alias("unexpected_orders"),
        claim_matches_short_orders().alias("passed"),
    )
