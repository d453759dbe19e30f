"""Reconciliation of tester and agent row listings with the actual shortage report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from stocktrace.functions.answers import listed_rows
from stocktrace.functions.quantities import zero_if_null
from stocktrace.model import (
    BIGINT,
    INITIAL,
    REPLENISHED,
    REPORT_SCHEMA,
    REPORTING_WEEK,
    RUN_KEY,
    Period,
    Tables,
)
from stocktrace.operators.core.joins import join, semi_join
from stocktrace.operators.core.ranges import (
    WINDOW_BOUND_COLUMNS,
    sum_by_window,
    with_default_window,
)
from stocktrace.operators.replenishment import expand_lines_by_scenario
from stocktrace.operators.shortages import REPORT_TABLES, get_shortages_with_counts
from stocktrace.session import run_concurrently
from stocktrace.sources.scratch import materialize_all
from stocktrace.sources.suites import parse_suites

LISTING_CASES = ("listing", "shortages")


def compare_with_report(
    listings: DataFrame, tables: Tables, receipts: DataFrame
) -> DataFrame:
    """Compare each ``rows`` array, as a multiset, with the report for its scenario and window.

    Replaces the array with ``listed_rows``, ``report_rows``, ``only_listed`` and ``only_reported``.
    The report is computed once for all due times rather than per listing. Its row count and the
    occurrences of each listed row are then summed over each listing's window.
    """
    inputs = {name: tables[name] for name in REPORT_TABLES}
    inputs["order_lines"] = expand_lines_by_scenario(inputs["order_lines"], receipts)
    shortage_counts = get_shortages_with_counts(inputs, "scenario").withColumnRenamed(
        "copies", "report_rows"
    )
    # Use a struct as the join key so that null line ids compare equal.
    row_key = struct("scenario", *REPORT_SCHEMA.names).alias("row")
    keyed_listings, report = materialize_all(
        {
            "lists": listings.withColumn("list_no", monotonically_increasing_id()),
            "report": shortage_counts.select(
                row_key, "scenario", "due_at", "report_rows"
            ),
        }
    ).values()

    exploded_rows = keyed_listings.select(
        "*", inline("rows").alias(*REPORT_SCHEMA.names)
    )
    listed_occurrences = exploded_rows.groupBy(
        "list_no", *WINDOW_BOUND_COLUMNS, row_key
    ).count()
    sum_kwargs = {"at": "due_at", "measures": ["report_rows"]}
    report_sizes, report_occurrences = run_concurrently(
        listings.sparkSession,
        lambda: sum_by_window(report, keyed_listings, "scenario", **sum_kwargs),
        lambda: sum_by_window(
            semi_join(report, listed_occurrences, "row"),
            listed_occurrences,
            "row",
            **sum_kwargs,
        ),
    )
    matched_counts = (
        join(listed_occurrences, report_occurrences, ["row", *WINDOW_BOUND_COLUMNS])
        .groupBy("list_no")
        .agg(F.sum(least("count", "report_rows")).alias("matched"))
    )
    listed_count = zero_if_null(array_size("rows")).cast(BIGINT)
    return (
        join(
            keyed_listings.withColumn("listed_rows", listed_count),
            report_sizes,
            ["scenario", *WINDOW_BOUND_COLUMNS],
        )
        .join(matched_counts, "list_no", "left")
        .withColumn("only_listed", col("listed_rows") - zero_if_null("matched"))
        .withColumn("only_reported", col("report_rows") - zero_if_null("matched"))
        .drop("rows", "list_no", "matched")
    )


def listing_check(
    runs: DataFrame,
    run_logs: DataFrame,
    suites: DataFrame,
    tables: Tables,
    receipts: DataFrame,
    case_ids: Sequence[str] = LISTING_CASES,
    default_period: Period = REPORTING_WEEK,
) -> DataFrame:
    """Check that each logged answer for ``case_ids`` lists exactly the rows of the report.

    The report uses the run's scenario and the suite's window (falling back to ``default_period``).
    ``passed`` is null if both sides are empty, since even an unrelated response would match.
    """
    windows = join(run_logs, parse_suites(suites), "suite_id").select(
        "log_id", *WINDOW_BOUND_COLUMNS
    )
    answers = runs.filter(col("case_id").isin(*case_ids)).select(
        *RUN_KEY,
        col("scenario").alias("logged_scenario"),
        when(col("scenario") == REPLENISHED, REPLENISHED)
        .otherwise(INITIAL)
        .alias("scenario"),
        listed_rows("actual").alias("rows"),
    )
    listings = with_default_window(
        join(answers, windows, "log_id", "left"), default_period
    )
    has_rows = col("listed_rows") + col("report_rows") > 0
    return compare_with_report(listings, tables, receipts).select(
        *RUN_KEY,
        col("logged_scenario").alias("scenario"),
        "listed_rows",
        "report_rows",
        col("only_reported").alias("missing_rows"),
        col("only_listed").alias("unexpected_rows"),
        when(has_rows, col("only_reported") + col("only_listed") == 0).alias("passed"),
    )
