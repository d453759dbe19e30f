"""Select the cases to run for each log and track run progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stocktrace.model import FAILED, PASSED, RUN_KEY
from stocktrace.operators.core.joins import join, anti_join
from stocktrace.sources.suites import parse_suites, explode_suite_cases

# This case must run under a separate identity, so it is excluded from regular logs.
EXCLUDED_CASES = ["access"]

DEFAULT_REPETITIONS = 3


def select_cases(run_logs: DataFrame, suites: DataFrame) -> DataFrame:
    """Add the selection ``outcome``, the ``case_ids`` to run and the ``rejected_ids`` to each log.

    The outcome is ``ok``, ``no_suite`` (missing or unreadable suite) or ``refused`` (any requested
    case is unknown or excluded, so none run). An empty request selects all available cases.
    """
    case_ids = array_compact(coalesce(col("cases.id"), array()))
    suite_cases = (
        parse_suites(suites)
        .filter("readable")
        .select(
            "suite_id", array_except(case_ids, lit(EXCLUDED_CASES)).alias("available")
        )
    )
    available = col("available")
    requested = coalesce("wanted_cases", array())
    unavailable = array_except(requested, available)
    outcome = (
        when(available.isNull(), "no_suite")
        .when(size(unavailable) > 0, "refused")
        .otherwise("ok")
    )
    selected = when(
        size(requested) > 0, array_intersect(available, requested)
    ).otherwise(available)
    return join(run_logs, suite_cases, "suite_id", "left").select(
        *run_logs.columns,
        outcome.alias("outcome"),
        when(outcome == "ok", selected).otherwise(array()).alias("case_ids"),
        coalesce(sort_array(array_compact(unavailable)), array()).alias("rejected_ids"),
    )


def planned_runs(selection: DataFrame, suites: DataFrame) -> DataFrame:
    """Return one row per selected case and repeat, using the first question for each case ID."""
    questions = (
        explode_suite_cases(suites)
        .groupBy("suite_id", "case_id")
        .agg(min_by("question", "case_no").alias("question"))
    )
    planned = join(_expand_planned_runs(selection), questions, ["suite_id", "case_id"])
    return planned.select(*RUN_KEY, "question")


def pending_runs(
    selection: DataFrame, suites: DataFrame, logged_runs: DataFrame
) -> DataFrame:
    """Return planned runs, excluding those already logged regardless of their review result."""
    return anti_join(planned_runs(selection, suites), logged_runs, RUN_KEY)


def sign_off(selection: DataFrame, logged_runs: DataFrame) -> DataFrame:
    """Count each log's planned runs by state and derive its overall ``status``.

    Status precedence is ``not_runnable``, ``failed``, ``incomplete``, ``awaiting_review``, then
    ``passed``, so untested runs never count as passed. Duplicate runs take their worst result.
    Unplanned runs do not affect the status, nor do ``foreign_runs``, whose scenario or evidence
    IDs differ from the log's. ``not_performed`` lists the excluded cases that have no run in the
    log; the status does not cover them.
    """
    log_context = struct("scenario", "ontology_id", "graph_refresh_id")
    run_context = struct(
        "scenario", "source_evidence.ontology_id", "source_evidence.graph_refresh_id"
    )
    runs_with_context = join(
        logged_runs, selection.select("log_id", log_context.alias("context")), "log_id"
    )
    matches_context = run_context == col("context")
    case_id = col("case_id")
    diagnostics = runs_with_context.groupBy("log_id").agg(
        count_if(~matches_context).alias("foreign_runs"),
        collect_set(
            when(matches_context & case_id.isin(EXCLUDED_CASES), case_id)
        ).alias("performed"),
    )
    result = col("review_result")
    run_states = (
        runs_with_context.filter(matches_context)
        .groupBy(*RUN_KEY)
        .agg(
            when(bool_or(result == FAILED), "failed")
            .when(bool_and(result.eqNullSafe(PASSED)), "passed")
            .otherwise("pending")
            .alias("state")
        )
    )
    states = ("missing", "pending", "passed", "failed")
    progress = (
        join(_expand_planned_runs(selection), run_states, RUN_KEY, "left")
        .fillna("missing", "state")
        .groupBy("log_id")
        .agg(
            count("*").alias("planned_runs"),
            *(
                count_if(col("state") == state).alias(f"{state}_runs")
                for state in states
            ),
        )
    )
    status = (
        when(col("planned_runs") == 0, "not_runnable")
        .when(col("failed_runs") > 0, "failed")
        .when(col("missing_runs") > 0, "incomplete")
        .when(col("pending_runs") > 0, "awaiting_review")
        .otherwise("passed")
    )
    skipped_cases = array_except(lit(EXCLUDED_CASES), coalesce("performed", array()))
    return (
        selection.select("log_id")
        .join(progress, "log_id", "left")
        .join(diagnostics, "log_id", "left")
        .fillna(0)
        .withColumns({"not_performed": skipped_cases, "status": status})
        .drop("performed")
    )


def _expand_planned_runs(selection: DataFrame) -> DataFrame:
    repetitions = coalesce("repetitions", lit(DEFAULT_REPETITIONS))
    return selection.withColumn("case_id", explode("case_ids")).withColumn(
        "repeat_no", explode(sequence(lit(1), repetitions, lit(1)))
    )
