"""Jobs that plan, log and validate an agent's acceptance test runs.

Jobs that need logged runs read the ``logged_runs`` table by default, or the run log that
:func:`acceptance_run_resume` wrote to ``log_dir`` if one is given.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stocktrace.model import REPORTING_WEEK, RUN_KEY, Period
from stocktrace.operators.acceptance import (
    expectations,
    facts,
    listings,
    responses,
    review,
    rubric,
    selection,
    truth,
)
from stocktrace.operators.acceptance.run_log import REVIEW_SCHEMA, RunLog, Session
from stocktrace.operators.core.joins import semi_join, anti_join
from stocktrace.session import run_concurrently
from stocktrace.sources import evidence
from stocktrace.sources import suites as suite_reader
from stocktrace.sources.scratch import materialize, new_scratch_path
from stocktrace.sources.tables import TableSource, open_tables

log = logging.getLogger(__name__)


def acceptance_run_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    resume: bool = False,
    identity_alias: str = Session.identity_alias,
    transport: str = Session.transport,
) -> DataFrame:
    """Append the collected answers for each log's missing runs so they can be reviewed.

    A new run log in ``output`` is initialized from the source runs. Appending to an existing one
    requires ``resume``, and skips any log whose context has changed since its first write.
    Returns the full run log, with ``appended`` flagging the runs added by this call.
    """
    output_dir = output or new_scratch_path(spark, "run-log")
    run_log = (
        RunLog.existing(spark, output_dir) if resume else RunLog.new(spark, output_dir)
    )
    data = open_tables(spark, source)
    run_log.start_from(data["run_logs"], data["logged_runs"])
    existing_runs = run_log.runs.read()
    new_runs = run_log.record(
        *_read_acceptance_inputs(data), Session(identity_alias, transport)
    )
    log.info(
        "Refused logs, if any, are listed with their reasons in %s/refused_logs",
        output_dir,
    )
    return (
        existing_runs.withColumn("appended", lit(False))
        .unionByName(new_runs.withColumn("appended", lit(True)))
        .select(*RUN_KEY, "scenario", "question", "review_result", "actual", "appended")
    )


def resume_stored_logs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    identity_alias: str = Session.identity_alias,
    transport: str = Session.transport,
) -> DataFrame:
    """Resume stored logs, appending runs only from sessions whose context matches the log's.

    The first call writes the source logs to ``output``. Responses are grouped into resume attempts
    by log and context. Returns one row per attempt with its outcome, any conflicting field and the
    log's current state. Replaying the same attempts is idempotent.
    """
    data = open_tables(spark, source)
    run_log = RunLog(spark, output or new_scratch_path(spark, "run-log"))
    run_log.start_from(
        data["run_logs"], semi_join(data["logged_runs"], data["run_logs"], "log_id")
    )
    return run_log.resume_attempts(
        *_read_acceptance_inputs(data), Session(identity_alias, transport)
    )


def acceptance_golden_check(
    spark: SparkSession,
    source: str,
    suite_dir: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compare each suite's expected rows with the actual report; ``strict`` raises on a mismatch.

    Suites that cannot be parsed or have no window are reported in ``output``.
    """
    data = open_tables(spark, source)
    suites = _read_suites(data, suite_dir)
    results, _ = run_concurrently(
        spark,
        lambda: expectations.golden_check(suites, data, data["receipts"]),
        lambda: _report_invalid_suites(suites, output),
    )
    if strict:
        results = materialize(results)
        expectations.require_passed(results)
    return results


def suite_cases(
    spark: SparkSession,
    source: str,
    suite_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Flatten the suites, or the JSON files in ``suite_dir``, into a table of cases.

    Suites that cannot be parsed or have no window are reported in ``output``.
    """
    suites = _read_suites(open_tables(spark, source), suite_dir)
    _report_invalid_suites(suites, output)
    return suite_reader.explode_suite_cases(suites)


def suite_expected_rows(
    spark: SparkSession, source: str, suite_dir: str | None = None
) -> DataFrame:
    """Flatten the suites' expected report rows into a table by scenario.

    The result can be joined to any report. Suites that cannot be parsed produce no rows.
    """
    suites = _read_suites(open_tables(spark, source), suite_dir)
    return suite_reader.expected_rows(suite_reader.parse_suites(suites))


def select_cases(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the cases to run for each log, rejecting requests for unknown or excluded cases.

    One invalid case ID rejects the whole log, so a typo cannot let it pass with fewer cases than
    intended. Returns one row per log.
    """
    data = open_tables(spark, source)
    selected = selection.select_cases(data["run_logs"], data["acceptance_suites"])
    return selected.select("log_id", "outcome", "case_ids", "rejected_ids")


def pending_runs(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """List the case repeats that each log has not yet run.

    After an interruption, only these questions need to be resubmitted to the agent.
    """
    data = open_tables(spark, source)
    suites = data["acceptance_suites"]
    selected = selection.select_cases(data["run_logs"], suites)
    return selection.pending_runs(selected, suites, _runs(data, log_dir))


def record_reviews(spark: SparkSession, log_dir: str, review_file: str) -> DataFrame:
    """Store manual review results for logged runs and return run counts by log and result.

    ``review_file`` is a CSV with the header ``log_id,case_id,repeat_no,review_result``, where each
    result is ``passed`` or ``failed``. A later review of a run overrides an earlier one.
    """
    run_log = RunLog.existing(spark, log_dir)
    csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    run_log.review(spark.read.csv(review_file, REVIEW_SCHEMA, **csv_options))
    runs_by_result = run_log.reviewed_runs().groupBy("log_id", "review_result")
    return runs_by_result.agg(F.count("*").alias("run_count"))


def acceptance_sign_off(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Report each log's sign-off status, including missing and unreviewed runs.

    A log passes only if every planned run passed manual review in the log's own context. Returns
    one row per log with run counts by status and the cases that were not run.
    """
    data = open_tables(spark, source)
    selected = selection.select_cases(data["run_logs"], data["acceptance_suites"])
    runs = _runs(data, log_dir)
    if log_dir:
        changed_logs = RunLog.existing(spark, log_dir).changed_contexts(
            data["run_logs"]
        )
        runs = anti_join(runs, changed_logs, "log_id")
    return selection.sign_off(materialize(selected), runs)


def assemble_answers(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate each response's text blocks into one answer and flag failed responses.

    An error or an empty answer counts as a failure, and the run must be retried. Returns one row
    per response.
    """
    return responses.assemble_answers(open_tables(spark, source)["agent_responses"])


def resume_context_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find logs whose new responses come from a different scenario, agent or graph refresh.

    These logs must not be resumed, because that would mix evidence from different systems. Returns
    one row per log and conflicting field.
    """
    data = open_tables(spark, source)
    return responses.context_conflicts(data["run_logs"], data["agent_responses"])


def acceptance_case_answers(
    spark: SparkSession, source: str, suite_dir: str | None = None
) -> DataFrame:
    """Compute ground-truth answers to the suites' supplier, shortage and status questions.

    Reviewers compare these with the agent's answers. Returns one row per case.
    """
    data = open_tables(spark, source)
    return truth.case_answers(_read_suites(data, suite_dir), data)


def acceptance_expectation_check(
    spark: SparkSession, source: str, suite_dir: str | None = None
) -> DataFrame:
    """Validate the expected results of supplier and shortage cases against each scenario's data.

    An incorrect expectation would fail a correct answer. Returns one row per case and scenario with
    counts of missing and unexpected orders. Cases with an unknown order or supplier never pass.
    """
    data = open_tables(spark, source)
    return expectations.check_cases(
        _read_suites(data, suite_dir), data, data["receipts"]
    )


def answer_id_grounding(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Check logged answers for hallucinated or substituted IDs.

    Returns one row per run and ID, flagging whether the ID exists and whether it appears in the
    question.
    """
    data = open_tables(spark, source)
    return review.id_grounding(_runs(data, log_dir), data)


def answer_claim_check(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Validate the rows of the agent's shortage tables against the data for the run's scenario.

    Catches plausible but incorrect tables. Each row is either ``confirmed`` or flagged for an
    unknown line, an incorrect relationship or an incorrect quantity.
    """
    data = open_tables(spark, source)
    return review.claim_check(
        _runs(data, log_dir), data["order_lines"], data["products"], data["receipts"]
    )


def answer_listing_check(
    spark: SparkSession,
    source: str,
    case_ids: Sequence[str] = listings.LISTING_CASES,
    period: Period = REPORTING_WEEK,
    log_dir: str | None = None,
) -> DataFrame:
    """Check that each answer to the shortage question lists exactly the rows in the report.

    Partial answers fail. Returns one row per logged run of the listing cases, with counts of
    missing and unexpected rows. ``period`` is the default for suites without a window.
    """
    data = open_tables(spark, source)
    log_tables = _runs(data, log_dir), data["run_logs"], data["acceptance_suites"]
    return listings.listing_check(*log_tables, data, data["receipts"], case_ids, period)


def answer_fact_check(
    spark: SparkSession,
    source: str,
    period: Period = REPORTING_WEEK,
    log_dir: str | None = None,
) -> DataFrame:
    """Check the agent's yes/no, status and order-list answers against the tables.

    Returns one row per distinct statement with the ground truth for the run's scenario and a
    verdict. ``period`` is the default for suites without a window.
    """
    data = open_tables(spark, source)
    log_tables = _runs(data, log_dir), data["run_logs"], data["acceptance_suites"]
    return facts.fact_check(*log_tables, data, data["receipts"], period)


def answer_repeat_agreement(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Check whether independent repeats of each question produced the same answer.

    Detects agents that are only intermittently correct. Returns one row per log and case with the
    most frequent answer.
    """
    return review.repeat_agreement(_runs(open_tables(spark, source), log_dir))


def answer_semantic_review(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Grade logged answers against each case's free-text expectation, or defer to manual review.

    Grading covers behaviour, such as stating the assumed period or acknowledging an unknown cause.
    Returns one row per distinct answer with a grade and a reason.
    """
    data = open_tables(spark, source)
    return rubric.grade_answers(
        _runs(data, log_dir), data["run_logs"], data["acceptance_suites"]
    )


def review_sample(
    spark: SparkSession, source: str, log_dir: str | None = None
) -> DataFrame:
    """Deterministically sample five pending runs per agent and scenario for manual review.

    Sampling depends only on the run keys, which prevents cherry-picking and makes it auditable.
    """
    data = open_tables(spark, source)
    return review.review_sample(_runs(data, log_dir), data["run_logs"])


def evidence_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Export each log as a nested JSON document, then read the export back and summarise it.

    The documents are the sign-off record, so the output directory must not already exist. Returns
    one row per log showing its review backlog.
    """
    data = open_tables(spark, source)
    output_dir = output or new_scratch_path(spark, "evidence")
    evidence.write_evidence(data["run_logs"], _runs(data, log_dir), output_dir)
    return evidence.summarize_evidence(evidence.read_evidence(spark, output_dir))


def _read_acceptance_inputs(
    data: TableSource,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return data["run_logs"], data["acceptance_suites"], data["agent_responses"]


def _read_suites(data: TableSource, suite_dir: str | None) -> DataFrame:
    if suite_dir:
        return suite_reader.read_suite_files(data.spark, suite_dir)
    return data["acceptance_suites"]


def _runs(data: TableSource, log_dir: str | None) -> DataFrame:
    return (
        RunLog.existing(data.spark, log_dir).reviewed_runs()
        if log_dir
        else data["logged_runs"]
    )


def _report_invalid_suites(suites: DataFrame, output: str | None) -> None:
    path = f"{output or new_scratch_path(suites.sparkSession, 'suites')}/suite_problems.parquet"
    observation = Observation()
    problems = suite_reader.suite_problems(suites).observe(
        observation, F.count("*").alias("count")
    )
    problems.write.parquet(path)
    if count := observation.get["count"]:
        log.warning("%d suites are unreadable or have no window; see %s", count, path)
