"""Append-only storage for an agent's runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from stocktrace.errors import InvalidDataError, WriteRejectedError
from stocktrace.functions.instants import format_instant
from stocktrace.functions.quantities import zero_if_null
from stocktrace.model import (
    BIGINT,
    FAILED,
    INT,
    NOT_PERFORMED,
    PASSED,
    PENDING_REVIEW,
    RUN_CONTEXT_SCHEMA,
    RUN_KEY,
    SCHEMAS,
    TEXT,
    struct_of,
)
from stocktrace.operators.acceptance.responses import context_conflicts, with_answers
from stocktrace.operators.acceptance.selection import pending_runs, select_cases
from stocktrace.operators.core.joins import (
    flag_matches,
    join,
    lookup_join,
    semi_join,
    anti_join,
)
from stocktrace.sources.journal import AppendOnlyTable, KeyedTable
from stocktrace.sources.scratch import ScratchTable, materialize, scratch_scope

REJECTION_SCHEMA = struct_of(log_id=BIGINT, reason=TEXT, detail=TEXT)
REVIEW_SCHEMA = struct_of(
    log_id=BIGINT, case_id=TEXT, repeat_no=INT, review_result=TEXT
)
CONTEXT_SCHEMA = struct_of(
    log_id=BIGINT,
    **dict.fromkeys(RUN_CONTEXT_SCHEMA.names, TEXT),
    separate_identity_test=TEXT,
)

RESUMED = "resumed"


@dataclass(frozen=True)
class Session:
    """The identity and transport used to query the agent, stored with every appended run."""

    identity_alias: str = "test user"
    transport: str = "agent endpoint"


class RunLog:
    """Append-only store for the runs of multiple acceptance logs in one folder.

    Each log's context is fixed on first write, so a log never mixes results from
    different scenarios, agents or graphs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.contexts = AppendOnlyTable(spark, f"{folder}/contexts", CONTEXT_SCHEMA)
        self.runs = AppendOnlyTable(spark, f"{folder}/runs", SCHEMAS["logged_runs"])
        self._refusals = AppendOnlyTable(
            spark, f"{folder}/refused_logs", REJECTION_SCHEMA
        )
        self._reviews = KeyedTable(spark, f"{folder}/reviews", REVIEW_SCHEMA, RUN_KEY)

    @classmethod
    def new(cls, spark: SparkSession, folder: str) -> RunLog:
        """Open a new run log, raising if the folder already contains one."""
        run_log = cls(spark, folder)
        if run_log.runs.entries():
            raise WriteRejectedError(
                f"{folder} holds a run log; resume it or choose another folder"
            )
        return run_log

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> RunLog:
        """Open an existing log. Raise if it is missing, so a mistyped path is not read as empty."""
        run_log = cls(spark, folder)
        if not run_log.runs.entries():
            raise InvalidDataError(f"{folder} holds no run log")
        return run_log

    def start_from(self, run_logs: DataFrame, logged_runs: DataFrame) -> None:
        """Seed the store with existing logs and their runs, unless it is already initialized."""
        self.contexts.append(0, _to_contexts(run_logs))
        self.runs.append(0, logged_runs)

    def changed_contexts(self, run_logs: DataFrame) -> DataFrame:
        """Return logs that differ from their stored context, with the first mismatched ``field``."""
        incoming = run_logs.select(
            "log_id", struct(*RUN_CONTEXT_SCHEMA.names).alias("run_context")
        )
        joined = join(incoming, self.contexts.read(), "log_id")
        return joined.select("log_id", _first_context_mismatch().alias("field")).dropna(
            subset="field"
        )

    def refused_logs(self) -> DataFrame:
        """Return the logs rejected by the last ``record`` call, with ``reason`` and ``detail``."""
        latest_version = self._refusals.latest_version()
        return self._refusals.read([] if latest_version is None else [latest_version])

    def record(
        self,
        run_logs: DataFrame,
        suites: DataFrame,
        responses: DataFrame,
        session: Session,
    ) -> DataFrame:
        """Append the first successful response per missing planned run and return the new runs.

        A log is rejected if case selection fails, or if its context differs from the stored
        context or from that of any of its responses. The append is atomic, so a rerun adds
        only the runs that are still missing.
        """
        with scratch_scope():
            new_logs = ScratchTable(anti_join(run_logs, self.contexts.read(), "log_id"))
            if new_logs.count:
                self.contexts.append(
                    self.contexts.next_version(), _to_contexts(new_logs.rows)
                )
            selection = materialize(select_cases(run_logs, suites))
            context_changes = self.changed_contexts(run_logs).select(
                "log_id", lit("changed_context"), "field"
            )
            rejections = _refusals(selection, responses).union(context_changes)
            self._refusals.append(self._refusals.next_version(), rejections)
            accepted_logs = anti_join(selection, self.refused_logs(), "log_id")
            return self._append_missing(accepted_logs, suites, responses, session)

    def resume_attempts(
        self,
        run_logs: DataFrame,
        suites: DataFrame,
        responses: DataFrame,
        session: Session,
    ) -> DataFrame:
        """Process the responses for each log and context as an independent resume attempt.

        The ``outcome`` is ``no_log``, the first mismatched context field, or ``resumed``. Only
        resumed attempts append runs. ``run_logs`` supplies the run plans; its context is ignored.
        """
        outcome = when(~col("found"), "no_log").otherwise(
            coalesce(_first_context_mismatch(), lit(RESUMED))
        )
        # Rebuild the struct so that a null context groups with one whose fields are all null.
        normalized = responses.withColumn("run_context", struct("run_context.*"))
        grouped = normalized.groupBy("log_id", "run_context")
        incoming = grouped.agg(F.min("response_id").alias("attempt_id"))
        joined = lookup_join(incoming, self.contexts.read(), "log_id")
        attempts = materialize(
            joined.select(*incoming.columns, outcome.alias("outcome"))
        )
        is_resumed = col("outcome") == RESUMED
        valid_responses = semi_join(
            responses, attempts.filter(is_resumed), ["log_id", "run_context"]
        )
        new_runs = self._append_missing(
            select_cases(run_logs, suites), suites, valid_responses, session
        )

        stored_counts = (
            self.runs.read().groupBy("log_id").agg(count("*").alias("stored"))
        )
        run_counts = stored_counts.join(
            new_runs.groupBy("log_id").count(), "log_id", "left"
        )
        return join(attempts, run_counts, "log_id", "left").select(
            "attempt_id",
            "log_id",
            "outcome",
            zero_if_null(when(is_resumed, col("count"))).alias("appended_runs"),
            zero_if_null(when(col("outcome") != "no_log", col("stored"))).alias(
                "stored_runs"
            ),
        )

    def review(self, reviews: DataFrame) -> None:
        """Upsert manual review verdicts into the reviews table by run key.

        The whole batch is rejected unless every verdict is a pass or fail for a recorded run.
        Conflicting verdicts for the same run within a batch resolve to failed.
        """
        is_valid_verdict = col("review_result").isin(PASSED, FAILED).eqNullSafe(True)
        flagged = flag_matches(reviews, self.runs.read(), RUN_KEY, "is_recorded")
        if invalid_row := flagged.filter(
            ~is_valid_verdict | ~col("is_recorded")
        ).first():
            raise InvalidDataError(
                f"A review must pass or fail a recorded run, unlike {invalid_row}"
            )
        worst_result = when(bool_or(col("review_result") == FAILED), FAILED).otherwise(
            PASSED
        )
        verdicts = reviews.groupBy(*RUN_KEY).agg(worst_result.alias("review_result"))
        self._reviews.upsert(self._reviews.latest_version() + 1, verdicts)

    def reviewed_runs(self) -> DataFrame:
        """Return all runs, with ``review_result`` set to the latest verdict where one exists."""
        verdicts = self._reviews.read().withColumnRenamed("review_result", "verdict")
        return (
            join(self.runs.read(), verdicts, RUN_KEY, "left")
            .withColumn("review_result", coalesce("verdict", "review_result"))
            .select(*self.runs.schema.names)
        )

    def _append_missing(
        self,
        selection: DataFrame,
        suites: DataFrame,
        responses: DataFrame,
        session: Session,
    ) -> DataFrame:
        version = self.runs.next_version()
        missing_runs = pending_runs(selection, suites, self.runs.read())
        answered_runs = join(
            missing_runs, _get_first_successful_answers(responses), RUN_KEY
        )
        self.runs.append(
            version,
            _to_runs(join(answered_runs, self.contexts.read(), "log_id"), session),
        )
        return self.runs.read([version])


def _to_contexts(run_logs: DataFrame) -> DataFrame:
    return run_logs.withColumn("separate_identity_test", lit(NOT_PERFORMED))


def _first_context_mismatch() -> Column:
    """Return the first ``run_context`` field that is null or differs from the same-named column."""
    field_matches = {
        name: col("run_context")[name] == col(name) for name in RUN_CONTEXT_SCHEMA.names
    }
    return coalesce(
        *(
            when(~is_match.eqNullSafe(True), name)
            for name, is_match in field_matches.items()
        )
    )


def _refusals(selection: DataFrame, responses: DataFrame) -> DataFrame:
    outcome = col("outcome")
    selection_errors = selection.filter(outcome != "ok").select(
        "log_id",
        when(outcome == "refused", "unavailable_case")
        .otherwise(outcome)
        .alias("reason"),
        array_join("rejected_ids", ",").alias("detail"),
    )
    context_errors = context_conflicts(selection, responses).select(
        "log_id",
        lit("foreign_context").alias("reason"),
        col("field_name").alias("detail"),
    )
    return selection_errors.unionByName(context_errors)


def _get_first_successful_answers(responses: DataFrame) -> DataFrame:
    first_answer = min_by(struct("answer", "executed_at"), "response_id").alias("first")
    successful_responses = with_answers(responses).filter(~col("failed"))
    return (
        successful_responses.groupBy(*RUN_KEY)
        .agg(first_answer)
        .select(*RUN_KEY, "first.*")
    )


def _to_runs(answered_runs: DataFrame, session: Session) -> DataFrame:
    evidence = struct(
        lit(session.transport).alias("transport"),
        "ontology_id",
        "graph_refresh_id",
        lit(True).alias("independent_session"),
        lit(None).cast("string").alias("generated_query"),
    )
    return answered_runs.withColumns(
        {
            "identity_alias": lit(session.identity_alias),
            "executed_at": format_instant(col("executed_at")),
            "review_result": lit(PENDING_REVIEW),
            "actual": col("answer"),
            "source_evidence": evidence,
        }
    )
