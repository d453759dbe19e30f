"""Streaming ingestion of agent responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from stocktrace.functions.instants import format_instant
from stocktrace.model import (
    BIGINT,
    INT,
    PENDING_REVIEW,
    RUN_KEY,
    SCHEMAS,
    TEXT,
    struct_of,
)
from stocktrace.operators.acceptance.responses import matches_log_context, with_answers
from stocktrace.operators.core.joins import join, semi_join, anti_join
from stocktrace.session import run_concurrently
from stocktrace.sources.journal import AppendOnlyTable, KeyedTable
from stocktrace.streaming.base import UpsertJob, deduplicate_stream
from stocktrace.streaming.lookup import key_range_predicate, materialize_sorted_by


class RunRecorder(UpsertJob):
    """Maintains one row per unlogged run, with its attempt counts and first successful answer.

    Answered runs are stored as pending review. Responses that reference an unknown log or do not
    match their log's context are quarantined.
    """

    SCHEMA = struct_of(
        log_id=BIGINT,
        case_id=TEXT,
        repeat_no=INT,
        attempts=BIGINT,
        failures=BIGINT,
        response_id=BIGINT,
        actual=TEXT,
        executed_at=TEXT,
        review_result=TEXT,
    )

    def __init__(self, run_logs: DataFrame, logged_runs: DataFrame, folder: str):
        super().__init__(run_logs.sparkSession, folder)
        self._run_logs, self._logged = run_concurrently(
            self.spark,
            lambda: materialize_sorted_by(
                "log_id", run_logs.drop("repetitions", "wanted_cases")
            ),
            lambda: materialize_sorted_by("log_id", logged_runs.select(*RUN_KEY)),
        )
        self.runs = KeyedTable(self.spark, f"{folder}/runs", self.SCHEMA, RUN_KEY)
        self.foreign = AppendOnlyTable(
            self.spark, f"{folder}/foreign_responses", SCHEMAS["agent_responses"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "response_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        in_range = key_range_predicate(batch, "log_id")
        run_logs, logged_runs, existing_runs = (
            table.filter(in_range)
            for table in (self._run_logs, self._logged, self.runs.read())
        )
        joined_df = join(batch, run_logs, "log_id", "left")
        matches_log = col("suite_id").isNotNull() & matches_log_context()
        attempts = anti_join(
            _responses_to_attempts(joined_df.filter(matches_log)), logged_runs, RUN_KEY
        )
        answer = struct("response_id", "actual", "executed_at", "review_result")
        runs = (
            attempts.unionByName(semi_join(existing_runs, batch, RUN_KEY))
            .groupBy(*RUN_KEY)
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("failures").alias("failures"),
                min_by(answer, "response_id").alias("answer"),
            )
            .select(*RUN_KEY, "attempts", "failures", "answer.*")
        )
        run_concurrently(
            self.spark,
            lambda: self.runs.upsert(version, runs),
            lambda: self.foreign.append(version, joined_df.filter(~matches_log)),
        )

    def result(self) -> DataFrame:
        """Return the runs. ``response_id`` and ``actual`` are null until an attempt succeeds."""
        return self.runs.read().drop("executed_at", "review_result")


def _responses_to_attempts(responses: DataFrame) -> DataFrame:
    return with_answers(responses).select(
        *RUN_KEY,
        lit(1).alias("attempts"),
        col("failed").cast("int").alias("failures"),
        when(~col("failed"), col("response_id")).alias("response_id"),
        col("answer").alias("actual"),
        format_instant(col("executed_at")).alias("executed_at"),
        lit(PENDING_REVIEW).alias("review_result"),
    )
