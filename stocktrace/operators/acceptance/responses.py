"""Assemble answers from an agent's raw responses and validate their run context.

Rows with the same ``response_id`` are duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    size,
    struct,
)

from stocktrace.model import RUN_CONTEXT_SCHEMA
from stocktrace.operators.core.joins import join


def with_answers(responses: DataFrame) -> DataFrame:
    """Add the ``text_blocks`` count, the newline-joined ``answer`` and a ``failed`` flag.

    Non-text blocks such as images are ignored. Errors and empty answers are marked as failed.
    """
    text_blocks = F.filter(
        "blocks",
        lambda block: (block["block_type"] == "text") & block["block_text"].isNotNull(),
    )
    texts = coalesce(text_blocks["block_text"], array())
    answer_columns = {"text_blocks": size(texts), "answer": array_join(texts, "\n")}
    has_failed = col("is_error").eqNullSafe(True) | (col("answer") == "")
    return responses.withColumns(answer_columns).withColumn("failed", has_failed)


def assemble_answers(responses: DataFrame) -> DataFrame:
    """Return one row per response with its text block count, answer and failure flag."""
    answers = with_answers(responses).select(
        "response_id", "text_blocks", "answer", "failed"
    )
    return answers.distinct()


def matches_log_context() -> Column:
    """Return a null-safe predicate that a response's context equals that of its joined log."""
    return col("run_context").eqNullSafe(struct(*RUN_CONTEXT_SCHEMA.names))


def context_conflicts(run_logs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count context mismatches per log and field, and report the first mismatched response."""
    field_comparisons = (
        struct(
            lit(name).alias("field_name"),
            col(name).alias("log_value"),
            col("run_context")[name].alias("response_value"),
        )
        for name in RUN_CONTEXT_SCHEMA.names
    )
    return (
        join(responses, run_logs, "log_id")
        .filter(~matches_log_context())
        .select("log_id", "response_id", inline(array(*field_comparisons)))
        .filter(~col("response_value").eqNullSafe(col("log_value")))
        .distinct()
        .groupBy("log_id", "field_name", "log_value")
        .agg(
            count("*").alias("response_count"),
            F.min("response_id").alias("first_response_id"),
            min_by("response_value", "response_id").alias("response_value"),
        )
    )
