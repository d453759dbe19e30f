"""Read and write acceptance logs as nested JSON documents for reviewer sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat,
    lag,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from stocktrace.errors import WriteRejectedError
from stocktrace.functions.quantities import zero_if_null
from stocktrace.model import (
    BIGINT,
    NOT_PERFORMED,
    PENDING_REVIEW,
    RUN_CONTEXT_SCHEMA,
    SCHEMAS,
    TEXT,
    struct_of,
)
from stocktrace.operators.core.joins import semi_join, union_all
from stocktrace.sources import filesystem

DOCUMENT_SCHEMA = struct_of(
    log_id=BIGINT,
    **dict.fromkeys(RUN_CONTEXT_SCHEMA.names, TEXT),
    separate_identity_test=TEXT,
    runs=ArrayType(SCHEMAS["logged_runs"]),
)

_HEADER, _RUN, _FOOTER = range(3)


def write_evidence(run_logs: DataFrame, runs: DataFrame, path: str) -> None:
    """Write one JSON line per log, containing its context and all its runs, to a new folder.

    Runs with no matching log are dropped, and existing evidence is never overwritten. The header,
    runs and footer are written as separate sorted rows, so a log of any size produces a single
    document without being held in memory.
    """
    if filesystem.exists(runs.sparkSession, path):
        raise WriteRejectedError(f"{path} exists; evidence needs a new folder")
    context_json, run_json = (
        to_json(struct(*columns), {"ignoreNullFields": "false"})
        for columns in (DOCUMENT_SCHEMA.names[:-1], SCHEMAS["logged_runs"].names)
    )
    header = regexp_replace(context_json, r"\}\z", ',"runs":[')
    annotated_logs = run_logs.withColumn("separate_identity_test", lit(NOT_PERFORMED))
    unique_logs = annotated_logs.dropDuplicates(["log_id"])
    matched_runs = semi_join(runs, run_logs, "log_id")
    fragments = union_all(
        df.select(
            "log_id", *run_keys, lit(section).alias("section"), fragment.alias("piece")
        )
        for df, run_keys, section, fragment in (
            (unique_logs, [], _HEADER, header),
            (matched_runs, ["case_id", "repeat_no"], _RUN, run_json),
            (unique_logs, [], _FOOTER, lit("]}\n")),
        )
    )
    sort_keys = ["section", "case_id", "repeat_no"]
    prev_section = lag("section").over(Window.partitionBy("log_id").orderBy(*sort_keys))
    comma = when((prev_section == _RUN) & (col("section") == _RUN), ",").otherwise("")
    delimited_df = fragments.withColumn("piece", concat(comma, "piece"))
    delimited_df.sortWithinPartitions("log_id", *sort_keys).select("piece").write.text(
        path, lineSep=" "
    )


def read_evidence(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in a folder, failing if any is malformed or too large for a row."""
    return spark.read.json(
        filesystem.escape_glob(path), schema=DOCUMENT_SCHEMA, mode="FAILFAST"
    )


def summarize_evidence(documents: DataFrame) -> DataFrame:
    """Return summary metrics per document, including run, case and pending review counts."""
    runs = col("runs")
    arrays_to_count = {
        "run_count": runs,
        "case_count": array_distinct(array_compact(runs["case_id"])),
        "pending_count": F.filter(
            runs, lambda run: run["review_result"] == PENDING_REVIEW
        ),
        "independent_count": F.filter(
            runs, lambda run: run.source_evidence.independent_session
        ),
    }
    answer_chars = aggregate(
        runs,
        lit(0).cast(BIGINT),
        lambda acc, run: acc + zero_if_null(length(run["actual"])),
    )
    return documents.select(
        "log_id",
        "scenario",
        *(
            size(array_col).cast(BIGINT).alias(name)
            for name, array_col in arrays_to_count.items()
        ),
        answer_chars.alias("answer_chars"),
    )
