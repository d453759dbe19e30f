"""Acceptance suites: nested JSON files of questions, expected answers and a reporting window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    posexplode,
    regexp_replace,
    try_variant_get,
    when,
    xxhash64,
)

from stocktrace.functions.json_values import scalar_of_type, with_parsed_json
from stocktrace.operators.core.ranges import has_window

# Schemas of the nested suite fields. A case expects either a boolean or a list of ids in each
# scenario, so those fields are read as variants and their type is resolved after parsing.
CASES_TYPE = """array<struct<
    id: string, question: string, expected: string, initial: variant, replenished: variant>>"""
EXPECTED_ROWS_TYPE = """map<string, array<struct<
    orderId: string, orderLineId: string, productId: string, supplierId: string,
    shortageQty: bigint>>>"""

_DOCUMENT = "_document"


def read_suite_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``*.json`` file in the folder as one row. ``suite_id`` is the file name's hash."""
    file_name = col("_metadata.file_name")
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64(file_name).alias("suite_id"),
        col("value").alias("suite_json"),
        file_name.alias("file_name"),
    )


def parse_suites(suites: DataFrame) -> DataFrame:
    """Parse each suite's ``window_start``, ``window_end``, ``cases`` and ``expected_rows``.

    Missing fields are null. Malformed JSON sets ``readable`` to false and is never partially
    parsed.
    """
    return with_parsed_json(suites, "suite_json", _DOCUMENT).select(
        "suite_id",
        col(_DOCUMENT).isNotNull().alias("readable"),
        _parse_window_bound("startInclusive").alias("window_start"),
        _parse_window_bound("endExclusive").alias("window_end"),
        try_variant_get(_DOCUMENT, "$.cases", CASES_TYPE).alias("cases"),
        try_variant_get(_DOCUMENT, "$.expectedRows", EXPECTED_ROWS_TYPE).alias(
            "expected_rows"
        ),
    )


def suite_problems(suites: DataFrame) -> DataFrame:
    """Return the invalid suites, with ``problem`` set to ``unreadable`` or ``no_window``."""
    problem = when(col("readable"), "no_window").otherwise("unreadable")
    return (
        parse_suites(suites)
        .filter(~has_window())
        .select("suite_id", problem.alias("problem"))
    )


def explode_suite_cases(suites: DataFrame) -> DataFrame:
    """Return one row per case, numbered from 1 within its suite. Duplicate case ids are kept."""
    case = col("case")
    return (
        parse_suites(suites)
        .select("*", posexplode("cases").alias("position", "case"))
        .select(
            "suite_id",
            (col("position") + 1).alias("case_no"),
            case["id"].alias("case_id"),
            case["question"].alias("question"),
            case["expected"].alias("expected"),
            *_extract_flag_and_ids(case, "initial"),
            *_extract_flag_and_ids(case, "replenished"),
            "window_start",
            "window_end",
        )
    )


def expected_rows(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the expected report rows of parsed suites, numbered from 1 within each scenario."""
    row = col("row")
    return (
        parsed_df.select("*", explode("expected_rows").alias("scenario", "rows"))
        .select("*", posexplode("rows").alias("position", "row"))
        .select(
            "suite_id",
            "scenario",
            (col("position") + 1).alias("row_no"),
            row["orderId"].alias("order_id"),
            row["orderLineId"].alias("order_line_id"),
            row["productId"].alias("product_id"),
            row["supplierId"].alias("supplier_id"),
            row["shortageQty"].alias("shortage_qty"),
            *extra_cols,
        )
    )


def _parse_window_bound(field_name: str) -> Column:
    text = try_variant_get(_DOCUMENT, f"$.window.{field_name}", "string")
    # ISO-8601 allows omitting the seconds, but Spark requires them before a zone offset.
    return regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00").try_cast("timestamp")


def _extract_flag_and_ids(case: Column, scenario: str) -> tuple[Column, Column]:
    return (
        scalar_of_type(case[scenario], "boolean").alias(f"{scenario}_flag"),
        try_variant_get(case[scenario], "$", "array<string>").alias(f"{scenario}_ids"),
    )
