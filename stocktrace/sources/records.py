"""Parse and validate the JSON payloads of raw change records against the declared table schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnull,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from stocktrace.functions.instants import try_parse_instant
from stocktrace.functions.json_values import (
    MISSING_TYPE,
    prevent_inlining,
    field_type,
    is_json_object,
    with_parsed_json,
)
from stocktrace.model import (
    BIGINT,
    BUSINESS_SCHEMAS,
    TIMESTAMP,
    PRIMARY_KEYS,
    SCHEMAS,
    TEXT,
)

ACCEPTED = "accepted"

REJECTED_SCHEMA = StructType([*SCHEMAS["source_records"], StructField("outcome", TEXT)])

_DOCUMENT, _TYPES = "_document", "_types"


def validate_records(records: DataFrame, table: str) -> DataFrame:
    """Validate one table's records, adding an ``outcome`` and, if accepted, a typed ``row``.

    The outcome is determined by the first matching rule:

    * ``malformed``: the payload is not a JSON object.
    * ``missing_value``: a column is missing or null, or the primary key is empty.
    * ``wrong_type``: a quantity is not a 64-bit JSON integer, or another column is not a string.
    * ``bad_time``: a timestamp is invalid or has no time zone.
    * ``accepted``: all checks passed. Extra fields are ignored.

    Each payload is parsed once, with no schema inference, trimming or type coercion.
    """
    schema = BUSINESS_SCHEMAS[table]
    row, actual_types = col("row"), col(_TYPES)
    outcome = (
        when(isnull(_DOCUMENT) | ~is_json_object(col("payload")), "malformed")
        .when(
            array_contains(actual_types, MISSING_TYPE)
            | (row[PRIMARY_KEYS[table]] == ""),
            "missing_value",
        )
        .when(
            actual_types != lit([_expected_json_type(field) for field in schema]),
            "wrong_type",
        )
    )
    for field in schema:
        if field.dataType == TIMESTAMP:
            outcome = outcome.when(row[field.name].isNull(), "bad_time")
    return (
        with_parsed_json(
            records.filter(col("target_table") == table), "payload", _DOCUMENT
        )
        .select(
            "*",
            array(*(field_type(_DOCUMENT, name) for name in schema.names)).alias(
                _TYPES
            ),
            struct(*map(_parse_field, schema)).alias("row"),
        )
        .withColumn("outcome", prevent_inlining(outcome.otherwise(ACCEPTED)))
        .drop(_DOCUMENT, _TYPES)
    )


def validate_changes(records: DataFrame, table: str) -> DataFrame:
    """Run :func:`validate_records` and also flag out-of-range quantities as ``bad_quantity``.

    Stock must be non-negative, and an allocation must be between 0 and the requested quantity.
    """
    row = col("row")
    is_valid_qty = {
        "inventory": row["on_hand_qty"] >= 0,
        "order_lines": row["allocated_qty"].between(0, row["requested_qty"]),
    }.get(table, lit(True))
    outcome = when(is_accepted() & ~is_valid_qty, "bad_quantity").otherwise(
        col("outcome")
    )
    return validate_records(records, table).withColumn("outcome", outcome)


def find_unknown_target_records(records: DataFrame) -> DataFrame:
    """Return records whose target is not an exact business table name, marked ``unknown_table``."""
    unmatched_df = records.filter(~col("target_table").isin(*BUSINESS_SCHEMAS))
    return unmatched_df.withColumn("outcome", lit("unknown_table"))


def is_accepted() -> Column:
    """Return a predicate that matches records that passed validation."""
    return col("outcome") == ACCEPTED


def select_accepted_rows(judged: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the parsed table columns of accepted records, followed by ``extra_cols``."""
    return judged.filter(is_accepted()).select("row.*", *extra_cols)


def rejected_records(judged: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their outcome."""
    return judged.filter(~is_accepted()).select(*REJECTED_SCHEMA.names)


def summarize_records(judged: DataFrame) -> DataFrame:
    """Return each record's outcome and, if accepted, its key, first quantity and timestamp."""
    fields = judged.schema["row"].dataType if "row" in judged.columns else []

    def get_first_value(data_type: DataType) -> Column:
        values = (
            col("row")[field.name] for field in fields if field.dataType == data_type
        )
        return when(is_accepted(), next(values, lit(None).cast(data_type)))

    return judged.select(
        "record_id",
        "target_table",
        "outcome",
        get_first_value(TEXT).alias("row_key"),
        get_first_value(BIGINT).alias("quantity"),
        get_first_value(TIMESTAMP).alias("instant"),
    )


def _expected_json_type(field: StructField) -> str:
    return "BIGINT" if field.dataType == BIGINT else "STRING"


def _parse_field(field: StructField) -> Column:
    value = try_variant_get(_DOCUMENT, f"$.{field.name}", _expected_json_type(field))
    return (try_parse_instant(value) if field.dataType == TIMESTAMP else value).alias(
        field.name
    )
