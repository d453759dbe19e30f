"""Strict JSON parsing using Spark's variant type.

``from_json`` accepts single quotes and trailing text, and coerces ``4`` to ``"4"``. Variants
preserve each value's JSON type, so type mismatches can be rejected instead of coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The type that Spark reports for a JSON null.
MISSING_TYPE = "VOID"


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters do not re-evaluate it.

    The optimizer inlines regular column expressions into filters, but not generator expressions.
    """
    return explode(array(value))


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into variant ``output_col``; null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. The text is therefore parsed as
    ``[text, checksum]`` and is valid only if the second element equals the hash of the text.
    """
    checksum = xxhash64(input_col)
    wrapped = concat(
        lit("["), col(input_col), lit(","), checksum.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(output_col, prevent_inlining(try_parse_json(wrapped)))
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == checksum
    document = when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
    return parsed_df.withColumn(output_col, prevent_inlining(document))


def is_json_object(text: Column) -> Column:
    """Return whether the text is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A\s*\{")


def field_type(document: Column | str, field_name: str) -> Column:
    """Return a field's type, such as ``STRING``, or ``MISSING_TYPE`` if it is missing or null.

    Field names are case-sensitive. Only integers that fit in 64 bits and are written without a
    fraction or exponent are ``BIGINT``.
    """
    value = try_variant_get(document, f"$.{field_name}", "variant")
    return coalesce(schema_of_variant(value), lit(MISSING_TYPE))


def scalar_of_type(value: Column, sql_type: str) -> Column:
    """Return the value if its type is ``sql_type``, otherwise null. Types are never coerced."""
    has_type = schema_of_variant(value) == sql_type.upper()
    return when(has_type, try_variant_get(value, "$", sql_type))
