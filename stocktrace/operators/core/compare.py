"""Table diffs, checksums and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from stocktrace.errors import VerificationError
from stocktrace.functions.quantities import total
from stocktrace.model import Tables
from stocktrace.operators.core.joins import union_all

_SIGN = "_sign"
_MAX_ERROR_EXAMPLES = 3


def table_diff(
    expected: DataFrame,
    actual: DataFrame,
    sides: tuple[str, str] = ("missing", "unexpected"),
) -> DataFrame:
    """Return the symmetric multiset difference of two tables, using a single shuffle.

    Nulls compare equal and row order is ignored. ``side`` is ``sides[0]`` if ``expected`` has
    more copies of a row and ``sides[1]`` if ``actual`` does; ``copies`` is the difference.
    """
    count_diff = col("_surplus")
    return (
        expected.withColumn(_SIGN, lit(1))
        .unionByName(actual.withColumn(_SIGN, lit(-1)))
        .groupBy(*expected.columns)
        .agg(F.sum(_SIGN).alias("_surplus"))
        .filter(count_diff != 0)
        .select(
            when(count_diff > 0, sides[0]).otherwise(sides[1]).alias("side"),
            *expected.columns,
            F.abs(count_diff).alias("copies"),
        )
    )


def count_differences(expected: DataFrame, actual: DataFrame) -> int:
    """Count the rows, including duplicates, that have no counterpart in the other table."""
    return table_diff(expected, actual).agg(total("copies")).first()[0]


def require_same_rows(expected: DataFrame, actual: DataFrame, description: str) -> None:
    """Raise ``VerificationError`` with sample differences if the tables' rows do not match."""
    examples = table_diff(expected, actual).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise VerificationError(
            f"{description} differs from the expected rows, as in {examples}"
        )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the exact sum of the 64-bit row hashes.

    The checksum is independent of row order and does not require shuffling the rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return total(row_hash.cast("decimal(28,0)"))


def count_table_rows(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``has_rows`` for each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ).withColumn("has_rows", col("row_count") > 0)
