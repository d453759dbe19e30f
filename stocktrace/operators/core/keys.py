"""Duplicate key detection, so that rows with unique keys can skip duplicate handling.

Only the key column is shuffled. The duplicate keys are materialized before being joined back, so
Spark knows their size and, when they are few, broadcasts them instead of shuffling the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stocktrace.model import PRIMARY_KEYS, Tables
from stocktrace.operators.core.joins import join
from stocktrace.sources.scratch import materialize, materialize_all


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's duplicated non-null values, with their row counts as ``copies``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def find_duplicate_keys(tables: Tables) -> dict[str, DataFrame]:
    """Find and materialize the duplicate primary keys of each of the five business tables."""
    return materialize_all(
        {
            name: find_duplicate_values(tables[name], key)
            for name, key in PRIMARY_KEYS.items()
        }
    )


def split_unique_and_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and rows with a duplicate key."""
    duplicate_keys = materialize(find_duplicate_values(df, key))
    return join(df, duplicate_keys, key, "left_anti"), join(
        df, duplicate_keys, key, "left_semi"
    )
