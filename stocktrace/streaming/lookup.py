"""Data skipping helpers that limit scans of large tables to a micro-batch's key range."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from stocktrace.session import get_max_group_rows
from stocktrace.sources.scratch import ScratchTable, materialize

_ROW = "_row"


def materialize_sorted_by(key: str, df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as files that are range-partitioned and sorted by the key.

    The number of files scales with the row count, which bounds the size of each task's sort.
    Rows with a hot key are split across several files.
    """
    spark = df.sparkSession
    indexed_table = ScratchTable(df.withColumn(_ROW, monotonically_increasing_id()))
    num_files = max(math.ceil(indexed_table.count / get_max_group_rows(spark)), 1)
    partitioned_df = indexed_table.rows.repartitionByRange(num_files, key, _ROW).drop(
        _ROW
    )
    sorted_df = materialize(partitioned_df.sortWithinPartitions(key))
    indexed_table.discard()
    return sorted_df


def key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Return a predicate matching keys between the batch's minimum and maximum, inclusive.

    It is pushed down to the Parquet scan, which skips out-of-range row groups in sorted files.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return col(key).between(min_key, max_key)
