"""Equi-joins that stay eligible for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only if both inputs come directly from a shuffle and nothing
downstream relies on the join's partitioning. Joining lines to a per-product aggregate, or grouping
by product afterwards, silently disables this, and the most popular product ends up in one task.
These joins match on both the key and its hash. No adjacent operator partitions by that pair, so
they always get their own shuffles. Sides below the broadcast threshold are still broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

Keys = str | Sequence[str]

_KEY_HASH = "_key_hash"


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def join(left: DataFrame, right: DataFrame, on: Keys, how: str = "inner") -> DataFrame:
    """Join on same-named columns. In outer joins, put the side that may be skewed on the left."""
    keys = to_key_list(on)
    key_hash = F.hash(*keys)
    hashed_left, hashed_right = (
        side.withColumn(_KEY_HASH, key_hash) for side in (left, right)
    )
    return hashed_left.join(hashed_right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def semi_join(df: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key has at least one match in ``other``."""
    return join(df, _get_distinct_keys(other, on), on, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key has no match in ``other``. Null keys never match."""
    return join(df, _get_distinct_keys(other, on), on, "left_anti").select(*df.columns)


def get_common_keys(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct keys present on both sides.

    Deduplicated keys cannot be skewed, so a plain join is used to reuse their shuffles.
    """
    return _get_distinct_keys(left, on).join(
        _get_distinct_keys(right, on), to_key_list(on)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Keys, flag: str = "found"
) -> DataFrame:
    """Left join to ``lookup``, which must have at most one row per key.

    Unmatched rows are kept, with null lookup columns and ``flag`` set to false.
    """
    flagged = lookup.withColumn(flag, lit(True))
    return join(df, flagged, on, "left").withColumn(flag, col(flag).isNotNull())


def lookup_join_many(
    df: DataFrame, lookup: DataFrame, on: Keys, flag: str = "found"
) -> DataFrame:
    """Like :func:`lookup_join`, but allow multiple rows per key and join each distinct one.

    AQE cannot split the right side of a left outer join. Instead, each unmatched key gets a null
    placeholder row, so one inner join, splittable on either side, covers matches and misses.
    """
    keys = to_key_list(on)
    input_keys = _get_distinct_keys(df, keys)
    matched = (
        join(lookup, input_keys, keys, "left_semi")
        .distinct()
        .withColumn(flag, lit(True))
    )
    unmatched_keys = input_keys.join(
        _get_distinct_keys(lookup, keys), keys, "left_anti"
    )
    joined = join(df, union_all([matched, unmatched_keys]), keys)
    null_key_rows = df.filter(reduce(or_, (col(key).isNull() for key in keys)))
    return union_all([joined, null_key_rows]).withColumn(flag, col(flag).isNotNull())


def flag_matches(df: DataFrame, other: DataFrame, on: Keys, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's join key exists in ``other``."""
    return lookup_join(df, _get_distinct_keys(other, on), on, flag)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    # AQE cannot split the right side of a semi or anti join, so deduplicate its keys first.
    return df.select(*to_key_list(keys)).distinct()
