"""Mergeable distinct-count sketches of bounded size.

A theta sketch retains the ``2 ** precision`` smallest hashes of its input. It is exact below
that cardinality and has a standard error of ``2 ** (-precision / 2)`` above it. Estimates depend
only on the set of values, not on duplicates, row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

COARSE_PRECISION = 12  # standard error 1.6%
FINE = 14  # standard error 0.8%


def distinct_sketch(value: Column, precision: int = FINE) -> Column:
    """Aggregate the non-null values into a theta sketch.

    Values are hashed first because the sketch skips empty strings and does not support timestamps.
    """
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)


def estimate_distinct(value: Column, precision: int = FINE) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return theta_sketch_estimate(distinct_sketch(value, precision))


def estimate_merged_distinct(sketch: Column | str, precision: int = FINE) -> Column:
    """Merge the sketches in a group and estimate the distinct count of their union."""
    return theta_sketch_estimate(theta_union_agg(sketch, precision))
