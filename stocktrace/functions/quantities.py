"""Column expressions for order line shortages and quantity arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when


def is_short() -> Column:
    """Return whether a line's requested quantity exceeds its allocation; null if either is null."""
    return col("requested_qty") > col("allocated_qty")


def unallocated_qty() -> Column:
    """Return requested minus allocated units: negative if over-allocated, null if unknown."""
    return col("requested_qty") - col("allocated_qty")


def shortage_qty() -> Column:
    """Return a line's shortage, floored at 0. A null quantity yields null, not 0."""
    return when(is_short(), unallocated_qty()).when(~is_short(), lit(0))


def shortage_qty_or_zero() -> Column:
    """Return a line's shortage with null treated as 0, for use in totals."""
    return clamp_non_negative(unallocated_qty())


def clamp_non_negative(quantity: Column | str) -> Column:
    """Replace negative or null quantities with 0."""
    return greatest(quantity, lit(0))


def zero_if_null(quantity: Column | str) -> Column:
    """Replace null quantities with 0."""
    return coalesce(quantity, lit(0))


def total(quantity: Column | str) -> Column:
    """Sum the non-null quantities in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(quantity))
