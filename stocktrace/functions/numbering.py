"""Expressions that derive ids and parent rows from 1-based row numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    pmod,
    repeat,
    try_element_at,
)


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Build an id from a prefix and a number zero-padded to at least ``width`` digits."""
    digits = number.cast("string")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)


def round_robin_parent(row_number: Column, num_parents: int) -> Column:
    """Assign rows to parents round-robin: 1, 2, ..., ``num_parents``, 1, 2, ..."""
    return pmod(row_number - 1, lit(num_parents)) + 1


def block_parent(row_number: Column, block_size: int) -> Column:
    """Assign ``block_size`` consecutive rows to each parent: 1, 1, 2, 2, ... for blocks of two."""
    return call_function("div", row_number - 1, lit(block_size)) + 1


def lookup_or_zero(mapping: Mapping[int, int], key: Column) -> Column:
    """Look up a key in a small sparse mapping, defaulting to 0."""
    map_col = create_map(
        *(lit(item).cast("bigint") for pair in mapping.items() for item in pair)
    )
    return coalesce(try_element_at(map_col.cast("map<bigint,bigint>"), key), lit(0))
