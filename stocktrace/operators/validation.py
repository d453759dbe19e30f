"""Dataset validation rules and violation reporting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_set,
    concat_ws,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import IntegralType

from stocktrace.errors import InvalidDataError
from stocktrace.model import BUSINESS_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, Tables
from stocktrace.operators.core.joins import join, lookup_join, union_all
from stocktrace.operators.core.keys import find_duplicate_values
from stocktrace.operators.stock import find_over_committed_stock
from stocktrace.sources.scratch import ScratchTable

QUANTITY_COLUMNS = {
    "inventory": ("on_hand_qty",),
    "order_lines": ("requested_qty", "allocated_qty", "shortage_qty"),
}

# Strict validation reports root causes first: an invalid key can cause orphan references, and an
# invalid line can cause a wrong stock total.
STRICT_CHECK_ORDER = (
    *(
        (table, rule)
        for table in PRIMARY_KEYS
        for rule in ("blank_key", "duplicate_key", "null_value")
    ),
    *((fk.child, "orphan_reference", fk.column) for fk in FOREIGN_KEYS),
    ("inventory", "negative_quantity"),
    ("inventory", "duplicate_stock"),
    ("order_lines", "negative_quantity"),
    ("order_lines", "over_allocated"),
    ("order_lines", "wrong_shortage"),
    ("inventory", "over_committed"),
)


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that is violated where ``broken`` is true; a null result passes."""

    name: str
    column: str
    broken: Column


def blank_key(key: str) -> RowRule:
    """Build a rule that rejects null or empty keys. Whitespace-only keys pass."""
    return RowRule("blank_key", key, col(key).isNull() | (col(key) == ""))


def not_null_rules(columns: Iterable[str]) -> list[RowRule]:
    """Build a not-null rule for each column."""
    return [RowRule("null_value", column, col(column).isNull()) for column in columns]


def quantity_rules(table: str) -> list[RowRule]:
    """Build rules that reject negative quantities and inconsistent order line quantities."""
    rules = [
        RowRule("negative_quantity", column, col(column) < 0)
        for column in QUANTITY_COLUMNS.get(table, ())
    ]
    if table == "order_lines":
        requested, allocated, stored_shortage = map(col, QUANTITY_COLUMNS[table])
        all_non_null = (
            requested.isNotNull() & allocated.isNotNull() & stored_shortage.isNotNull()
        )
        is_consistent = stored_shortage.eqNullSafe(try_subtract(requested, allocated))
        rules.append(RowRule("over_allocated", "allocated_qty", allocated > requested))
        rules.append(
            RowRule("wrong_shortage", "shortage_qty", all_non_null & ~is_consistent)
        )
    return rules


def violates_any(rules: Iterable[RowRule]) -> Column:
    """Return a predicate that is true for rows that violate at least one rule."""
    return reduce(or_, (rule.broken for rule in rules), lit(False))


def find_row_violations(
    rows: DataFrame, key: str, rules: Sequence[RowRule]
) -> DataFrame:
    """Return ``rule_name``, ``column_name`` and ``row_key`` for each violation, in one scan."""
    violation_structs = (
        when(rule.broken, struct(*_rule_label_columns(rule.name, rule.column)))
        for rule in rules
    )
    return rows.filter(violates_any(rules)).select(
        inline(array_compact(array(*violation_structs))), col(key).alias("row_key")
    )


def count_invalid_rows(table: str) -> Column:
    """Return an aggregate expression that counts a table's rows that violate a row-level rule."""
    return count_if(violates_any(_row_rules(table)))


def find_invalid_keys(tables: Tables, table: str) -> DataFrame:
    """Return each duplicate or missing ``id`` of the table, with its row count in ``copies``.

    A count of 0 means that the id is referenced by a foreign key but does not exist. Primary and
    foreign keys are aggregated together, so one shuffle finds both duplicate and missing ids.
    """
    weights = {table: 1, **{fk.child: 0 for fk in FOREIGN_KEYS if fk.parent == table}}
    weighted_keys = union_all(
        tables[name].select(
            col(PRIMARY_KEYS[table]).alias("id"), lit(weight).alias("copies")
        )
        for name, weight in weights.items()
    )
    key_counts = (
        weighted_keys.dropna().groupBy("id").agg(F.sum("copies").alias("copies"))
    )
    return key_counts.filter(col("copies") != 1)


def require_integer_quantities(tables: Tables) -> None:
    """Raise if a quantity column is not an integer type, as fractional units cannot be allocated."""
    for table, columns in QUANTITY_COLUMNS.items():
        for column in columns:
            data_type = tables[table].schema[column].dataType
            if not isinstance(data_type, IntegralType):
                raise InvalidDataError(
                    f"{table}.{column} is {data_type.simpleString()}, not an integer"
                )


def find_violations(tables: Tables) -> DataFrame:
    """Return distinct violations as ``rule_name``, ``table_name``, ``column_name`` and ``row_key``.

    A row is reported for every rule that it violates. For ``over_committed`` the key is the
    product id, since the violation cannot be attributed to a single row.
    """
    return _find_all_violations(tables, {}).distinct()


def require_valid(
    tables: Tables, invalid_row_counts: Mapping[str, int] | None = None
) -> None:
    """Raise ``InvalidDataError`` if the tables violate any rule.

    A caller that already scans the tables can compute :func:`count_invalid_rows` in the same scan
    and pass ``invalid_row_counts``. Full rows are then rescanned only to identify an invalid one.
    """
    fail_on_first(_find_all_violations(tables, invalid_row_counts or {}))


def fail_on_first(violations: DataFrame) -> None:
    """Raise on the first violation in ``STRICT_CHECK_ORDER``, breaking ties by smallest row key."""
    check_columns = ("table_name", "rule_name", "column_name")
    check_order = array(*(lit("/".join(check)) for check in STRICT_CHECK_ORDER))
    position = greatest(
        *(
            array_position(check_order, concat_ws("/", *check_columns[:length]))
            for length in (2, 3)
        )
    )
    first = violations.orderBy(position, "row_key", "column_name").first()
    if first is not None:
        raise InvalidDataError(
            f"{first.rule_name} in {first.table_name}.{first.column_name}, row {first.row_key!r}"
        )


def _rule_label_columns(rule: str, column: str) -> tuple[Column, Column]:
    return lit(rule).alias("rule_name"), lit(column).alias("column_name")


def _to_violations(
    invalid_rows: DataFrame, rule: str, column: str, key: str
) -> DataFrame:
    return invalid_rows.select(
        *_rule_label_columns(rule, column), col(key).alias("row_key")
    )


def _row_rules(table: str) -> list[RowRule]:
    columns = BUSINESS_SCHEMAS[table].names
    return [
        blank_key(PRIMARY_KEYS[table]),
        *not_null_rules(columns),
        *quantity_rules(table),
    ]


def _find_all_violations(
    tables: Tables, invalid_row_counts: Mapping[str, int]
) -> DataFrame:
    require_integer_quantities(tables)
    invalid_keys = ScratchTable(
        union_all(
            find_invalid_keys(tables, table).withColumn("table", lit(table))
            for table in PRIMARY_KEYS
        ),
        incomplete=collect_set(when(col("copies") == 0, col("table"))),
    )
    table_violations = [
        (
            table,
            _find_table_violations(
                table, tables[table], invalid_keys, invalid_row_counts.get(table)
            ),
        )
        for table in PRIMARY_KEYS
    ]
    table_violations.append(("inventory", _find_stock_violations(tables)))
    return union_all(
        df.select("rule_name", lit(table).alias("table_name"), "column_name", "row_key")
        for table, df in table_violations
    )


def _find_table_violations(
    table: str,
    rows: DataFrame,
    invalid_keys: ScratchTable,
    invalid_row_count: int | None,
) -> DataFrame:
    """Find a table's duplicate keys, orphan references and row-level violations in one scan."""
    key = PRIMARY_KEYS[table]
    key_count = col("copies")
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == table]
    fks_to_check = [
        fk for fk in foreign_keys if fk.parent in invalid_keys.measures["incomplete"]
    ]
    if invalid_row_count == 0 and not fks_to_check:
        # Skip the scan: all rows passed the row-level rules and no parent keys are missing.
        rows = rows.limit(0)
    rules = _row_rules(table)
    for fk in foreign_keys:
        is_orphan = col(fk.column).isNull()
        if fk in fks_to_check:
            missing_keys = invalid_keys.rows.filter(
                (col("table") == fk.parent) & (key_count == 0)
            )
            flag_column = f"not_in_{fk.parent}"
            rows = lookup_join(
                rows,
                missing_keys.select(col("id").alias(fk.column)),
                fk.column,
                flag_column,
            )
            is_orphan |= col(flag_column)
        rules.append(RowRule("orphan_reference", fk.column, is_orphan))
    duplicate_keys = invalid_keys.rows.filter((col("table") == table) & (key_count > 1))
    return find_row_violations(rows, key, rules).union(
        _to_violations(duplicate_keys, "duplicate_key", key, "id")
    )


def _find_stock_violations(tables: Tables) -> DataFrame:
    inventory = tables["inventory"]
    duplicate_stock = join(
        inventory,
        find_duplicate_values(inventory, "product_id"),
        "product_id",
        "left_semi",
    )
    over_committed = find_over_committed_stock(
        tables["sales_orders"], tables["order_lines"], inventory
    )
    return _to_violations(
        duplicate_stock, "duplicate_stock", "product_id", "inventory_id"
    ).union(
        _to_violations(over_committed, "over_committed", "on_hand_qty", "product_id")
    )
