"""Split a dataset into valid rows to publish and invalid rows to quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StructField, StructType

from stocktrace.functions.quantities import total
from stocktrace.model import BUSINESS_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, TEXT, Tables
from stocktrace.operators.core.joins import flag_matches, join, lookup_join, union_all
from stocktrace.operators.core.keys import find_duplicate_keys, find_duplicate_values
from stocktrace.operators.orders import open_lines, filter_open_orders
from stocktrace.operators.stock import aggregate_allocations_by_product, with_stock
from stocktrace.operators.validation import (
    blank_key,
    violates_any,
    not_null_rules,
    quantity_rules,
)
from stocktrace.sources.scratch import materialize, materialize_all

PUBLISHED = "published"
QUARANTINE_PREFIX = "quarantined_"

# The five published tables, each with a quarantine table that adds an outcome column.
PUBLICATION_SCHEMAS = {
    **BUSINESS_SCHEMAS,
    **{
        QUARANTINE_PREFIX + name: StructType([*schema, StructField("outcome", TEXT)])
        for name, schema in BUSINESS_SCHEMAS.items()
    },
}

# Tables in validation order. Each stage references only tables from earlier stages.
_VALIDATION_STAGES = (
    ("suppliers", "sales_orders"),
    ("products",),
    ("inventory", "order_lines"),
)


def split_dataset(tables: Tables) -> dict[str, DataFrame]:
    """Route every input row to exactly one of the tables in ``PUBLICATION_SCHEMAS``.

    A quarantined row gets the first outcome that applies: ``bad_key``, ``null_value``, ``orphan``,
    ``bad_quantity``, ``duplicate_stock`` or ``over_committed``. Parents are validated before their
    children, so a row whose parent is quarantined is an orphan.
    """
    duplicate_keys = find_duplicate_keys(tables)
    validated: dict[str, DataFrame] = {}
    for stage in _VALIDATION_STAGES:
        validated |= materialize_all(
            {
                name: _validate_rows(
                    name, tables[name], duplicate_keys[name], validated
                )
                for name in stage
            }
        )
    published = {name: _filter_valid(df) for name, df in validated.items()}
    quarantined = {name: _filter_quarantined(df) for name, df in validated.items()}
    published["order_lines"], over_committed = _split_over_committed_lines(
        published["order_lines"], published["sales_orders"], published["inventory"]
    )
    quarantined["order_lines"] = union_all([quarantined["order_lines"], over_committed])

    split_tables = {}
    for name, schema in BUSINESS_SCHEMAS.items():
        split_tables[name] = published[name].select(*schema.names)
        split_tables[QUARANTINE_PREFIX + name] = quarantined[name].select(
            *schema.names, "outcome"
        )
    return split_tables


def count_outcomes(
    split_tables: Tables, published_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the ``row_count`` for each ``table_name`` and ``outcome`` present in a split dataset.

    Published tables with a row count in ``published_counts`` are not recounted.
    """
    outcomes = []
    for name in BUSINESS_SCHEMAS:
        published, weight = split_tables[name], 1
        if published_counts and name in published_counts:
            published = published.sparkSession.range(0, 1, 1, 1)
            weight = published_counts[name]
        outcomes += [
            published.select(lit(name), lit(PUBLISHED), lit(weight)),
            split_tables[QUARANTINE_PREFIX + name].select(lit(name), "outcome", lit(1)),
        ]
    return (
        union_all(df.toDF("table_name", "outcome", "weight") for df in outcomes)
        .groupBy("table_name", "outcome")
        .agg(total("weight").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("outcome").isNull())


def _filter_quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(col("outcome").isNotNull())


def _quarantine_where(
    validated: DataFrame, outcome: str, condition: Column
) -> DataFrame:
    return validated.withColumn(
        "outcome", coalesce("outcome", when(condition, outcome))
    )


def _validate_rows(
    table: str, rows: DataFrame, duplicate_keys: DataFrame, parents: Tables
) -> DataFrame:
    key = PRIMARY_KEYS[table]
    flagged = lookup_join(rows, duplicate_keys.select(key), key, "is_repeated")
    is_orphan = lit(False)
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == table):
        missing_keys = _find_missing_parents(
            rows, _filter_valid(parents[fk.parent]), fk.column
        )
        flagged = lookup_join(flagged, missing_keys, fk.column, f"not_in_{fk.parent}")
        is_orphan |= col(f"not_in_{fk.parent}")
    validated = flagged.withColumn(
        "outcome",
        when(blank_key(key).broken | col("is_repeated"), "bad_key")
        .when(violates_any(not_null_rules(rows.columns)), "null_value")
        .when(is_orphan, "orphan")
        .when(violates_any(quantity_rules(table)), "bad_quantity"),
    ).drop("is_repeated", *(f"not_in_{parent}" for parent in parents))
    return _validate_stock_rows(validated) if table == "inventory" else validated


def _find_missing_parents(
    rows: DataFrame, valid_parents: DataFrame, column: str
) -> DataFrame:
    """Materialize the unmatched foreign keys, so a small result joins without shuffling ``rows``."""
    key_dfs = [
        rows.select(column),
        valid_parents.select(column, lit(True).alias("is_published")),
    ]
    ids = (
        union_all(key_dfs)
        .groupBy(column)
        .agg(F.max("is_published").alias("is_published"))
    )
    return materialize(ids.filter(isnull("is_published")).select(column))


def _validate_stock_rows(inventory: DataFrame) -> DataFrame:
    duplicate_products = find_duplicate_values(_filter_valid(inventory), "product_id")
    flagged = join(inventory, duplicate_products, "product_id", "left")
    return _quarantine_where(flagged, "duplicate_stock", col("copies").isNotNull())


def _split_over_committed_lines(
    valid_lines: DataFrame, orders: DataFrame, inventory: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split otherwise valid lines into publishable and over-committed lines.

    The totals read only three columns. Full rows are revalidated only for over-allocated products.
    """
    over_allocated_products = materialize(
        with_stock(
            aggregate_allocations_by_product(open_lines(valid_lines, orders)), inventory
        )
        .filter(col("allocated_qty") > col("on_hand_qty"))
        .select("product_id")
    )
    affected_lines = join(
        valid_lines, over_allocated_products, "product_id", "left_semi"
    )
    flagged = flag_matches(
        affected_lines, filter_open_orders(orders), "order_id", "is_open"
    )
    validated = materialize(
        _quarantine_where(flagged, "over_committed", col("is_open")).drop("is_open")
    )
    unaffected_lines = join(
        valid_lines, over_allocated_products, "product_id", "left_anti"
    )
    return union_all([unaffected_lines, _filter_valid(validated)]), _filter_quarantined(
        validated
    )
