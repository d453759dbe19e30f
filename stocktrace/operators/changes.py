"""Change data capture (CDC): merge change records into stored tables and build version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from stocktrace.model import BUSINESS_SCHEMAS, PRIMARY_KEYS, SCHEMAS, Tables
from stocktrace.operators.core.joins import flag_matches, join, semi_join, anti_join
from stocktrace.operators.core.ordered import (
    next_value,
    with_window_columns,
    previous,
    running_sum,
)
from stocktrace.operators.shortages import with_shortage
from stocktrace.session import run_concurrently
from stocktrace.sources.journal import VERSION, AppendOnlyTable, KeyedTable
from stocktrace.sources.records import (
    REJECTED_SCHEMA,
    select_accepted_rows,
    validate_changes,
    rejected_records,
)
from stocktrace.sources.scratch import materialize, materialize_all

# Records with the same key are ordered by change time, with ties broken by arrival order.
CHANGE_ORDER_COLUMNS = ("changed_at", "record_id")
_CHANGE_ORDER_FIELDS = [
    SCHEMAS["source_records"][name] for name in CHANGE_ORDER_COLUMNS
]


def get_latest_per_key(
    df: DataFrame, keys: list[str], order_by: tuple[str, ...]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def get_latest_changes(validated: DataFrame, table: str) -> DataFrame:
    """Return the latest accepted change for each primary key, in the table's schema."""
    return _get_latest_accepted_rows(validated, table).drop(*CHANGE_ORDER_COLUMNS)


def _get_latest_accepted_rows(validated: DataFrame, table: str) -> DataFrame:
    latest = get_latest_per_key(
        select_accepted_rows(validated, *CHANGE_ORDER_COLUMNS),
        [PRIMARY_KEYS[table]],
        CHANGE_ORDER_COLUMNS,
    )
    return with_shortage(latest) if table == "order_lines" else latest


def get_tables_as_of(
    tables: Tables, records: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the tables with all changes up to ``as_of`` applied, regardless of arrival time."""
    if as_of.tzinfo is None:
        raise ValueError("The instant needs a time zone")
    changes = records.filter(col("changed_at") <= lit(as_of))
    latest = materialize_all(
        {
            name: get_latest_changes(validate_changes(changes, name), name)
            for name in tables
        }
    )
    return {
        name: join(df, latest[name], PRIMARY_KEYS[name], "left_anti").unionByName(
            latest[name]
        )
        for name, df in tables.items()
    }


class MergeTarget:
    """A stored business table that change records are merged into, plus its rejected records.

    Each row keeps the ``changed_at`` and ``record_id`` of the record that wrote it, so that a
    late-arriving older record cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.name = table
        schema = StructType([*BUSINESS_SCHEMAS[table], *_CHANGE_ORDER_FIELDS])
        self.table = KeyedTable(spark, f"{folder}/{table}", schema, PRIMARY_KEYS[table])
        self.rejected = AppendOnlyTable(
            spark, f"{folder}/rejected_{table}", REJECTED_SCHEMA
        )

    def initialize(self, df: DataFrame) -> None:
        """Load the initial rows unless already initialized. Any change can overwrite them."""
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in _CHANGE_ORDER_FIELDS
        }
        self.table.initialize(df.withColumns(null_columns))

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert the latest change per key and return the full table with an ``action`` column.

        A change replaces all rows with its key (``updated``) or adds a row (``inserted``); other
        rows are ``kept``. The merge is idempotent: replaying the same records, e.g. after a
        restart, leaves the same table contents and does not duplicate rejected records.
        """
        validated = materialize(validate_changes(records, self.name))
        newly_rejected = anti_join(
            rejected_records(validated), self.rejected.read(), "record_id"
        )
        before = self.table.read()
        key = PRIMARY_KEYS[self.name]
        change_order = struct(*CHANGE_ORDER_COLUMNS)
        stored = before.dropna(subset="record_id").select(
            key, change_order.alias("stored")
        )
        # Both sides have one row per key.
        latest = _get_latest_accepted_rows(validated, self.name).join(
            stored, key, "left"
        )
        upserts = latest.filter(isnull("stored") | (change_order >= col("stored")))
        version = self.table.latest_version() + 1
        run_concurrently(
            records.sparkSession,
            lambda: self.table.upsert(version, upserts),
            lambda: self.rejected.append(self.rejected.next_version(), newly_rejected),
        )

        after = self.table.read_versioned()
        unchanged = after.filter(col(VERSION) < version).withColumn(
            "action", lit("kept")
        )
        merged = after.filter(col(VERSION) == version)
        changed = flag_matches(
            merged, semi_join(before, merged, key), key, "existed"
        ).withColumn("action", when(col("existed"), "updated").otherwise("inserted"))
        return unchanged.unionByName(changed.drop("existed")).drop(
            VERSION, *CHANGE_ORDER_COLUMNS
        )


def build_order_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order.

    Versions are numbered from 1 and valid from ``valid_from`` until ``valid_to``. Records are
    ordered by ``changed_at``, regardless of arrival time. A record with the same status and due
    time as the previous one does not start a new version.
    """
    accepted = select_accepted_rows(
        validate_changes(records, "sales_orders"), *CHANGE_ORDER_COLUMNS
    )
    states = get_latest_per_key(accepted, ["order_id", "changed_at"], ("record_id",))
    state = struct("status", "due_at")
    previous_state = previous(struct("changed_at", state.alias("state")))
    with_previous = with_window_columns(
        states, "order_id", ["changed_at"], before=previous_state
    )
    is_unchanged = state.eqNullSafe(col("before.state"))
    versions = with_window_columns(
        with_previous.filter(~is_unchanged).drop("before"),
        "order_id",
        ["changed_at"],
        version_no=running_sum(lit(1)),
        valid_to=next_value("changed_at"),
    )
    return versions.select(
        "order_id",
        col("version_no").cast("int"),
        "status",
        "due_at",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
