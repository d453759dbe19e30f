"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktrace.model import SCHEMAS
from stocktrace.sources import filesystem
from stocktrace.sources.scratch import ScratchTable


def at(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a declared table's schema or a DDL schema string."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_dfs(
    spark: SparkSession, tables: Mapping[str, list[tuple]]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each table using its declared schema."""
    return {
        name: create_df(spark, name, table_rows) for name, table_rows in tables.items()
    }


def override_first_row(
    tables: Mapping[str, list[tuple]], name: str, **values
) -> dict[str, list[tuple]]:
    """Return a copy of the tables with column values overridden in the named table's first row."""
    first, *rest = tables[name]
    updated_row = {**dict(zip(SCHEMAS[name].names, first)), **values}
    return {**tables, name: [tuple(updated_row.values()), *rest]}


def write_tables(
    data_dir: Path, tables: Mapping[str, list[tuple]], part_name: str = "part-0"
) -> str:
    """Write one Parquet part file to each table's directory and return the base path."""
    for name, table_rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[name], table_rows),
            table_dir / f"{part_name}.parquet",
        )
    return str(data_dir)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_plain(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def to_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(rows(result) if isinstance(result, DataFrame) else result)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job) -> str | None:
    """Read the job's reference SQL from its source directory, or return None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows match the query's, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    actual_rows = Counter(rows(actual))
    expected_rows = Counter(rows(expected))
    extra, missing = (
        sorted(
            diff.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    is_close = len(extra) == len(missing) and all(map(_close, extra, missing))
    assert (
        is_close
    ), f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(path_part: str, is_committed: bool = False) -> Iterator[None]:
    """Interrupt a job at a journal commit whose path contains ``path_part``.

    The error is raised just before the commit, or just after it if ``is_committed`` is true.
    """
    original_touch = filesystem.touch

    def failing_touch(spark: SparkSession, path: str) -> None:
        if path_part not in path or is_committed:
            original_touch(spark, path)
        if path_part in path:
            raise InterruptedError(path)

    with patch.object(filesystem, "touch", failing_touch):
        yield


@contextmanager
def scratch_sizes() -> Iterator[list[int]]:
    """Capture the row count of each scratch table written inside the block."""
    row_counts = []
    original_init = ScratchTable.__init__

    def capture_row_count(table: ScratchTable, *args, **metrics) -> None:
        original_init(table, *args, **metrics)
        row_counts.append(table.count)

    with patch.object(ScratchTable, "__init__", capture_row_count):
        yield row_counts


@contextmanager
def scratch_plans() -> Iterator[list[tuple[ScratchTable, str]]]:
    """Capture each scratch table written inside the block, along with its physical plan."""
    plans, original_init = [], ScratchTable.__init__

    def capture_plan(table: ScratchTable, source_df: DataFrame, /, **metrics) -> None:
        original_init(table, source_df, **metrics)
        plans.append((table, source_df._jdf.queryExecution().executedPlan().toString()))

    with patch.object(ScratchTable, "__init__", capture_plan):
        yield plans


def count_table_scans(df: DataFrame) -> Counter:
    """Count the scans of each catalog table in the optimized plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return Counter(re.findall(r"Relation spark_catalog\.\w+\.(\w+)", plan))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{format_type(dtype.value_type)}>"
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _close(left: tuple, right: tuple) -> bool:
    return all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(left, right)
    )
