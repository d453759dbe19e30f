"""Readers for the declared tables, backed by a Parquet directory or a catalog namespace."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StructField, StructType

from stocktrace.errors import InvalidDataError
from stocktrace.functions.instants import parse_instant
from stocktrace.model import BIGINT, BUSINESS_SCHEMAS, TIMESTAMP, SCHEMAS, TEXT
from stocktrace.session import run_concurrently
from stocktrace.sources import filesystem

CATALOG_PREFIX = "catalog:"


def open_tables(spark: SparkSession, source: str) -> TableSource:
    """Return the table source for a directory path or a ``catalog:<namespace>`` reference."""
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, source.removeprefix(CATALOG_PREFIX))
    return DataFolder(spark, source)


class TableSource(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each opened lazily with its declared schema.

    Missing columns raise an error instead of being filled with nulls.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # Memoize so that a job lists a table's files only once and sees a consistent snapshot.
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def business_tables(self) -> dict[str, DataFrame]:
        """Return the five business tables."""
        return self.pick(*BUSINESS_SCHEMAS)

    def delivered_business_tables(self) -> dict[str, DataFrame]:
        """Return the five business tables with their source schemas."""
        readers = (partial(self.as_delivered, name) for name in BUSINESS_SCHEMAS)
        return dict(zip(BUSINESS_SCHEMAS, run_concurrently(self.spark, *readers)))

    @abstractmethod
    def as_delivered(self, name: str) -> DataFrame:
        """Read the table with its source schema, for schema validation."""

    @abstractmethod
    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that also picks up newly added files."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )


class DataFolder(TableSource):
    """A folder that holds one ``<table>.parquet`` file or directory for each table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._path = filesystem.escape_glob(path.rstrip("/"))

    def as_delivered(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._path}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self._stream_reader(files_per_batch).schema(self[name].schema)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self._path}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._path}/{name}.parquet"
        )
        # Like Spark's schema inference, assume that one file is representative of the table.
        for file in df.inputFiles()[:1]:
            source_cols = filesystem.read_parquet_columns(self.spark, file)
            source_cols += [column for column in df.columns if f"/{column}=" in file]
            if missing_cols := [
                column for column in df.columns if column not in source_cols
            ]:
                raise InvalidDataError(
                    f"The delivered {name} lacks the columns {missing_cols}"
                )
        return df


class CatalogTables(TableSource):
    """Tables stored by name in a catalog namespace, such as the output of a load."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def as_delivered(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        df = self._stream_reader(files_per_batch).table(f"{self.namespace}.{name}")
        return conform_to_schema(df, SCHEMAS[name])

    def _open(self, name: str) -> DataFrame:
        return conform_to_schema(self.as_delivered(name), SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema.

    Only lossless conversions are made: narrower integers are widened and ISO-8601 strings are
    parsed. Anything else, such as a fractional quantity, raises an error rather than truncating.
    """
    return df.select(
        *(_conform_column(df, field).alias(field.name) for field in schema)
    )


def _conform_column(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        raise InvalidDataError(f"Column {field.name} is missing")
    actual_type = df.schema[field.name].dataType
    expected_type = field.dataType
    types_match = actual_type.simpleString() == expected_type.simpleString()
    if types_match or (
        expected_type == BIGINT and isinstance(actual_type, IntegralType)
    ):
        return col(field.name).cast(expected_type)
    if expected_type == TIMESTAMP and actual_type == TEXT:
        return parse_instant(col(field.name))
    raise InvalidDataError(
        f"Column {field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
    )
