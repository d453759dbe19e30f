"""Path utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising an error if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a Parquet file's footer without triggering a Spark job."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]
