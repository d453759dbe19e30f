"""Document keys for corpora with null or duplicate ids.

A document is identified by its id and text. ``version``, a hash of both, distinguishes different
texts with the same id. Rows with the same id and text are duplicates of one document and always
get the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

DOCUMENT_KEY = ("doc_id", "version")

_COPIES_PER_TASK = 10_000


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the document key, ``text`` as UTF-8 bytes and any extra columns."""
    aliased = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(
        *_document_key_columns(), col("text").cast("binary").alias("text"), *aliased
    )


def select_keyed_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the document key and nest the input in a ``row`` struct to avoid name collisions."""
    aliased = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(*_document_key_columns(), struct("*").alias("row"), *aliased)


def select_content_keyed_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Like ``select_keyed_rows``, but rows that differ in any column have different keys."""
    keyed_df = select_keyed_rows(docs, whole=row_hash(docs), **extra_cols)
    return keyed_df.withColumn("version", col("whole")).drop("whole")


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns, regardless of type. Duplicate rows have the same hash."""
    return xxhash64(col("text").cast("string"), metadata_json(docs))


def metadata_json(docs: DataFrame) -> Column:
    """Serialize all columns except ``text`` to a JSON string."""
    meta_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return to_json(struct(*meta_cols))


def join_documents(
    left: DataFrame, right: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Perform a null-safe join on the document key that still lets Spark split skewed keys."""
    non_null_id = coalesce("doc_id", lit(0))
    left = left.withColumn("known_id", non_null_id)
    right = right.withColumn("known_id", non_null_id)
    return left.join(right.drop("doc_id"), ["known_id", "version", *also_on], how).drop(
        "known_id"
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on the document key, preserving all input columns."""
    return join_documents(select_keyed_rows(docs), excluded_df, "left_anti").select(
        "row.*"
    )


def keep_first_per_key(
    df: DataFrame, keys: tuple[str, ...], order_by: str
) -> DataFrame:
    """Keep the first row per key. Tasks deduplicate before the shuffle, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def replicate_rows(df: DataFrame, most: int) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 0-based ``copy`` index.

    ``most`` is the maximum value of ``copies``. If it is large, the work is split across tasks.
    """
    start = lit(0).cast("long")
    stop = col("copies") - 1
    if most > _COPIES_PER_TASK:
        chunk_starts = explode(sequence(start, stop, lit(_COPIES_PER_TASK)))
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.withColumn("copy", chunk_starts).repartition(
            num_partitions, *DOCUMENT_KEY, "copy"
        )
        start = col("copy")
        stop = least(stop, col("copy") + _COPIES_PER_TASK - 1)
    return df.withColumn("copy", explode(sequence(start, stop))).drop("copies")


def _document_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    version = xxhash64(doc_id, col("text").cast("string"))
    return [doc_id.alias("doc_id"), version.alias("version")]
