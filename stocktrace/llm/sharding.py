"""Two-pass random shuffle of a table into shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of the table, which is split into shards of equal row counts.

The order depends only on the rows, the seed and the bucket size. It is independent of the input
partitioning and the cluster, so a retried task writes the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from stocktrace.llm.core.batches import rebatch_by_group
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    select_content_keyed_rows,
    metadata_json,
    replicate_rows,
)
from stocktrace.llm.core.steps import steps_on
from stocktrace.sources import filesystem
from stocktrace.sources.scratch import ScratchTable

BUCKET_BYTES = 8 << 20


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle all rows and assign each a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. Existing ``shard`` and ``slot`` columns are overwritten.
    Nulls and empty texts are shuffled like any other value, and a very long text only makes its
    bucket larger. Duplicate rows are all kept and shuffled independently. If there are fewer rows
    than shards, some shards are empty. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    row_bytes = coalesce(octet_length("text"), lit(0)) + octet_length(
        metadata_json(docs)
    )
    records = select_content_keyed_rows(docs, length=row_bytes)
    with steps_on(docs):
        row_stats = ScratchTable(
            records.groupBy(*DOCUMENT_KEY, "length").agg(F.count("*").alias("copies")),
            bytes=F.sum(col("length") * col("copies")),
            most=F.max("copies"),
        )
        max_copies = row_stats.measures["most"] or 1
        n_buckets = math.ceil((row_stats.measures["bytes"] or 1) / bucket_bytes)
        n_tasks = min(
            n_buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        assign_buckets = partial(
            _assign_buckets,
            most=max_copies,
            buckets=n_buckets,
            tasks=n_tasks,
            seed=seed,
        )
        rows_per_task = dict(
            assign_buckets(row_stats.rows).groupBy("task").count().collect()
        )
    task_offsets = [
        0,
        *accumulate(rows_per_task.get(task, 0) for task in range(n_tasks)),
    ]

    # Identical rows can only be distinguished by counting them. Skip this if there are no duplicates.
    counted_records = records.withColumn("copies", lit(1))
    if max_copies > 1:
        counted_records = records.groupBy(*DOCUMENT_KEY).agg(
            first("row").alias("row"), F.count("*").alias("copies")
        )
    shuffled = (
        assign_buckets(counted_records)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("bucket", *DOCUMENT_KEY, "copy")
        .select("task", "bucket", "row")
        .mapInArrow(
            partial(_shuffle_buckets, starts=task_offsets, seed=seed),
            StructType(
                [counted_records.schema["row"], StructField("position", LongType())]
            ),
        )
    )
    total_rows = max(task_offsets[-1], 1)
    shard_expr = f"position * {shards} div {total_rows}"
    sharded_row = (
        col("row")
        .withField("shard", expr(shard_expr).cast("int"))
        .withField(
            "slot",
            expr(
                f"position - (({shard_expr}) * {total_rows} + {shards - 1}) div {shards}"
            ),
        )
    )
    return shuffled.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``shuffle_into_shards`` output as Parquet partitioned by ``shard``, and read it back.

    Each file contains consecutive slots in order. Fails if ``path`` already exists.
    """
    sharded_docs = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        filesystem.escape_glob(path)
    )


def fisher_yates_permutation(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_buckets(
    rows: DataFrame, most: int, buckets: int, tasks: int, seed: int
) -> DataFrame:
    """Hash each row copy to a ``bucket`` and assign each ``task`` a contiguous range of buckets."""
    bucket = pmod(xxhash64(lit(seed), *DOCUMENT_KEY, "copy"), lit(buckets))
    return (
        replicate_rows(rows, most)
        .withColumn("bucket", bucket)
        .withColumn("task", expr(f"int(bucket * {tasks} div {buckets})"))
    )


def _shuffle_buckets(
    batches: Iterator[pa.RecordBatch], starts: list[int], seed: int
) -> Iterator[pa.RecordBatch]:
    rows_emitted = 0
    for batch, bounds in rebatch_by_group(batches, "bucket"):
        for start, end in pairwise(bounds.tolist()):
            rng = np.random.default_rng([seed % 2**64, batch["bucket"][start].as_py()])
            rows = batch["row"][start:end].take(
                fisher_yates_permutation(end - start, rng)
            )
            positions = (
                starts[batch["task"][start].as_py()]
                + rows_emitted
                + np.arange(len(rows))
            )
            rows_emitted += len(rows)
            yield pa.record_batch({"row": rows, "position": positions})
