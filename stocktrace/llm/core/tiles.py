"""Tiled pairwise comparison within buckets of any size, using tasks of bounded size.

A bucket's members are split into blocks. A tile holds two blocks, or one block to be compared
with itself, so each pair of members is compared in exactly one tile. Tiles are independent and
distributed across the cluster. Pairs exist only as matrices inside a task, never as rows.

A tile's output must not depend on the other tiles in its batch. Batch boundaries can change
when a task is retried, and downstream steps may then read output from both attempts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, sequence

from stocktrace.llm.core.batches import rebatch_by_group

TILE_KEY = ("bucket", "low", "high")


def assign_tiles(
    members_df: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with each block in the given range."""
    return (
        members_df.withColumn("partner", explode(sequence(first_block, last_block)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def partition_by_tile(tiles_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition and sort by tile, lower block first, as ``iter_tile_batches`` expects."""
    num_partitions = int(tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = tiles_df.select(*TILE_KEY, "block", *columns)
    return df.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block"
    )


def iter_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of complete tiles, with the left and right row slices of each tile.

    The two slices are equal when a block is compared with itself.
    """
    for batch, offsets in rebatch_by_group(batches, *TILE_KEY):
        low, high, block = (batch[name].to_numpy() for name in ("low", "high", "block"))
        tile_slices = []
        for start, end in pairwise(offsets.tolist()):
            split_index = start + np.count_nonzero(block[start:end] == low[start])
            if low[start] == high[start] and end - start > 1:
                tile_slices.append((slice(start, end), slice(start, end)))
            elif start < split_index < end:
                tile_slices.append((slice(start, split_index), slice(split_index, end)))
        yield batch, tile_slices
