"""Connected components over edges produced by many tasks, often with duplicates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from stocktrace.llm.core.arrays import build_spanning_forest
from stocktrace.llm.core.batches import Columns, map_partitions
from stocktrace.operators.graph.components import find_connected_components
from stocktrace.session import get_max_group_rows
from stocktrace.sources.scratch import ScratchTable


def find_forest_roots(edges_df: DataFrame) -> DataFrame:
    """Return the smallest ``root`` in the connected component of each ``vertex``.

    Each task first contracts the chains and cycles in its own partition, which leaves fewer
    edges for the distributed search. There is at least one partition per core.
    """
    max_rows = get_max_group_rows(edges_df.sparkSession)
    edges = ScratchTable(
        edges_df.select("vertex", "root").filter(col("vertex") != col("root"))
    )
    num_partitions = max(
        math.ceil(edges.count / max_rows),
        edges_df.sparkSession.sparkContext.defaultParallelism,
    )

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = [np.empty((2, 0), np.int64)]
        pending_rows = 0
        for batch in batches:
            chunks.append([column.to_numpy() for column in batch.columns])
            if (pending_rows := pending_rows + len(batch)) > max_rows:
                chunks = [build_spanning_forest(*np.concatenate(chunks, axis=1))]
                pending_rows = 0
        yield build_spanning_forest(*np.concatenate(chunks, axis=1))

    partitioned_df = edges.rows.repartitionById(
        num_partitions, pmod(F.hash("vertex"), num_partitions)
    )
    return find_connected_components(
        map_partitions(partitioned_df, contract_edges, "vertex long, root long")
    )
