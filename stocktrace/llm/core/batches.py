"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktrace.llm.core.arrays import find_run_starts

Columns = Sequence[np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the text, and faster if they fit in CPU cache.
SLICE_BYTES = 1 << 20


def map_partitions(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``task`` to each partition's batches. It must yield columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(column, dtype: pa.DataType) -> pa.Array:
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows containing about 1 MB of ``text`` each."""
    return map_partitions(
        rows, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        for start, end in pairwise(
            [*find_run_starts(end_offsets // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries and yield each batch with its group offsets.

    Keys must be non-null integers, and each group must fit in memory.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(*(batch[key].to_numpy() for key in keys))

    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        offsets = find_group_starts(buffer)
        if offsets[-1]:
            yield buffer.slice(0, offsets[-1]), offsets
            buffer = buffer.slice(offsets[-1])
    if buffer is not None:
        yield buffer, np.array([0, len(buffer)])


def to_struct_list_array(
    list_offsets: np.ndarray, **fields: np.ndarray | pa.Array | list
) -> pa.Array:
    """Build an Arrow array with one list of structs per pair of consecutive offsets."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), structs)
