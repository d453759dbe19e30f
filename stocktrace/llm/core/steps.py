"""Support for operators that run as a series of materialised steps.

Each step is written to a scratch table on shared storage, so losing an executor only reruns
tasks of the current step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from stocktrace.llm.core.memory import release_freed_memory
from stocktrace.sources.scratch import scratch_scope

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, in the JVM and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def steps_on(rows: DataFrame) -> Iterator[None]:
    """Clean up shuffle files after each step is written, and drop the scratch tables on exit.

    The disk then only has to hold the largest step, not the sum of all steps. Call
    ``outlive_scope`` on any result that is needed after exit. Memory freed by earlier work is
    released on entry.
    """
    release_freed_memory(rows.sparkSession)
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        conf.set(key, value)
    try:
        with scratch_scope():
            yield
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)
