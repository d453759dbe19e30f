"""Test that memory freed by one stage is returned to the OS before the next stage runs."""

import logging
import re
from pathlib import Path

from stocktrace.llm.core.steps import steps_on


def get_anonymous_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_steps_trim_native_heap_on_entry(spark, caplog):
    buffers = [bytes([1]) * 50_000 for _ in range(4_000)]
    # Retain a few buffers to fragment the heap so the allocator cannot trim it automatically.
    buffers = buffers[99::100]
    rss_before_mb = get_anonymous_rss_mb()
    with caplog.at_level(logging.DEBUG, "stocktrace.llm.core.memory"), steps_on(
        spark.range(1)
    ):
        assert get_anonymous_rss_mb() < rss_before_mb - 100
    assert "Trim native heap" in caplog.text
