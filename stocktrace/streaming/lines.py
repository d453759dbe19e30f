"""Streaming validation of order lines."""

from __future__ import annotations

import math
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stocktrace.model import BUSINESS_SCHEMAS, TEXT, struct_of
from stocktrace.operators.core.joins import lookup_join
from stocktrace.operators.validation import (
    RowRule,
    blank_key,
    violates_any,
    not_null_rules,
    quantity_rules,
)
from stocktrace.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    get_max_group_rows,
    get_shuffle_partitions,
)
from stocktrace.sources import filesystem
from stocktrace.sources.scratch import ScratchTable
from stocktrace.streaming.base import StreamJob

# The sink sorts each task's rows by verdict, so partitions skewed by a hot product must be split
# before the write.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def with_broken_rules(
    lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of violated rules, empty for valid lines.

    ``order_ids`` and ``product_ids`` must hold the distinct ids of the known orders and products.
    """
    rules = [
        blank_key("order_line_id"),
        *not_null_rules(lines.columns),
        RowRule("unknown_order", "order_id", ~col("has_order")),
        RowRule("unknown_product", "product_id", ~col("has_product")),
        *quantity_rules("order_lines"),
    ]
    violations = (
        when(violates_any(group), name)
        for name, group in groupby(rules, attrgetter("name"))
    )
    flagged_df = lookup_join(lines, order_ids, "order_id", "has_order")
    flagged_df = lookup_join(flagged_df, product_ids, "product_id", "has_product")
    return flagged_df.select(
        *lines.columns, concat_ws(",", *violations).alias("broken_rules")
    )


class LineValidator(StreamJob):
    """Routes each line to ``lines/verdict=accepted`` or ``lines/verdict=quarantined``.

    Both partitions belong to one file sink, so each batch is committed to both atomically.
    """

    SCHEMA = StructType(
        [*BUSINESS_SCHEMAS["order_lines"], *struct_of(broken_rules=TEXT, verdict=TEXT)]
    )

    def __init__(self, orders: DataFrame, products: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        parent_tables = {"order_id": orders, "product_id": products}
        id_dfs = (table.select(key).distinct() for key, table in parent_tables.items())
        self._known = run_concurrently(
            self.spark, *(partial(ScratchTable, df) for df in id_dfs)
        )
        self._sink = f"{folder}/lines"

    def settings(self) -> dict[str, str]:
        """Return config overrides that keep the lookup ids and lines per partition small."""
        partitions = math.ceil(
            max(ids.count for ids in self._known) / get_max_group_rows(self.spark)
        )
        partitions = max(partitions, get_shuffle_partitions(self.spark))
        return {
            **super().settings(),
            **_SMALL_PARTITION_SETTINGS,
            SHUFFLE_PARTITIONS: str(partitions),
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        verdict = when(col("broken_rules") == "", "accepted").otherwise("quarantined")
        return (
            with_broken_rules(stream, *(ids.as_lookup() for ids in self._known))
            .withColumn("verdict", verdict)
            .writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", self._sink)
        )

    def accepted(self) -> DataFrame:
        """Return the lines that passed validation."""
        return self._read("accepted").drop("broken_rules")

    def result(self) -> DataFrame:
        """Return the quarantined lines with their original values and all violated rules."""
        return self._read("quarantined")

    def _read(self, verdict: str) -> DataFrame:
        lines = self.spark.read.schema(self.SCHEMA).parquet(
            filesystem.escape_glob(self._sink)
        )
        return lines.filter(col("verdict") == verdict).drop("verdict")
