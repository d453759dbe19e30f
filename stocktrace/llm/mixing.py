"""Weighted source mixing using a multivariate hypergeometric splitting tree.

1. Each source gets a target word count. Its documents are permuted and repeated for as many epochs
   as needed, forming a stream that is split into blocks. The block count is its exact quota.
2. The root of a binary tree holds all quotas and all output shards. Each node assigns a
   multivariate hypergeometric sample of its blocks to half of its shards and the rest to the other
   half. The leaves are distributed as in a global shuffle of all blocks, with quotas met exactly.
3. The leaf counts map to consecutive ranges in a permutation of each source's blocks, so shards
   draw disjoint blocks without coordination. Each shard then shuffles its own documents.

Planning uses only DataFrame functions, on rows without the text column. Randomness comes from
seeded row hashes, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stocktrace.errors import InvalidDataError
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    keep_first_per_key,
    join_documents,
    select_content_keyed_rows,
    replicate_rows,
)
from stocktrace.llm.core.hypergeometric import multivariate_hypergeometric
from stocktrace.llm.core.steps import steps_on
from stocktrace.sources.scratch import ScratchTable

# Capped because each tree node stores one count per source and the source table is broadcast.
MAX_SOURCES = 1 << 18

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PERMUTATION_PRIME = 2**61 - 1
# Prefix sums are partitioned into 4,096 ranges of the sort hash so they scale to large sources.
_RANGE_SHIFT = 52
_LEVELS_PER_STAGE = 5


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weight by source (default 0), or a sequence cycled over sources by code point, null last."""
    budget: float = 1.0
    """Number of words to sample, as a multiple of the corpus word count."""
    max_epochs: int = 2
    """Maximum uses per document. A source's shortfall is redistributed to the others by weight."""
    whole_documents: bool = True
    """Round each source's last document to all or nothing instead of truncating at the target."""
    block_words: int = 2048
    shard_blocks: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        counts = (self.max_epochs, self.block_words, self.shard_blocks)
        if not weights or min(*weights, self.budget) < 0 or min(counts) < 1:
            raise ValueError(f"Not a usable recipe: {self}")


class MixPlan:
    """A plan for mixing the rows of ``docs`` by ``source``. Sizes are measured in words.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Texts of any length are counted in full, and a document belongs to the block it starts
    in. Every row is a separate document, even if it is a duplicate or its id is null. Empty input
    produces an empty mix. More than ``MAX_SOURCES`` sources raises ``InvalidDataError``.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
        self._records = select_content_keyed_rows(
            docs, source=col("source").cast("string"), size=size
        )
        with steps_on(docs):
            grouped = self._records.groupBy(*DOCUMENT_KEY, "source", "size")
            copy_counts = grouped.agg(count("*").alias("copies"))
            doc_stats = ScratchTable(copy_counts, most=F.max("copies")).outlive_scope()
            self._most_copies = doc_stats.measures["most"] or 1
            sources = _compute_source_targets(doc_stats.rows, config).outlive_scope()
            source_lookup = broadcast(sources.rows.withColumnRenamed("source", "known"))
            self._documents = replicate_rows(doc_stats.rows, self._most_copies).join(
                source_lookup, col("source").eqNullSafe(col("known"))
            )
            sampled_docs = _assign_stream_blocks(self._documents, config).join(
                _assign_draws_to_shards(sources, config), ["source_no", "draw"]
            )
            sample_key = [*DOCUMENT_KEY, "copy", "epoch"]
            shard_window = Window.partitionBy("shard").orderBy(
                _seeded_hash(config, *sample_key), *sample_key
            )
            slot = (row_number().over(shard_window) - 1).alias("slot")
            assignments = sampled_docs.select(
                *sample_key, "size", "taken", "shard", slot
            )
            self._places = ScratchTable(assignments).outlive_scope().rows

    def usage(self) -> DataFrame:
        """Return the words ``taken`` from each input row, with its source's size and target."""
        sampled_words = self._places.groupBy(*DOCUMENT_KEY, "copy").agg(
            F.sum("taken").alias("taken")
        )
        return (
            join_documents(self._documents, sampled_words, "left", also_on=["copy"])
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna({"taken": 0})
        )

    def rows(self) -> DataFrame:
        """Return the ordered mix: each sampled ``row`` as a struct, with ``shard`` and ``slot``."""
        records = self._records.select(*DOCUMENT_KEY, "row")
        if self._most_copies > 1:
            records = keep_first_per_key(records, DOCUMENT_KEY, "version")
        sampled_words = col("taken").cast("int")
        truncated_text = array_join(
            F.slice(F.split("row.text", _WORD_END_PATTERN), 1, sampled_words), ""
        )
        text = when(sampled_words < col("size"), truncated_text).otherwise(
            col("row.text")
        )
        n_partitions = int(
            records.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            join_documents(records, self._places)
            .select(col("row").withField("text", text).alias("row"), "shard", "slot")
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", "slot")
        )


def _seeded_hash(config: MixConfig, *columns: Column | str) -> Column:
    return xxhash64(lit(config.seed), *columns)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> ScratchTable:
    """Compute each source's index, size, ``target`` word count and block ``quota``."""
    sizes = ScratchTable(
        doc_stats.groupBy("source").agg(
            F.sum(col("size") * col("copies")).alias("source_size")
        ),
        words=F.sum("source_size"),
    )
    if sizes.count > MAX_SOURCES:
        raise InvalidDataError(
            f"{sizes.count} sources are too many to weigh; group them first"
        )
    budget = float(config.budget * (sizes.measures["words"] or 0))
    weight = col("weight")
    capacity = col("source_size") * float(config.max_epochs)

    # Water-filling: for each source, assume those that saturate earlier are at capacity and the
    # rest share the remaining budget by weight. Words per unit of weight peak where this holds.
    saturation_order = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    preceding_rows = saturation_order.rowsBetween(start, -1)
    all_rows = saturation_order.rowsBetween(start, end)
    level = try_divide(
        budget - coalesce(F.sum(capacity).over(preceding_rows), lit(0)),
        F.sum(weight).over(all_rows)
        - coalesce(F.sum(weight).over(preceding_rows), lit(0)),
    )
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return ScratchTable(
        sizes.rows.withColumn("source_no", source_no)
        .withColumn("weight", _source_weight(config.weights))
        .withColumn("level", when(weight > 0, level).otherwise(0.0))
        .withColumn("target", least(capacity, weight * F.max("level").over(all_rows)))
        .withColumn("quota", ceil(F.round("target") / config.block_words))
        .select("source", "source_no", "source_size", "target", "quota"),
        blocks=F.sum("quota"),
    )


def _assign_stream_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document use up to the source's target, with its permuted block index."""
    size = col("size")
    target_words = F.round("target").cast("long")
    hashed_docs = (
        docs.filter(size > 0)
        .withColumn("order", _seeded_hash(config, *DOCUMENT_KEY, "copy"))
        .withColumn("range", shiftright("order", _RANGE_SHIFT))
    )
    source_window = Window.partitionBy("source_no").orderBy("range")
    range_starts = (
        hashed_docs.groupBy("source_no", "range")
        .agg(F.sum(size).alias("size"))
        .select(
            "source_no",
            "range",
            (F.sum(size).over(source_window) - size).alias("range_start"),
        )
    )
    range_window = Window.partitionBy("source_no", "range").orderBy(
        "order", *DOCUMENT_KEY, "copy"
    )
    position = col("epoch") * col("source_size") + col("start")
    sampled_words = least(size, target_words - position)
    if config.whole_documents:
        sampled_words = when(2 * sampled_words >= size, size)
    block = call_function("div", position, lit(config.block_words)).cast("decimal(18)")
    permuted = block * _PERMUTATION_PRIME + _seeded_hash(config, "source_no")
    return (
        hashed_docs.join(range_starts, ["source_no", "range"])
        .withColumn("start", col("range_start") + F.sum(size).over(range_window) - size)
        .withColumn("epoch", explode(lit(list(range(config.max_epochs)))))
        .withColumn("taken", sampled_words)
        .filter(col("taken") > 0)
        .withColumn("draw", pmod(permuted, greatest("quota", lit(1))).cast("long"))
    )


def _assign_draws_to_shards(sources: ScratchTable, config: MixConfig) -> DataFrame:
    """Assign every ``draw`` from each source to a ``shard`` using the splitting tree.

    A node covers ``shards`` consecutive shards starting at ``shard``. Its ``quotas``, and the
    combined quotas of the nodes ``before`` it on the same level, are prefix sums over the sources.
    """
    n_blocks = sources.measures["blocks"] or 0
    n_shards = max(math.ceil(n_blocks / config.shard_blocks), 1)
    n_categories = 1 << max(sources.count - 1, 1).bit_length()
    n_partitions = min(
        n_shards,
        int(sources.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    zero = lit(0).cast("long")
    prefix_sums = sources.rows.select(
        F.sum("quota").over(Window.orderBy("source_no")).alias("total")
    )
    padding = array_repeat(zero + n_blocks, n_categories - sources.count)
    nodes = prefix_sums.agg(
        concat(array(zero), sort_array(collect_list("total")), padding).alias("quotas")
    ).withColumns(
        {
            "before": array_repeat(zero, n_categories + 1),
            "shard": lit(0),
            "shards": lit(n_shards),
        }
    )

    quotas, offsets, shard, width, left_quotas = map(col, [*nodes.columns, "drawn"])
    left_width = shiftright(width + 1, 1)
    left_blocks = call_function("div", quotas[n_categories] * left_width, width)
    split = multivariate_hypergeometric(
        quotas, n_categories, left_blocks, _seeded_hash(config, shard, width)
    )
    left = (left_quotas, offsets, shard, left_width)
    right = (
        zip_with(quotas, left_quotas, lambda quota, left_quota: quota - left_quota),
        zip_with(offsets, left_quotas, lambda offset, left_quota: offset + left_quota),
        shard + left_width,
        width - left_width,
    )
    children = array(
        *(
            struct(*(value.alias(name) for value, name in zip(child, nodes.columns)))
            for child in (left, right)
        )
    )
    for level in range((n_shards - 1).bit_length()):
        if level and not level % _LEVELS_PER_STAGE:
            nodes = nodes.repartition(n_partitions, "shard")
        nodes = (
            nodes.withColumn("drawn", split).select(inline(children)).filter(width > 0)
        )

    source_no = col("source_no")
    first_draw, n_draws = (
        prefix_sum[source_no + 1] - prefix_sum[source_no]
        for prefix_sum in (offsets, quotas)
    )
    return (
        nodes.withColumn("source_no", explode(sequence(lit(0), lit(n_categories - 1))))
        .filter(n_draws > 0)
        .select(
            "shard",
            "source_no",
            explode(sequence(first_draw, first_draw + n_draws - 1)).alias("draw"),
        )
    )
