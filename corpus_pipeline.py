"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. See each stage's operator for how it handles
null, empty or very long text, null or duplicate ids, and extra columns. Every stage accepts an
empty table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.decontamination import drop_contaminated
from stocktrace.llm.jobs import MIX_CONFIG, NUM_SHARDS
from stocktrace.llm.mixing import MixPlan
from stocktrace.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from stocktrace.llm.quality import fit_quality_classifier
from stocktrace.llm.sharding import shuffle_into_shards
from stocktrace.sources.scratch import ScratchTable
from stocktrace.sources.tables import open_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``; keep all if no label is usable."""
    labels = open_tables(spark, sf_dir).as_delivered("labels")
    return fit_quality_classifier(docs, labels).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% shingle similarity, keeping the row with the smallest id per group."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = open_tables(spark, sf_dir).as_delivered("benchmark")
    return drop_contaminated(docs, benchmark, window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to two times to approximate the target source mix."""
    return (
        MixPlan(docs, replace(MIX_CONFIG, whole_documents=True)).rows().select("row.*")
    )


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a ``slot`` in random order."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized to shared storage, so executor loss never recomputes an
    earlier stage. A stage's intermediate data is released once its output is written.
    """
    docs = open_tables(spark, sf_dir).as_delivered("documents")
    previous_table = None
    for _, stage in STAGES:
        with steps_on(docs):
            stage_table = ScratchTable(stage(spark, docs, sf_dir)).outlive_scope()
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
