"""Jobs that run the corpus operators on a directory of tables and report one row per input row.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Each job reads only the tables it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from stocktrace.llm.decontamination import find_contamination
from stocktrace.llm.embedding_duplicates import (
    LshConfig,
    find_embedding_duplicate_groups,
)
from stocktrace.llm.extraction import extract_main_text
from stocktrace.llm.language_model import score_texts
from stocktrace.llm.mixing import MixPlan, MixConfig
from stocktrace.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from stocktrace.llm.quality import fit_quality_classifier
from stocktrace.llm.repeated_spans import remove_repeated_spans
from stocktrace.llm.sharding import write_shards
from stocktrace.llm.token_counts import Vocabulary, count_tokens
from stocktrace.sources.scratch import new_scratch_path
from stocktrace.sources.tables import open_tables

NUM_SHARDS = 40
MIX_CONFIG = MixConfig(
    weights=(3, 1, 2), budget=1.5, max_epochs=2, whole_documents=False
)
VOCABULARY_FILE = "piece_bpe_32k.model"


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and report removals per document."""
    docs = _read_table(spark, source, "documents")
    return remove_repeated_spans(docs, window=50, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = _read_table(spark, source, "embeddings")
    return find_embedding_duplicate_groups(
        embeddings, LshConfig(cosine=0.98), within="label"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    return score_texts(
        _read_table(spark, source, "documents"), held_out=_in_fold(2, of=7)
    )


def token_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Each document's tokens under a SentencePiece model file, by default in ``TOKENIZER_DIR``."""
    if not (vocabulary or "TOKENIZER_DIR" in os.environ):
        raise ValueError(
            f"Name a vocabulary, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(
        _read_table(spark, source, "documents"), Vocabulary.from_sentencepiece(path)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled per document for a 3:1:2 mix sized at 150% of the corpus."""
    return MixPlan(_read_table(spark, source, "documents"), MIX_CONFIG).usage()


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score quality with a classifier trained on the labels of two thirds of the documents."""
    docs = _read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    train_labels = _read_table(spark, source, "labels").filter(~held_out)
    return (
        fit_quality_classifier(docs, train_labels)
        .score(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(_read_table(spark, source, "pages"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        _read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    n_hit = size("hit_words").cast("long")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def minhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose five-word shingles have a similarity of at least 85%."""
    docs = _read_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(percent=85)).drop(
        "version"
    )


def shuffled_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 40 shuffled shards with equal row counts and report the rows written.

    If ``output`` is omitted, the shards go to a new directory under the shared scratch directory.
    """
    docs = _read_table(spark, source, "documents")
    written_docs = write_shards(
        docs, output or new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text = coalesce("text", lit("")).cast("binary")
    return written_docs.select(
        "doc_id",
        (length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return open_tables(spark, source).as_delivered(name)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC32 modulo ``of`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
