"""Text quality classifier: a small calibrated network over pooled random-indexing word vectors.

The word vectors are learned from all texts without labels. The network is trained on a bounded
sample of labelled texts. Scoring takes one pass over the corpus with no shuffle, and each score
depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from stocktrace.llm.core.batches import Columns, map_texts
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    exclude_documents,
)
from stocktrace.llm.core.memory import release_freed_memory
from stocktrace.llm.core.network import Network, fit_network
from stocktrace.llm.word_vectors import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)
from stocktrace.sources.scratch import ScratchTable


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted model returned by ``fit_quality_classifier``. It can score any corpus."""

    word_vectors: Broadcast
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the document key and ``score``, the probability that the text is high quality.

        Null and empty texts are scored as texts with no words. Texts are never truncated before
        pooling. Rows are scored independently, regardless of id. Empty input returns no rows.
        """
        word_vectors = self.word_vectors
        network = self.network

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = pool_word_vectors(batch["text"], word_vectors.value)
            return [
                *(batch[key] for key in DOCUMENT_KEY),
                network.probabilities(features),
            ]

        return map_texts(
            select_keyed_texts(docs),
            score_batch,
            "doc_id long, version long, score double",
        )

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop rows that score below ``threshold``, preserving all columns."""
        rejected_keys = (
            self.score(docs)
            .filter(col("score") < threshold)
            .select(*DOCUMENT_KEY)
            .distinct()
        )
        return exclude_documents(docs, ScratchTable(rejected_keys).broadcast_if_few())


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityClassifier:
    """Train a classifier on ``labels.quality`` (1 = good, 0 = bad), joined to texts on ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by a seeded hash. Null and
    unmatched labels are ignored, and multiple labels for one id are averaged. Duplicate rows count
    as one example. With no training examples, every text scores 0.5.
    """
    release_freed_memory(docs.sparkSession)
    word_vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))
    texts = select_keyed_texts(docs)
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("quality").cast("double"))
        .filter(col("quality").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = [
            row.tobytes()
            for row in pool_word_vectors(batch["text"], word_vectors.value)
        ]
        return [*(batch[name] for name in (*DOCUMENT_KEY, "label")), features]

    examples = (
        map_texts(
            texts.join(broadcast(sampled_labels), "doc_id"),
            extract_features,
            "doc_id long, version long, label double, features binary",
        )
        .dropDuplicates(list(DOCUMENT_KEY))
        .orderBy(*sample_order, "version")
        .limit(max_examples)
        .toArrow()
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    network = fit_network(
        features.reshape(-1, NUM_FEATURES), examples["label"].to_numpy(), seed
    )
    return QualityClassifier(word_vectors, network)
