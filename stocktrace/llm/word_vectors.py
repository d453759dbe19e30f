"""Random indexing word vectors and per-text pooling.

See Sahlgren, "An Introduction to Random Indexing". Every word has a sparse random index vector of
+1 and -1, derived from its hash. A term's context vector is the sum of its neighbors' index vectors
over the whole corpus. Each word maps to two terms: its spelling, hashed into a fixed number of
slots, and its word shape, which gives unseen words a representation shared with similar words. The
table therefore has a fixed size of a few megabytes for any corpus and can be broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktrace.llm.core.batches import Columns, map_partitions, slice_text_batches
from stocktrace.llm.core.words import PRESERVE_CASE_TABLE, WordBatch

DIMENSIONS = 32
NUM_FEATURES = 4 * DIMENSIONS + 4

# A word shape encodes the length and the character classes of the first, middle and last byte.
# There are two classes in addition to those listed here: other ASCII and non-ASCII.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:")
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_MAX_SHAPE_LENGTH = 12

_SPELLING_SLOTS = 1 << 15
_TOTAL_SLOTS = _SPELLING_SLOTS + _MAX_SHAPE_LENGTH * _NUM_CHAR_CLASSES**3
_ENTRIES_PER_INDEX = 2


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute the L2-normalized context vector of each slot over the whole corpus."""
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    partial_sums = map_partitions(
        docs.select(col("text").cast("binary")), _sum_context_vectors, schema
    )
    slots, *sums = partial_sums.groupBy("slot").sum(*dim_cols).toArrow().columns
    vectors = np.zeros((_TOTAL_SLOTS, DIMENSIONS))
    vectors[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vector_table: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts with no words get all zeros.

    The features are the mean and standard deviation of the word vectors, the mean similarity of
    adjacent words, the ratio of distinct spelling slots to words, and log1p of the word count.
    """
    words = WordBatch(texts, PRESERVE_CASE_TABLE)
    term_slots = _compute_term_slots(words).T
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, (start, end) in zip(features, pairwise(words.first.tolist())):
        if not (n_words := end - start):
            continue
        vectors = vector_table.take(term_slots[start:end], axis=0)
        mean = np.einsum("wtd->td", vectors) / n_words
        variance = np.einsum("wtd,wtd->td", vectors, vectors) / n_words - mean**2
        row[: 4 * DIMENSIONS] = np.concatenate(
            [mean, np.sqrt(np.maximum(variance, 0))], axis=None
        )
        row[-4:-2] = np.einsum("wtd,wtd->t", vectors[1:], vectors[:-1]) / max(
            n_words - 1, 1
        )
        n_distinct = 1 + np.count_nonzero(np.diff(np.sort(term_slots[start:end, 0])))
        row[-2:] = n_distinct / n_words, np.log1p(n_words)
    return features


def _build_char_class_table() -> np.ndarray:
    char_classes = np.where(
        np.arange(256) < 128, _NUM_CHAR_CLASSES - 2, _NUM_CHAR_CLASSES - 1
    )
    for class_id, characters in enumerate(_CHAR_CLASSES):
        char_classes[list(characters.encode())] = class_id
    return char_classes


def _compute_term_slots(words: WordBatch) -> np.ndarray:
    """Return the spelling slot (row 0) and shape slot (row 1) of each word."""
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds) - 1
    char_classes = _build_char_class_table()
    shapes = np.minimum(lengths, _MAX_SHAPE_LENGTH) - 1
    for offset in (0, lengths // 2, lengths - 1):
        shapes = shapes * _NUM_CHAR_CLASSES + char_classes[words.data[starts + offset]]
    return np.stack(
        [words.hashes.view(np.int64) & (_SPELLING_SLOTS - 1), _SPELLING_SLOTS + shapes]
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = np.zeros((_TOTAL_SLOTS, DIMENSIONS), np.int64)
    left, right = slice(None, -1), slice(1, None)
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"], PRESERVE_CASE_TABLE)
        slot_offsets = _compute_term_slots(words) * DIMENSIONS
        text_indices = np.repeat(np.arange(len(batch)), words.counts)
        is_same_text = text_indices[left] == text_indices[right]
        # Each high byte of a hash sets the dimension and sign of one index vector entry. The two
        # directions use different bytes to distinguish left context from right context.
        hash_bytes = iter(words.hashes.view(np.int8).reshape(-1, 8).T[::-1])
        for target, neighbor in ((left, right), (right, left)):
            for _ in range(_ENTRIES_PER_INDEX):
                hash_byte = next(hash_bytes)[neighbor].astype(np.int64)
                dimension = hash_byte & (DIMENSIONS - 1)
                sign = (hash_byte >> 7 | 1) * is_same_text
                for term_offsets in slot_offsets:
                    np.add.at(sums.reshape(-1), term_offsets[target] + dimension, sign)
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield [nonzero_slots, *np.ascontiguousarray(sums[nonzero_slots].T)]
