"""Byte-level context-tree weighting (CTW), computed from n-gram counts.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties". A byte
is decomposed into eight binary decisions. Each of the 255 possible decisions has a tree in which
a node at depth d represents the preceding d bytes. A node's weighted probability is the mean of
its Krichevsky-Trofimov (KT) estimate and the product over its children. Its prediction is
therefore a mixture of its KT estimate and its child's prediction, weighted by each term's
contribution to that mean.

A *gram* packs a byte and its context into one integer: the predicted byte is least significant,
followed by the nearest context byte. Subtrees rooted at depth 2 are independent and weighted in
parallel. Only the top two levels, with at most 257 * 255 nodes, are combined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from stocktrace.llm.core.batches import Columns, map_partitions, rebatch_by_group

SUPPORTED_DEPTHS = range(2, 7)

_SUBTREE_DEPTH = 2


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth, keyed by ``(context << 8) | decision``."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def compute_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length, ``bits``, of each gram's last byte.

    Expects one row per ``gram`` with its training ``count``. Grams with a count of 0 are also
    scored. A subtree has at most ``256 ** (depth - 1)`` grams, regardless of corpus size.
    """
    num_partitions = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subtrees_df = (
        grams.select(
            "gram", "count", shiftright("gram", 8).bitwiseAND(0xFFFF).alias("subtree")
        )
        .repartition(num_partitions, "subtree")
        .sortWithinPartitions("subtree")
    )
    sums = (
        map_partitions(
            subtrees_df,
            partial(_compute_subtree_roots, depth=depth),
            "keys long, zeros double, ones double, log_weighted double",
        )
        .groupBy(F.col("keys").bitwiseAND(0xFFFF))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    coeffs = _compute_top_level_coefficients(
        _TreeLevel(*(col.to_numpy() for col in sums.columns))
    )
    broadcast_coeffs = grams.sparkSession.sparkContext.broadcast(coeffs)
    predict = partial(_compute_batch_code_lengths, depth=depth, top=broadcast_coeffs)
    return map_partitions(subtrees_df, predict, "gram long, bits double")


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]


def _build_parent_level(children: _TreeLevel, depth: int, are_leaves: bool = False):
    """Return the level at ``depth``, each child's parent index and each node's KT weight."""
    keys, parent = np.unique(
        children.keys & (256 ** (depth + 1) - 1), return_inverse=True
    )
    zeros, ones, log_children = (
        np.bincount(parent, values, len(keys)) for values in children[1:]
    )
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if are_leaves:
        return _TreeLevel(keys, zeros, ones, log_kt), parent, np.ones(len(keys))
    log_sum = np.logaddexp(log_kt, log_children)
    return (
        _TreeLevel(keys, zeros, ones, log_sum - math.log(2)),
        parent,
        np.exp(log_kt - log_sum),
    )


def _compute_kt_estimates(level: _TreeLevel) -> np.ndarray:
    """Return each node's Krichevsky-Trofimov probabilities for bits 0 and 1."""
    counts = np.stack([level.zeros, level.ones], axis=1)
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)


def _weight_subtrees(batch: pa.RecordBatch, depth: int):
    """Weight complete subtrees bottom-up, one bit position at a time.

    Yields the subtree roots and, for each gram, its leaf key, its bit and the probability that
    its subtree assigns to that bit.
    """
    grams = batch["gram"].to_numpy()
    counts = batch["count"].to_numpy().astype(float)
    byte_with_sentinel = grams & 0xFF | 0x100
    for shift in range(7, -1, -1):
        keys = grams & ~0xFF | byte_with_sentinel >> (shift + 1)
        bits = byte_with_sentinel >> shift & 1
        level = _TreeLevel(
            keys, counts * (1 - bits), counts * bits, np.zeros(len(grams))
        )
        node, probs = np.arange(len(grams)), 0.0
        for d in range(depth, _SUBTREE_DEPTH - 1, -1):
            level, parent, kt_weights = _build_parent_level(
                level, d, are_leaves=d == depth
            )
            node = parent[node]
            probs += kt_weights[node] * (
                _compute_kt_estimates(level)[node, bits] - probs
            )
        yield level, keys, bits, probs


def _compute_subtree_roots(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Columns]:
    for batch, _ in rebatch_by_group(batches, "subtree"):
        yield from (roots for roots, *_ in _weight_subtrees(batch, depth))


def _compute_top_level_coefficients(
    subtree_sums: _TreeLevel,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercepts and weights that depths 1 and 0 apply to subtree predictions.

    For a depth-1 key, the final probability is ``intercepts[key, bit] + weights[key] * p``, where
    ``p`` is the subtree's prediction.
    """
    dense_sums = (
        np.bincount(subtree_sums.keys, values, 1 << 16) for values in subtree_sums[1:]
    )
    level1, _, level1_weights = _build_parent_level(
        _TreeLevel(np.arange(1 << 16), *dense_sums), 1
    )
    root, parent, root_weights = _build_parent_level(level1, 0)
    child_weights = 1 - root_weights[parent]
    root_term = (root_weights[:, None] * _compute_kt_estimates(root))[parent]
    level1_term = (child_weights * level1_weights)[:, None] * _compute_kt_estimates(
        level1
    )
    return root_term + level1_term, child_weights * (1 - level1_weights)


def _compute_batch_code_lengths(
    batches: Iterator[pa.RecordBatch], depth: int, top: Broadcast
) -> Iterator[Columns]:
    intercepts, subtree_weights = top.value
    for batch, _ in rebatch_by_group(batches, "subtree"):
        lengths = np.zeros(len(batch))
        for _, keys, bits, probs in _weight_subtrees(batch, depth):
            level1_keys = keys & 0xFFFF
            lengths -= np.log2(
                intercepts[level1_keys, bits] + subtree_weights[level1_keys] * probs
            )
        yield [batch["gram"], lengths]
