"""PageRank on the undirected graph, as a measure of vertex centrality.

Runs on the graph's block representation, where relay vertices are contracted into edges and have
no score of their own. A contracted edge delays its messages by one iteration, which gives all
other vertices the same scores as in the full graph.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktrace.operators.graph.binding import Graph
from stocktrace.operators.graph.blocks import build_blocks
from stocktrace.operators.graph.tiles import Step
from stocktrace.sources.scratch import materialize

# Limits how many iterations must be recomputed after an executor failure.
_ITERATIONS_PER_CHECKPOINT = 5


def compute_pagerank(
    graph: Graph, labels: Sequence[str], iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of the vertices with the given labels.

    Every vertex starts at 1 and, in each iteration, splits its score evenly among its neighbours.
    """
    blocks = build_blocks(graph, keep=labels)
    vectors = blocks.blank()
    for iteration in range(iterations + 1):
        step = _build_iteration_step(iteration, iterations - iteration, damping)
        vectors = blocks.advance(vectors, step, np.add, np.float64(0))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and 0 < iteration < iterations:
            vectors = materialize(vectors)
    scores = blocks.vertex_states(vectors, labels, ["degree", "score"], np.float64)
    return scores.withColumn("degree", col("degree").cast("bigint"))


def _build_iteration_step(iteration: int, remaining: int, damping: float) -> Step:
    """Build the step that computes the scores for ``iteration`` and emits messages for the next.

    The vertex state holds its ``contribution`` to each neighbour and the ``carry`` it will
    receive from its relays in the next iteration.
    """

    def update_scores(degrees: np.ndarray, state: np.ndarray, messages: np.ndarray):
        degree = degrees.sum(axis=0)
        relay_count = degrees[1]
        if iteration == 0:
            score = np.where(degree > 0, 1.0, 1 - damping)
            carry = relay_count / 2
        else:
            (contribution, carry), (direct_sum, relayed_sum) = state, messages
            score = (1 - damping) + damping * (direct_sum + carry)
            # A relay receives contributions from both neighbours and sends half its score to each.
            carry = (
                (1 - damping) * relay_count
                + damping * (relay_count * contribution + relayed_sum)
            ) / 2
        if not remaining:
            return [degree, score], []
        contribution = score / np.maximum(degree, 1)
        # Skip relay messages in the last iteration, as they would arrive too late to be used.
        return [contribution, carry], [contribution, contribution][:remaining]

    return update_scores
