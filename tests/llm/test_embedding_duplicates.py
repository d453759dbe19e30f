"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np

from stocktrace.llm.embedding_duplicates import (
    LshConfig,
    find_embedding_duplicate_groups,
)
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.support import to_multiset, create_df, rows


def embeddings(spark, vectors):
    return create_df(spark, "vec_id long, embedding array<double>, label int", vectors)


def test_matches_brute_force_near_threshold_with_oversized_buckets(spark):
    rng = np.random.default_rng(10)
    centers = np.repeat(
        rng.standard_normal((103, 24)), [150, 20, 5] + [1] * 100, axis=0
    )
    matrix = centers + 0.17 * rng.standard_normal(centers.shape)
    matrix = rng.permutation(
        np.vstack([matrix, matrix[:9], matrix[:9], 3 * matrix[-4:]])
    )
    labels = (rng.random(len(matrix)) < 0.2).astype(int)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(len(matrix), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]

    embeddings_df = embeddings(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )
    groups_df = find_embedding_duplicate_groups(embeddings_df, LshConfig(block_rows=16))
    assert adjacency.sum() > 2 * len(matrix) and sorted(rows(groups_df)) == expected


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    vectors += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in vectors]
    vectors += [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (30, [1e300, 2e300], 1)]
    vectors += [(None, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 2)]
    duplicates = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    groups_df = find_embedding_duplicate_groups(
        with_clashing_columns(embeddings(spark, vectors))
    )
    assert to_multiset(groups_df) == to_multiset(
        [*singletons, *duplicates, (None, 0, None, True)]
    )


def test_lsh_achieves_configured_recall_at_threshold():
    rng = np.random.default_rng(11)
    config = LshConfig(recall=0.9)
    planes = np.linalg.qr(rng.standard_normal((4000, 64, 2))).Q
    left = planes[:, :, 0]
    right = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    assert (
        0.87
        < (config.signatures(left) == config.signatures(right)).any(axis=1).mean()
        < 0.95
    )
    assert (LshConfig().signatures(left) == LshConfig().signatures(right)).any(
        axis=1
    ).mean() > 0.999


def test_empty_input(spark):
    assert rows(find_embedding_duplicate_groups(embeddings(spark, []))) == []
