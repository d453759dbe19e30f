"""Test shuffled sharding: lossless round trip, balanced shards, and reproducible random order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from stocktrace.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_documents, with_clashing_columns
from tests.support import to_multiset, rows


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_writes_each_row_once_with_all_columns(spark, tmp_path):
    docs = [
        (doc_id, "word " * doc_id) for doc_id in range(200)
    ] + make_edge_case_documents(500)
    docs_df = with_clashing_columns(documents(spark, docs))
    path = str(tmp_path / "shards")
    shards_df = write_shards(docs_df, path, 7, bucket_bytes=30_000)
    assert to_multiset(shards_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert_shards_balanced_and_contiguous(rows(shards_df.select("shard", "slot")), 7)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df.limit(0), path, 7)


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(2000)])

    def get_shuffled_ids(df, seed):
        shards_df = shuffle_into_shards(df, 4, seed, bucket_bytes=2000)
        return [
            doc_id
            for *_, doc_id in sorted(rows(shards_df.select("shard", "slot", "doc_id")))
        ]

    shuffled_ids = get_shuffled_ids(docs_df, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs_df.repartition(5), 1)
        != get_shuffled_ids(docs_df, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(2000))[0, 1]) < 0.1


def test_heavily_duplicated_row_is_distributed_evenly(spark):
    docs = [(0, "again")] * 12_000 + [(doc_id, "other") for doc_id in range(1, 12_001)]
    sharded_rows = rows(
        shuffle_into_shards(documents(spark, docs), 10, bucket_bytes=20_000)
    )
    assert_shards_balanced_and_contiguous([row[2:] for row in sharded_rows], 10)
    duplicate_counts = Counter(
        shard for doc_id, _, shard, _ in sharded_rows if doc_id == 0
    )
    assert duplicate_counts.total() == 12_000 and all(
        1080 < duplicate_counts[shard] < 1320 for shard in range(10)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    shards_df = write_shards(
        documents(spark, [(None, None)] * count), str(tmp_path / "shards"), 40
    )
    assert rows(shards_df.select("slot")) == [(0,)] * count


def test_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates_permutation(3, rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )
