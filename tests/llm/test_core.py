"""Property-based tests comparing the array primitives with pure Python implementations."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as some

from stocktrace.llm.core.arrays import concat_ranges, build_spanning_forest
from stocktrace.llm.core.batches import rebatch_by_group
from stocktrace.llm.core.words import LOWERCASE_TABLE, WordBatch
from tests.llm.corpus import find_connected_components, lower_ascii, split_words

DETERMINISTIC_SETTINGS = settings(
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

FRAGMENTS = some.sampled_from(
    ["a", "A", "é", "\0", "abcdefgh", " ", " ", "\n", "\t", "\xa0"]
)
TEXTS = some.lists(some.none() | some.lists(FRAGMENTS).map("".join), min_size=1)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_word_batch_tokenizes_and_hashes_without_collisions(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], LOWERCASE_TABLE)
    expected = [split_words(lower_ascii(text)) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.as_array().to_pylist() == [f"{word} ".encode() for word in all_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@DETERMINISTIC_SETTINGS
@given(
    some.lists(some.text("ab", max_size=40).map(" ".join), min_size=1),
    some.integers(1, 6),
)
def test_minimum_runs_cover_each_window_once_with_its_minimum_hash(texts, ngram_size):
    words = WordBatch(pa.array(texts), LOWERCASE_TABLE)
    runs, (_, starts) = words.minimum_runs(6, ngram_size), words.windows(6)
    minima = [
        words.gram_hashes(ngram_size)[start : start + 7 - ngram_size].min()
        for start in starts
    ]
    assert concat_ranges(runs.first, runs.windows).tolist() == starts.tolist()
    assert np.repeat(runs.minimum.view(np.uint64), runs.windows).tolist() == minima


@DETERMINISTIC_SETTINGS
@given(some.lists(some.tuples(some.integers(0, 19), some.integers(0, 19))))
def test_spanning_forest_roots_each_component_at_its_smallest_vertex(edges):
    vertices, roots = build_spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = enumerate(find_connected_components(20, edges))
    assert dict(zip(vertices, roots)) == {
        vertex: root for vertex, root in expected if vertex != root
    }


@DETERMINISTIC_SETTINGS
@given(some.lists(some.integers(0, 5)).map(sorted), some.integers(1, 4))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_group(batches, "key")
        for start, end in pairwise(bounds)
    ]
    assert groups == [list(group) for _, group in groupby(keys)]
