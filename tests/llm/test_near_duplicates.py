"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest

from stocktrace.llm import near_duplicates
from stocktrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    apply_random_edits,
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, rows


def shingles(text) -> set:
    words = split_words(lower_ascii(text))
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def find_near_duplicates_brute_force(
    docs: list[tuple], threshold_pct: int
) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    shingle_sets = [shingles(text) for _, text in docs]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (doc_id, len(doc_shingles), docs[root][0], docs[root][0] == doc_id)
        for (doc_id, _), doc_shingles, root in zip(
            docs, shingle_sets, find_connected_components(len(docs), edges)
        )
    ]


def assert_matches_brute_force(docs_df, docs, threshold_pct):
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(threshold_pct)
    ).drop("version")
    assert to_multiset(groups_df) == to_multiset(
        find_near_duplicates_brute_force(docs, threshold_pct)
    )


def assign_doc_ids(rng, texts):
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_matches_brute_force_near_threshold_and_on_edge_cases(spark):
    rng = random.Random(2)
    texts = []
    for length in (12, 40, 70, 150, 600):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, length // 40 + 1))
            for _ in range(12)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 150] for start in range(0, 250, 9)]
    docs = assign_doc_ids(rng, texts) + make_edge_case_documents(500)
    assert_matches_brute_force(with_clashing_columns(documents(spark, docs)), docs, 85)


def test_splitting_long_posting_lists_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", 16)
    rng = random.Random(3)
    base = generate_words(rng, 130)
    boilerplate = generate_words(rng, 90)
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 1, 2, 3])) for _ in range(150)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(9, 25)) for _ in range(80)]
    docs = assign_doc_ids(rng, texts + [boilerplate[:60]] * 100)
    assert_matches_brute_force(documents(spark, docs), docs, 80)


def test_similarity_threshold_is_inclusive(spark):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = [first, first[:89], second, second[:88]]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(docs_df, SimilarityConfig(85)).drop(
        "version"
    )
    assert sorted(rows(groups_df)) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(generate_words(random.Random(4), 80))
    docs = [
        (2, text),
        (2, text),
        (2, f"{text} end"),
        (3, text),
        (None, text),
        (None, "alone"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*docs, (7, None), (7, None), (8, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        (n, "extra") for n in (2, None, 7, 8)
    )


def test_empty_input(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_min_overlap_allows_for_estimation_error():
    assert SimilarityConfig(100).least_overlap == 64
    assert (
        SimilarityConfig(80).least_overlap
        < SimilarityConfig(85).least_overlap
        < 0.65 * 64
    )
    with pytest.raises(ValueError):
        SimilarityConfig(0)
