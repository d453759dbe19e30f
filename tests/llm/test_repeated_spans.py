"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pyarrow as pa
import pytest

from stocktrace.llm import repeated_spans
from stocktrace.llm.core.words import PRESERVE_CASE_TABLE, WordBatch
from stocktrace.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, rows


def remove_repeated_spans_brute_force(
    docs: list[tuple], window_size: int
) -> list[tuple]:
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    first_doc_by_window = {}
    for doc_id, text in sorted(doc for doc in docs if None not in doc):
        for _, window in iter_windows(split_words(text)):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in iter_windows(words if doc_id is not None else []):
            if first_doc_by_window[window] < doc_id:
                removed.update(range(start, start + window_size))
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), cleaned_text))
    return results


def assert_matches_brute_force(docs_df, docs, window):
    cleaned_df = remove_repeated_spans(docs_df, window, keep_layout=False)
    assert to_multiset(cleaned_df.drop("removed")) == to_multiset(
        remove_repeated_spans_brute_force(docs, window)
    )


def test_duplicates_edits_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    base = generate_words(rng, 400)
    passage = generate_words(rng, 120)
    texts = [
        base,
        base,
        *(
            apply_random_edits(rng, base, num_edits)
            for num_edits in (1, 2, 3, 5, 9, 30)
        ),
    ]
    for length in (49, 49, 50, 50, 51, 80, 120, 120):
        start = rng.randint(0, 120 - length)
        texts.append(
            [
                *generate_words(rng, 20),
                *passage[start : start + length],
                *generate_words(rng, 60),
            ]
        )
    texts += [
        passage * 3,
        ["la"] * 50,
        ["la"] * 49,
        ["tic", "toc"] * 70,
        ["toc", "tic"] * 26,
    ]
    rng.shuffle(texts)
    docs = [(index - 5, " ".join(words)) for index, words in enumerate(texts)]
    docs += [
        *make_edge_case_documents(100),
        (900, " ".join(base)),
        (900, " ".join(base)),
    ]
    assert_matches_brute_force(with_clashing_columns(documents(spark, docs)), docs, 50)


@pytest.mark.parametrize("window", [1, 4, 11])
def test_matches_brute_force_on_highly_branching_graph(spark, window):
    rng = random.Random(window)
    docs = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(120)
    ]
    assert_matches_brute_force(documents(spark, docs), docs, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, "a b\nc"),
        (2, " x\n\ty a  b c z\n"),
        (3, "a b c\n"),
        (4, " \n"),
        (5, "A b c"),
    ]
    assert sorted(rows(remove_repeated_spans(documents(spark, docs), window=3))) == [
        (1, 3, 0, (), "a b\nc"),
        (2, 6, 3, ((2, 5),), " x\n\ty z\n"),
        (3, 3, 3, ((0, 3),), ""),
        (4, 0, 0, (), " \n"),
        (5, 3, 0, (), "A b c"),
    ]


def test_span_with_mismatched_digest_is_not_removed():
    words = WordBatch(pa.array(["a b c d e f"]), PRESERVE_CASE_TABLE)
    digest = repeated_spans._hash_span(words, 0, 3)
    spans = [{"start": start, "words": 3, "digest": digest} for start in (0, 3, 5)]
    assert repeated_spans._merge_verified_spans(words, 0, spans) == [(0, 3)]


def test_empty_input(spark):
    assert rows(remove_repeated_spans(documents(spark, []))) == []
