"""Test token counts against a brute-force Viterbi pass over each full text, without prefix reuse."""

import math
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from stocktrace.llm.jobs import VOCABULARY_FILE
from stocktrace.llm.token_counts import PrefixTrie, Vocabulary, count_tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import rows

SMALL_VOCABULARY = Vocabulary(
    {**dict.fromkeys(" abc", -2.0), " ab": -3.0, " a": -1.0, "bc": -1.0}
)


def count_tokens_brute_force(text, vocabulary):
    text = f" {text}".replace("▁", " ") if text else ""
    scores = vocabulary.scores
    max_token_length = max(map(len, vocabulary.scores))
    unknown_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(end - max_token_length, 0), end)
            if text[start:end] in scores
        ]
        candidates.append(
            (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def test_uses_most_probable_segmentation_instead_of_greedy(spark):
    docs = [(1, "abc"), (2, "ab abc"), (3, "aé"), (4, ""), (5, None)]
    assert sorted(rows(count_tokens(documents(spark, docs), SMALL_VOCABULARY))) == [
        (1, 3, 1, 2, -2.0),
        (2, 6, 2, 3, -5.0),
        (3, 3, 1, 3, -14.0),
        (4, 0, 0, 0, 0.0),
        (5, 0, 0, 0, 0.0),
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(SMALL_VOCABULARY)
    end_nodes = [
        trie.insert(pre_token) for pre_token in (" abc", " abb", " ab", " abc")
    ]
    assert len(trie) == 6 and end_nodes[0] == end_nodes[3]
    assert [trie.counts[node] for node in end_nodes] == [2, 2, 1, 2]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model"
)
def test_matches_brute_force_with_sentencepiece_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = Vocabulary.from_sentencepiece(path)
    rng = random.Random(7)
    prose_docs = [
        (n, rng.choice([" ", "   ", ".\n", " ▁"]).join(generate_words(rng, 40)))
        for n in range(30)
    ]
    docs = prose_docs + make_edge_case_documents(100)
    docs_df = with_clashing_columns(documents(spark, docs)).coalesce(1)
    actual_rows = rows(count_tokens(docs_df, vocabulary, max_nodes=100))
    for (doc_id, text), (actual_id, _, _, tokens, log_probability) in zip(
        docs, actual_rows, strict=True
    ):
        score, count = count_tokens_brute_force(text, vocabulary)
        assert (actual_id, tokens) == (doc_id, count) and math.isclose(
            log_probability, score
        )

    reference_count = sum(
        map(
            len,
            SentencePieceProcessor(model_file=path).encode([t for _, t in prose_docs]),
        )
    )
    assert (
        0.95 * reference_count
        < sum(row[3] for row in actual_rows[: len(prose_docs)])
        <= 1.01 * reference_count
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(count_tokens(documents(spark, []), SMALL_VOCABULARY)) == []
