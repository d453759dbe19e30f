"""Test language model scores against a reference implementation of context-tree weighting (CTW)."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from stocktrace.llm.language_model import score_texts
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, rows


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    normalized = "".join(f"{word} " for word in split_words(lower_ascii(text)))
    encoded = ("\n" * depth + normalized + "\n").encode()
    for position in range(depth, len(encoded)):
        bits = f"{encoded[position]:08b}"
        for index in range(8):
            yield bits[:index], encoded[position - depth : position][::-1], bits[index]


def log_weighted(observations) -> float:
    """Compute the weighted log probability of a node's bits using the recursive CTW definition."""
    bit_counts = Counter()
    log_kt_estimate = 0.0
    children = defaultdict(list)
    for context, bit in observations:
        log_kt_estimate += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_kt_estimate
    return math.log(
        (
            math.exp(log_kt_estimate)
            + math.exp(sum(map(log_weighted, children.values())))
        )
        / 2
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_ctw_conditional_probabilities(spark, depth):
    rng = random.Random(8)
    docs = [(n, " ".join(generate_words(rng, 6))) for n in range(9)] + [
        (9, "Q€ THE\n"),
        (12, None),
    ]
    training = defaultdict(list)
    for text in (text for doc_id, text in docs if doc_id % 3):
        for prefix, context, bit in iter_bit_contexts(text, depth):
            training[prefix].append((context, bit))
    train_log_probs = defaultdict(
        float,
        {
            prefix: log_weighted(observations)
            for prefix, observations in training.items()
        },
    )

    @cache
    def score_bit(prefix, context, bit):
        return (
            log_weighted([*training[prefix], (context, bit)]) - train_log_probs[prefix]
        ) / math.log(10)

    scored_df = score_texts(documents(spark, docs), col("doc_id") % 3 == 0, depth)
    expected = {
        n: sum(score_bit(*step) for step in iter_bit_contexts(text, depth))
        for n, text in docs
    }
    assert dict(rows(scored_df.select("doc_id", "score"))) == pytest.approx(expected)


def test_unigram_baseline_handles_edge_cases_and_held_out_text_outscores_noise(spark):
    rng = random.Random(9)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=600))
    docs = [
        (-3, noise),
        *((n, " ".join(generate_words(rng, 100))) for n in range(30)),
        *make_edge_case_documents(99),
    ]
    tokenized_docs = [[*split_words(lower_ascii(text)), None] for _, text in docs]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), is_held_out, tokens in zip(docs, held_out, tokenized_docs)
    ]

    docs_df = with_clashing_columns(documents(spark, docs))
    scored = rows(score_texts(docs_df, col("doc_id") % 3 == 0, block_bytes=100_000))
    assert to_multiset((row[:5], round(row[5], 4)) for row in scored) == to_multiset(
        (exact_fields, round(baseline_score, 4))
        for exact_fields, baseline_score in expected
    )
    bits_per_byte = {row[0]: row[-1] for row in scored}
    assert bits_per_byte[0] < 3 and bits_per_byte[-3] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = rows(score_texts(documents(spark, [(1, "ab")]), lit(True)))
    assert row == pytest.approx((1, True, 2, 0, 0, 0.0, -32 * math.log10(2), 4, 8.0))


def test_empty_input(spark):
    assert rows(score_texts(documents(spark, []), lit(False))) == []
