"""Test the quality classifier's accuracy on held-out labels."""

import random

import numpy as np
import pytest

from stocktrace.llm.core.network import fit_network, fit_temperature
from stocktrace.llm.quality import fit_quality_classifier
from stocktrace.llm.word_vectors import learn_word_vectors
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df, rows

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: [word.upper() + "?!" for word in words],
    lambda words: [f"<{len(word)}>" for word in words],
    sorted,
]


def labels(spark, values):
    return create_df(spark, "doc_id long, quality int", values)


def test_held_out_accuracy_and_edge_cases(spark):
    rng = random.Random(12)
    quality = {doc_id: int(rng.random() < 0.7) for doc_id in range(600)}
    docs = []
    for doc_id, is_good in quality.items():
        words = generate_words(rng, rng.randint(60, 200))
        docs.append(
            (
                doc_id,
                " ".join(words if is_good else rng.choice(TEXT_CORRUPTIONS)(words)),
            )
        )
    docs += make_edge_case_documents(1000)
    train_labels = [
        *list(quality.items())[:400],
        (0, quality[0]),
        (1, None),
        (None, 1),
        (5000, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, docs))

    classifier = fit_quality_classifier(
        docs_df, labels(spark, train_labels), max_examples=350
    )
    scores = rows(classifier.score(docs_df).drop("version"))
    assert to_multiset((n,) for n, _ in scores) == to_multiset((n,) for n, _ in docs)
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[1000] == scores_by_id[1001] == scores_by_id[1002]
    assert (
        np.mean([(scores_by_id[n] >= 0.5) == quality[n] for n in range(400, 600)])
        >= 0.97
    )

    accepted_df = classifier.drop_rejected(docs_df).select("doc_id", "score")
    assert to_multiset(accepted_df) == to_multiset(
        (n, "extra") for n, score in scores if score >= 0.5
    )


def test_word_vectors_do_not_depend_on_partitioning(spark):
    rng = random.Random(13)
    docs_df = documents(
        spark, [(doc_id, " ".join(generate_words(rng, 30))) for doc_id in range(50)]
    )
    assert (
        learn_word_vectors(docs_df.coalesce(1))
        == learn_word_vectors(docs_df.repartition(4))
    ).all()


@pytest.mark.parametrize("docs", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_training_examples(spark, docs):
    docs_df = documents(spark, docs)
    scores_df = fit_quality_classifier(docs_df, labels(spark, [(2, 0)])).score(docs_df)
    assert rows(scores_df.select("score")) == [(0.5,)] * len(docs)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(14).standard_normal((1500, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(float)
    predicted = (
        fit_network(features[:1000], targets[:1000]).probabilities(features[1000:])
        >= 0.5
    )
    assert (predicted == targets[1000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = 2 * rng.standard_normal(20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.06)
