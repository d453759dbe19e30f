"""Test source mixing: hand-computed targets, exact quotas, and the sampling distribution."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from stocktrace.llm.core.hypergeometric import multivariate_hypergeometric
from stocktrace.llm.mixing import MixPlan, MixConfig
from tests.llm.corpus import (
    make_edge_case_documents,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df, rows

RECIPE = MixConfig(
    (3, 1, 2), budget=1.5, whole_documents=False, block_words=10, shard_blocks=25
)


def create_documents_df(spark, docs):
    return create_df(spark, "doc_id long, text string, source string", docs)


def count_words_by_source(pairs) -> Counter:
    totals = Counter()
    for source, word_count in pairs:
        totals[source] += word_count
    return totals


def test_small_source_shortfall_is_redistributed_by_weight(spark):
    counts = {"B": 10, "a": 100, "é": 40, None: 50}
    docs = [
        (n, "w " * 10, source) for source, count in counts.items() for n in range(count)
    ]
    plan = MixPlan(create_documents_df(spark, docs), RECIPE)
    usage = rows(plan.usage())
    # Before capping, B and null would each get 1,000 of the 3,000 words. After they are capped,
    # é would get 1,200 of the remaining 1,800, which exceeds its own cap.
    targets = {"B": 200, "a": 1000, "é": 800, None: 1000}
    assert {source: target for *_, target, _, source in usage} == targets
    assert (
        count_words_by_source((source, sampled) for *_, sampled, source in usage)
        == targets
    )
    assert max(sampled for *_, sampled, _ in usage) == 20

    assignments = sorted(rows(plan.rows().select("shard", "slot", "row.source")))
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in range(12) for slot in range(25)
    ]
    assert all(
        len({source for shard, _, source in assignments if shard == n}) >= 3
        for n in range(12)
    )


def test_mixing_handles_edge_cases_and_is_deterministic(spark):
    rng = random.Random(6)
    regular_docs = [(n, "a\tb\n" * rng.randint(1, 3000)) for n in range(60)]
    docs = [
        (*doc, ["x", "y", None][(doc[0] or 0) % 3])
        for doc in regular_docs + make_edge_case_documents(100)
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, docs))
    config = replace(RECIPE, block_words=5000)
    plan = MixPlan(docs_df, config)
    usage = rows(plan.usage())
    mixed = rows(plan.rows().select("row.source", "row.text", "row.size"))

    assert to_multiset(row[:2] for row in usage) == to_multiset(
        (doc[0], len(split_words(doc[1]))) for doc in docs
    )
    assert all(0 <= sampled <= 2 * size for _, size, _, _, sampled, _ in usage)
    words_by_source = count_words_by_source(
        (source, sampled) for *_, sampled, source in usage
    )
    assert all(
        abs(words_by_source[source] - target) <= 0.5 for *_, target, _, source in usage
    )
    assert words_by_source == count_words_by_source(
        (source, len(split_words(text))) for source, text, _ in mixed
    )
    assert {extra for *_, extra in mixed} == {"extra"}
    assert to_multiset(MixPlan(docs_df.repartition(4), config).usage()) == to_multiset(
        usage
    )


def test_named_weights_and_whole_documents(spark):
    docs = [(n, "w " * 7, source) for source in "abc" for n in range(10)]
    mixed_df = MixPlan(
        create_documents_df(spark, docs), MixConfig({"a": 3, "b": 1}, budget=0.5)
    ).rows()
    # The targets are 78.75 and 26.25 words.
    assert to_multiset(mixed_df.select("row.source", "row.text")) == {
        ("a", "w " * 7): 11,
        ("b", "w " * 7): 4,
    }


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_empty_mix(spark, docs):
    plan = MixPlan(create_documents_df(spark, docs), RECIPE)
    assert rows(plan.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(docs)
    assert rows(plan.rows()) == []


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    cumulative_sizes = lit([0, 5, 5, 8, 10]).cast("array<long>")
    sample_col = multivariate_hypergeometric(
        cumulative_sizes, 4, lit(4).cast("long"), col("id")
    )
    outcomes = to_multiset(spark.range(20_000).select(sample_col))
    assert len(outcomes) == 11
    for (cumulative_counts,), count in outcomes.items():
        sample_counts = [
            end - start for start, end in zip(cumulative_counts, cumulative_counts[1:])
        ]
        expected = (
            20_000
            * math.prod(map(math.comb, (5, 0, 3, 2), sample_counts))
            / math.comb(10, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)
