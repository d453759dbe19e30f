"""Test winnowing-based decontamination against a brute-force search for benchmark windows."""

import random
import re
from collections import defaultdict

from stocktrace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df, rows


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def find_contamination_brute_force(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    window_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            window_index[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, window_index)):
            for start in range(len(words) - size + 1):
                if item_ids := window_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_ids))
        )


def test_finds_all_benchmark_window_occurrences(spark):
    rng = random.Random(5)
    passages = [
        generate_words(rng, length)
        for length in (3, 6, 9, 10, 11, 25, 40, 40, 60, 60, 60, 90)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[5],
        (100, items[9][1]),
        (20, "One!"),
        (21, "la " * 12),
        (22, None),
        (23, "?!"),
    ]
    items += [(None, "two words")]
    docs = make_edge_case_documents(1000) + [
        (None, items[8][1]),
        *[(999, items[6][1])] * 2,
    ]
    for doc_id in range(300):
        words = generate_words(rng, rng.randrange(8))
        for passage in rng.choices(passages, k=rng.randrange(3)):
            start = rng.randrange(max(len(passage) - 9, 1))
            words += passage[start : start + rng.randint(8, 14)]
            words += generate_words(rng, rng.randrange(3))
        text = rng.choice([" ", ", ", "-", "\n"]).join(words)
        docs.append((doc_id, text.title() if doc_id % 4 == 0 else text))

    input_dfs = documents(spark, docs), benchmark(spark, items)
    result_df = find_contamination(*map(with_clashing_columns, input_dfs))
    assert to_multiset(result_df.drop("version")) == to_multiset(
        find_contamination_brute_force(docs, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = [(1, "a b c"), (1, "clean"), (None, "A, b; c"), (None, None), (2, "a b")]
    docs_df = documents(spark, docs)
    clean_df = drop_contaminated(
        with_clashing_columns(docs_df), benchmark(spark, [(7, "a b c")])
    )
    assert to_multiset(clean_df.select("doc_id", "text", "version")) == to_multiset(
        [(1, "clean", "extra"), (None, None, "extra"), (2, "a b", "extra")]
    )


def test_empty_inputs(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result_df.drop("version")) == [(1, 2, (), ())]
    assert (
        rows(find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
