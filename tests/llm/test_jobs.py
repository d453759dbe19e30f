"""Test the corpus jobs and pipeline on the shared datasets and on edge cases."""

import html
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stocktrace.llm import jobs
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    rows,
    run_sql,
    get_reference_sql,
)


def table(data_dir, query):
    return rows(run_sql(query, data_dir))


@pytest.mark.parametrize(
    "job",
    [jobs.substring_dedup, jobs.benchmark_contamination, jobs.minhash_near_dedup],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), get_reference_sql(job), medium_dir)


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    labels = dict(table(medium_dir, "SELECT doc_id, quality FROM labels"))
    scored = rows(jobs.quality_scores(spark, medium_dir))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, is_held_out, *_ in scored
    )
    correct = [
        labels[n] == predicted
        for n, is_held_out, _, predicted in scored
        if is_held_out and n in labels
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (n, extract_article(page)) for n, _, page in table(medium_dir, "FROM pages")
    ]
    assert to_multiset(
        jobs.page_texts(spark, medium_dir).select("page_id", "text")
    ) == to_multiset(expected)


def test_shards_are_balanced_and_contain_all_documents(spark, small_dir):
    shards_df = jobs.shuffled_shards(spark, small_dir)
    texts = table(small_dir, "SELECT doc_id, encode(text) FROM documents")
    assert to_multiset(shards_df.select("doc_id", "size", "text_crc32")) == to_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    counts = to_multiset(shards_df.select("shard"))
    assert (
        len(counts) == jobs.NUM_SHARDS
        and max(counts.values()) - min(counts.values()) <= 1
    )


def write_corpus(spark, data_dir, docs, labels, items) -> str:
    tables = {
        "documents": create_df(spark, "doc_id long, text string, source string", docs),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(18)
    clean = [" ".join(generate_words(rng, 100)) for _ in range(60)]
    benchmark_text = " ".join(generate_words(rng, 20))
    low_quality = [
        " ".join(f"{word.upper()}?!" for word in generate_words(rng, 100))
        for _ in range(20)
    ]
    duplicates = [clean[0], clean[1] + " indeed"]
    contaminated = " ".join([*generate_words(rng, 80), benchmark_text])
    docs = [
        (n, text, "web")
        for n, text in enumerate([*clean, *low_quality, *duplicates, contaminated])
    ]
    docs += [docs[2], *((*doc, None) for doc in make_edge_case_documents(1000))]
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)]

    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, [(1, benchmark_text)])
    )
    output_rows = rows(
        result_df.select("doc_id", "text", "source", "size", "shard", "slot")
    )
    doc_counts = Counter(
        (doc_id, text) for doc_id, text, source, *_ in output_rows if source == "web"
    )
    assert set(doc_counts) == set(enumerate(clean)) and max(doc_counts.values()) == 2
    assert {row[3] for row in output_rows} == {"extra"}
    assert len({row[4:] for row in output_rows}) == len(output_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )
