"""Text scoring with a context-tree weighting model of the corpus and a unigram baseline.

Both models grow with the corpus, so neither is collected or broadcast. Instead, documents are
hash-partitioned into blocks. Each block emits its distinct words and byte n-grams with their
training counts, Spark aggregates and weights them, and the results are joined back to the block.
A word that occurs in every document therefore costs one row per block, and each task holds only
one block's model entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, pmod

from stocktrace.llm.context_tree import SUPPORTED_DEPTHS, compute_code_lengths
from stocktrace.llm.core.arrays import sum_segments, concat_ranges, find_run_starts
from stocktrace.llm.core.batches import Columns, map_partitions, slice_text_batches
from stocktrace.llm.core.documents import select_keyed_texts
from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.core.words import LOWERCASE_TABLE, WordBatch
from stocktrace.operators.core.joins import union_all
from stocktrace.sources.scratch import ScratchTable

# End-of-text marker, also used to pad a text's initial context. This byte never occurs in a word.
END = ord("\n")

_SLICE_BYTES = 2 << 20
_MAX_PENDING_ENTRIES = 1_000_000
_ENTRY_COLUMNS = ["word", "count", "gram", "bits"]


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = 24 << 20
) -> DataFrame:
    """Score every text with models trained on all rows that are not ``held_out``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's tokens are its words plus
    an end-of-text marker. The result has ``doc_id``, ``held_out`` and:

    - ``score``, the log10 probability of the space-terminated words and the end marker under
      context-tree weighting with ``depth`` bytes of context; ``n_bytes`` and ``bits_per_byte``.
    - ``base_score``, the log10 probability of the tokens under a unigram model with add-one
      smoothing and a single unknown token; ``n_tokens``, ``n_known`` and ``train_tokens``.

    A null text is treated as empty and has only the end marker. Texts are never truncated. Each
    row is counted and scored separately, regardless of its id. A null ``held_out`` is treated as
    false. With no training rows, each byte costs 8 bits. Empty input returns no rows.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"The depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]} bytes, not {depth}"
        )
    texts = select_keyed_texts(docs, held_out=coalesce(held_out, lit(False)))
    text_bytes = coalesce(octet_length("text"), lit(0)) + 1
    total_bytes, n_train_texts = texts.agg(
        F.sum(text_bytes), count_if(~col("held_out"))
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
    with_block = texts.withColumn(
        "block", pmod("version", lit(n_blocks)).cast("int")
    ).drop("version")

    with steps_on(docs):
        block_counts = ScratchTable(
            map_partitions(
                with_block.repartitionById(n_blocks, "block"),
                partial(_count_block, depth=depth),
                "block int, word binary, gram long, count long",
            )
        ).rows
        words, ngrams = (
            _sum_counts_by_key(block_counts, key) for key in ("word", "gram")
        )
        word_counts = ScratchTable(
            words, tokens=F.sum("count"), known=count_if(col("count") > 0)
        )
        code_lengths = ScratchTable(compute_code_lengths(ngrams, depth)).rows
        word_entries = block_counts.select("block", "word").join(
            word_counts.rows, "word"
        )
        ngram_entries = block_counts.select("block", "gram").join(code_lengths, "gram")
        entries = ScratchTable(union_all([word_entries, ngram_entries])).outlive_scope()

    train_tokens = (word_counts.measures["tokens"] or 0) + n_train_texts
    vocabulary_size = word_counts.measures["known"] + bool(n_train_texts) + 1
    scored = map_partitions(
        union_all([entries.rows, with_block])
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions(col("held_out").isNotNull())
        .drop("block"),
        partial(_score_block, depth=depth),
        "doc_id long, held_out boolean, n_words long, known_words long, log_counts double,"
        " n_bytes long, bits double",
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + math.log10(n_train_texts + 1)
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known_words") + int(n_train_texts > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocabulary_size)).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _sum_counts_by_key(block_counts: DataFrame, key: str) -> DataFrame:
    return (
        block_counts.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )


def _extract_ngrams(words: WordBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each text byte or end marker, and the n-gram count per text."""
    ends = words.bounds[words.first[1:]]
    delimited = np.insert(words.data, np.repeat(ends, depth), END)
    padded = np.concatenate([np.full(7, END, np.uint8), delimited])
    ngrams = np.ndarray(len(delimited), ">i8", padded, strides=1) & (
        256 ** (depth + 1) - 1
    )
    # The first marker after a text terminates it. The rest only pad the next text's context.
    padding_indices = concat_ranges(
        ends + depth * np.arange(len(ends)) + 1, np.full(len(ends), depth - 1)
    )
    return np.delete(ngrams, padding_indices), np.diff(ends, prepend=0) + 1


class _CountAccumulator:
    """Accumulates counts by key, compacting the buffer when too many entries are pending."""

    def __init__(self):
        self._parts: list[pa.Table] = []

    def add(self, keys: pa.Array | np.ndarray, counts: np.ndarray) -> None:
        self._parts.append(pa.table({"key": keys, "count": counts}))
        if sum(map(len, self._parts[1:])) > _MAX_PENDING_ENTRIES:
            self._parts = [self.sums()]

    def sums(self) -> pa.Table:
        grouped = pa.concat_tables(self._parts).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )


def _count_block(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    block = None
    word_counter = _CountAccumulator()
    ngram_counter = _CountAccumulator()
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        block = batch["block"][0]
        held_out = batch["held_out"]
        for weight, mask in enumerate([held_out, pc.invert(held_out)]):
            if not mask.true_count:
                continue
            words = WordBatch(batch["text"].filter(mask), LOWERCASE_TABLE)
            distinct_words, counts = pc.value_counts(words.as_array()).flatten()
            word_counter.add(distinct_words, weight * counts.to_numpy())
            ngrams = np.sort(_extract_ngrams(words, depth)[0])
            starts = find_run_starts(ngrams)
            ngram_counter.add(
                ngrams[starts], weight * np.diff(starts, append=len(ngrams))
            )
    if block is None:
        return
    for counter in (word_counter, ngram_counter):
        for sums in counter.sums().to_batches(1 << 16):
            keys, nulls = sums["key"], pa.nulls(len(sums))
            word, ngram = (keys, nulls) if counter is word_counter else (nulls, keys)
            yield [pa.repeat(block, len(sums)), word, ngram, sums["count"]]


def _score_block(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    """Load a block's model entries, which are sorted first, then stream and score its texts."""
    entry_batches = []
    for batch in batches:
        entry_batches.append(
            batch.slice(0, batch["held_out"].null_count).select(_ENTRY_COLUMNS)
        )
        if len(first_texts := batch.slice(len(entry_batches[-1]))):
            break
    else:
        return
    entries = pa.Table.from_batches(entry_batches)
    vocabulary, model = (
        entries.filter(entries[key].is_valid()) for key in ("word", "gram")
    )
    known_words = vocabulary["word"].combine_chunks()
    word_counts = vocabulary["count"].to_numpy()
    ngram_index = pd.Index(model["gram"].to_numpy())
    bits = model["bits"].to_numpy()
    del entry_batches, entries

    for batch in slice_text_batches(chain([first_texts], batches), 2 * _SLICE_BYTES):
        words = WordBatch(batch["text"], LOWERCASE_TABLE)
        counts = word_counts[pc.index_in(words.as_array(), known_words).to_numpy()]
        ngrams, n_bytes = _extract_ngrams(words, depth)
        yield [
            batch["doc_id"],
            batch["held_out"],
            words.counts,
            sum_segments(counts > 0, words.counts),
            sum_segments(np.log10(counts + 1), words.counts),
            n_bytes,
            sum_segments(bits[ngram_index.get_indexer(ngrams)], n_bytes),
        ]
