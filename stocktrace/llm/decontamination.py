"""Detect benchmark contamination in training documents by winnowing.

Each window of words is fingerprinted by the smallest hash of its k-grams, as in Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting". Adjacent windows
usually share a fingerprint, so a text has about a third as many fingerprints as words. A window
that occurs in two texts is guaranteed to have the same fingerprint in both.

Document fingerprints are joined with benchmark fingerprints, and each hit is expanded to its
windows, which are checked for an exact match. A fixed-size Bloom filter discards nearly all
non-matching fingerprints before they become rows. The texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    split,
)

from stocktrace.llm.core.arrays import concat_ranges
from stocktrace.llm.core.batches import Columns, to_struct_list_array, map_texts
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    join_documents,
    select_keyed_texts,
    exclude_documents,
)
from stocktrace.llm.core.words import LOWERCASE_ALNUM_TABLE, MinimizerRuns, WordBatch
from stocktrace.operators.core.joins import join, semi_join
from stocktrace.sources.scratch import ScratchTable

# The Bloom filter is 8 MiB regardless of benchmark size. It is probed with two bit fields per hash.
_FILTER_BITS = 26
_PROBE_SHIFTS = (0, _FILTER_BITS)
_PROBE_MASK = (1 << _FILTER_BITS) - 1


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in the documents.

    A shorter item is treated as a single window. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Returns the document key, ``n_words``, the positions
    of all matched words as ``hit_words``, and the matched item ids as sorted strings in ``items``.

    Null and empty texts have no words in either input. Texts are never truncated. Duplicate rows
    get the same result; each distinct text with a null or duplicate id gets its own. Benchmark
    items are deduplicated, and an item with a null id adds to ``hit_words`` but not to ``items``.
    An empty benchmark matches nothing, and an empty ``docs_df`` returns no rows.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    benchmark_windows = ScratchTable(
        map_texts(
            items_df,
            partial(_extract_benchmark_windows, window=window),
            "item_id string, size int, fingerprint long, words binary",
        ).distinct(),
        sizes=collect_set("size"),
    )
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows.rows)
    )
    scanned_df = ScratchTable(
        map_texts(
            select_keyed_texts(docs_df),
            partial(
                _find_candidates,
                sizes=sorted({window, *benchmark_windows.measures["sizes"]}),
                known=bloom_filter,
            ),
            "doc_id long, version long, n_words long,"
            " suspects array<struct<fingerprint long, size int, start int, context binary>>",
        )
    ).rows

    candidates_df = scanned_df.select(*DOCUMENT_KEY, inline("suspects"))
    expanded_df = _expand_hits_to_windows(
        semi_join(candidates_df, benchmark_windows.rows, "fingerprint")
    )
    positions = sequence("start", col("start") + col("size") - 1)
    matches_df = (
        join(expanded_df, benchmark_windows.rows, ["fingerprint", "size", "words"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_set(positions)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    return join_documents(scanned_df.drop("suspects"), matches_df, "left").select(
        *DOCUMENT_KEY,
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "items")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, keeping all columns."""
    hits_df = find_contamination(docs_df, benchmark_df, window).filter(
        F.size("hit_words") > 0
    )
    contaminated_keys = ScratchTable(hits_df.select(*DOCUMENT_KEY).distinct())
    return exclude_documents(docs_df, contaminated_keys.broadcast_if_few())


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    probes = (
        shiftright("fingerprint", shift).bitwiseAND(_PROBE_MASK)
        for shift in _PROBE_SHIFTS
    )
    cells = (
        windows_df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << _FILTER_BITS >> 6, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(fingerprints: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the fingerprints that pass the Bloom filter."""
    indices = np.arange(len(fingerprints))
    for shift in _PROBE_SHIFTS:
        bit = (fingerprints[indices] >> shift) & _PROBE_MASK
        indices = indices[(bitset[bit >> 6] >> (bit & 63)) & 1 == 1]
    return indices


def _winnow(words: WordBatch, window: int) -> MinimizerRuns:
    return words.minimum_runs(window, gram=math.ceil(0.6 * window))


def _extract_benchmark_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words = WordBatch(batch["text"], LOWERCASE_ALNUM_TABLE)
    window_sizes = np.minimum(words.counts, window)
    chunks = []
    for size in {window, *window_sizes.tolist()} - {0}:
        runs = _winnow(words, size)
        counts = np.where(window_sizes[runs.text] == size, runs.windows, 0)
        window_columns = np.repeat([runs.text, runs.minimum], counts, axis=1)
        chunks.append([*window_columns, concat_ranges(runs.first, counts)])
    item_indices, fingerprints, first_words = np.concatenate(chunks, axis=1)
    window_texts = list(map(words.span, first_words, window_sizes[item_indices]))
    return [
        batch["item_id"].take(item_indices),
        window_sizes[item_indices],
        fingerprints,
        window_texts,
    ]


def _find_candidates(
    batch: pa.RecordBatch, sizes: list[int], known: Broadcast
) -> Columns:
    """Return each document's fingerprints that pass the Bloom filter, with their windows' text."""
    words = WordBatch(batch["text"], LOWERCASE_ALNUM_TABLE)
    chunks = []
    for size in sizes:
        runs = _winnow(words, size)
        hit_indices = _probe_bloom_filter(runs.minimum, known.value)
        chunks.append(
            [*(column[hit_indices] for column in runs), np.full(len(hit_indices), size)]
        )
    columns = np.concatenate(chunks, axis=1)
    fingerprints, text_indices, first_words, num_windows, size = columns[
        :, np.argsort(columns[1])
    ]
    candidates = to_struct_list_array(
        np.searchsorted(text_indices, np.arange(len(batch) + 1)),
        fingerprint=fingerprints,
        size=size,
        start=first_words - words.first[text_indices],
        context=pa.array(
            map(words.span, first_words, num_windows + size - 1), pa.binary()
        ),
    )
    return [*(batch[key] for key in DOCUMENT_KEY), words.counts, candidates]


def _expand_hits_to_windows(hits_df: DataFrame) -> DataFrame:
    """Explode each hit into one row per window that its fingerprint represents."""
    context = split(rtrim(col("context").cast("string")), " ")
    offsets = sequence(lit(0), F.size("context") - col("size"))
    window_text = array_join(F.slice("context", col("offset") + 1, "size"), " ")
    return (
        hits_df.withColumn("context", context)
        .withColumn("offset", explode(offsets))
        .select(
            *DOCUMENT_KEY,
            "fingerprint",
            "size",
            (col("start") + col("offset")).alias("start"),
            concat(window_text, lit(" ")).cast("binary").alias("words"),
        )
    )
