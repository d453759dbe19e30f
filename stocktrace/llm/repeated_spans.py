"""Substring deduplication by compacting a De Bruijn graph of word k-mers.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is
a walk through the graph and a repeated passage is a path shared by multiple documents.

1. Split walks into short paths whose edges share a minimizer, the smallest hash of a shorter
   n-gram within the edge. Identical edges have identical minimizers, so all edges whose minimizer
   occurs in only one document can be pruned. This filters out most of the corpus.
2. If all paths for a minimizer are identical, the path is nonbranching and stays one segment.
   Split the other paths into single edges. Keep the segments that occur in multiple documents.
3. Self-join to link each segment to its predecessor if the node between them does not branch,
   i.e. every walk through one also traverses the other. Compact linked segments into unitigs.
4. Use each unitig's first occurrence as its source. Verify later occurrences against the source
   words, so a collision of the 64-bit edge hashes never removes text.

Frequent passages cost one row per occurrence: they are only counted with partial aggregates and
matched in joins that Spark can split. Window functions and collected lists are per document.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from stocktrace.llm.core.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from stocktrace.llm.core.batches import Columns, map_texts
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    keep_first_per_key,
    join_documents,
    select_keyed_texts,
)
from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.core.words import PRESERVE_CASE_TABLE, WordBatch
from stocktrace.operators.core.joins import join
from stocktrace.sources.scratch import ScratchTable

_SEGMENT_SCHEMA = "doc_id long, version long, start int, edges int, path long"
_MULTI_DOCUMENT_CONDITION = "min(doc_id) < max(doc_id)"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Text is tokenized on ASCII whitespace and compared case-sensitively. Windows are matched against
    the original input, before any removal. Returns ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` word ranges (end exclusive) and the remaining ``text``. Whitespace is preserved if
    ``keep_layout`` is set; otherwise words are joined with single spaces.

    Null texts are treated as empty. Texts shorter than the window, repeats within one text and
    repeats among rows with the same id cause no removal. Rows with a null id are passed through
    and excluded from matching. Texts are never truncated. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    texts = select_keyed_texts(docs)
    with steps_on(docs):
        unique_texts = _deduplicate_documents(texts.filter(col("doc_id").isNotNull()))
        walks = _link_repeated_segments(_find_candidate_segments(unique_texts, window))
        unitigs = ScratchTable(
            _with_source_digests(_build_unitigs(walks.rows), unique_texts, window)
        )
        repeats = (
            join(
                walks.rows.select(*DOCUMENT_KEY, "start", "path"), unitigs.rows, "path"
            )
            .filter(col("doc_id") > col("source_id"))
            .groupBy(*DOCUMENT_KEY)
            .agg(
                sort_array(collect_list(struct("start", "words", "digest"))).alias(
                    "spans"
                )
            )
        )
        spans = ScratchTable(repeats).outlive_scope()
    cleaned = map_texts(
        join_documents(texts, spans.rows, "left"),
        partial(_remove_spans, keep_layout=keep_layout),
        "doc_id long, n_words long, n_removed long, removed array<struct<start int, end int>>,"
        " text binary",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _deduplicate_documents(texts: DataFrame) -> DataFrame:
    """Deduplicate by document key. Texts are only shuffled if there are duplicate ids."""
    duplicate_ids = texts.groupBy("doc_id").count().filter(col("count") > 1)
    return (
        keep_first_per_key(texts, DOCUMENT_KEY, "version")
        if duplicate_ids.count()
        else texts
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> ScratchTable:
    """Find occurrences of nonbranching paths and single edges that multiple documents may share."""
    extract_paths = partial(_extract_minimizer_paths, window=window)
    paths = ScratchTable(
        map_texts(texts, extract_paths, f"{_SEGMENT_SCHEMA}, minimizer long")
    )
    minimizers = paths.rows.groupBy("minimizer").agg(
        expr(_MULTI_DOCUMENT_CONDITION).alias("is_shared"),
        (F.min("path") < F.max("path")).alias("branches"),
    )
    shared_paths = ScratchTable(
        join(paths.rows, minimizers.filter("is_shared"), "minimizer").drop(
            "minimizer", "is_shared"
        )
    )
    paths.discard()

    branching = _join_spans_to_texts(
        shared_paths.rows.filter("branches"), texts, "start", "edges"
    )
    edges = map_texts(
        branching, partial(_extract_single_edges, window=window), _SEGMENT_SCHEMA
    )
    nonbranching = shared_paths.rows.filter(~col("branches")).drop("branches")
    segments = ScratchTable(edges.unionByName(nonbranching))
    shared_paths.discard()
    return segments


def _link_repeated_segments(segments: ScratchTable) -> ScratchTable:
    """Return occurrences of repeated segments, each with its adjacent repeated predecessor, if any."""
    path_flags = segments.rows.groupBy("path").agg(
        expr(_MULTI_DOCUMENT_CONDITION).alias("is_repeated")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    is_adjacent = lag(col("start") + col("edges")).over(doc_window) == col("start")
    walks = ScratchTable(
        join(
            segments.rows, path_flags.filter("is_repeated"), "path", "left_semi"
        ).withColumn("previous", when(is_adjacent, lag("path").over(doc_window)))
    )
    segments.discard()
    return walks


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return each maximal nonbranching path's first segment, edge count and source position."""
    has_unique_predecessor = (F.count("previous") == F.count("*")) & (
        F.min("previous") == F.max("previous")
    )
    graph = ScratchTable(
        walks.groupBy("path").agg(
            F.min(struct(*DOCUMENT_KEY, "start", "edges")).alias("source"),
            F.count("*").alias("visits"),
            when(has_unique_predecessor, F.min("previous")).alias("previous"),
        )
    ).rows
    # A segment that always follows the same predecessor, and occurs as often, is its only successor.
    predecessors = graph.select(
        col("path").alias("previous"), "visits", lit(True).alias("continues")
    )
    has_predecessor = col("previous").isNotNull()
    linked = join(
        graph.filter(has_predecessor), predecessors, ["previous", "visits"], "left"
    ).unionByName(graph.filter(~has_predecessor), allowMissingColumns=True)
    # Linked segments always occur together, so they are also adjacent in their source document.
    source_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    return (
        linked.select("source.*", "path", "continues")
        .withColumn("unitig", count_if(col("continues").isNull()).over(source_window))
        .groupBy(*DOCUMENT_KEY, "unitig")
        .agg(
            min_by("path", "start").alias("path"),
            F.min("start").alias("start"),
            F.sum("edges").alias("edges"),
        )
    )


def _with_source_digests(
    unitigs: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    return map_texts(
        _join_spans_to_texts(unitigs, texts, "start", "edges", "path"),
        partial(_compute_source_digests, window=window),
        "path long, source_id long, words int, digest binary",
    )


def _join_spans_to_texts(
    spans: DataFrame, texts: DataFrame, *columns: str
) -> DataFrame:
    """Collect each document's spans into a ``places`` array and inner join it to the texts."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*columns)).alias("places")
    )
    return join_documents(texts, spans_by_doc)


def _places(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Flatten ``places`` into each span's document index in the batch and the requested fields."""
    spans = batch["places"]
    doc_indices = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
    return [doc_indices, *(spans.flatten().field(name).to_numpy() for name in columns)]


def _build_segment_columns(
    batch: pa.RecordBatch,
    words: WordBatch,
    window: int,
    doc_indices: np.ndarray,
    first: np.ndarray,
    edge_counts: np.ndarray,
) -> Columns:
    # A path has at most `window` edges, so its first and last edges cover all of its words.
    edge_hashes = words.gram_hashes(window)
    prefix_hashes = mix64(edge_hashes[first] + edge_counts.astype(np.uint64))
    path_hashes = mix64(
        prefix_hashes * GOLDEN_GAMMA + edge_hashes[first + edge_counts - 1]
    ).view(np.int64)
    return [
        *(batch[key].take(doc_indices) for key in DOCUMENT_KEY),
        first - words.first[doc_indices],
        edge_counts,
        path_hashes,
    ]


def _extract_minimizer_paths(batch: pa.RecordBatch, window: int) -> Columns:
    words = WordBatch(batch["text"], PRESERVE_CASE_TABLE)
    # Use n-grams long enough that common phrases rarely match, but short enough to give long paths.
    runs = words.minimum_runs(window, gram=max(2 * window // 5, 1))
    paths = _build_segment_columns(
        batch, words, window, runs.text, runs.first, runs.windows
    )
    return [*paths, runs.minimum]


def _extract_single_edges(batch: pa.RecordBatch, window: int) -> Columns:
    words = WordBatch(batch["text"], PRESERVE_CASE_TABLE)
    doc_indices, starts, edge_counts = _places(batch, "start", "edges")
    offsets = concat_ranges(words.first[doc_indices] + starts, edge_counts)
    return _build_segment_columns(
        batch,
        words,
        window,
        np.repeat(doc_indices, edge_counts),
        offsets,
        np.ones_like(offsets),
    )


def _compute_source_digests(batch: pa.RecordBatch, window: int) -> Columns:
    words = WordBatch(batch["text"], PRESERVE_CASE_TABLE)
    doc_indices, starts, edge_counts, path_hashes = _places(
        batch, "start", "edges", "path"
    )
    lengths = edge_counts + window - 1
    digests = list(
        map(partial(_hash_span, words), words.first[doc_indices] + starts, lengths)
    )
    return [path_hashes, batch["doc_id"].take(doc_indices), lengths, digests]


def _hash_span(words: WordBatch, first: int, count: int) -> bytes:
    return hashlib.sha256(words.span(first, count)).digest()[:16]


def _merge_verified_spans(
    words: WordBatch, doc_index: int, spans: list[dict]
) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or touch, skipping any that do not match the source digest."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        start = span["start"]
        end = min(span["start"] + span["words"], int(words.counts[doc_index]))
        if (
            _hash_span(words, words.first[doc_index] + start, end - start)
            != span["digest"]
        ):
            continue
        if merged and start <= merged[-1][1]:
            start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end))
    return merged


def _remove_spans(batch: pa.RecordBatch, keep_layout: bool) -> Columns:
    words = WordBatch(batch["text"], PRESERVE_CASE_TABLE)
    removed_by_doc, cleaned_texts = [], []
    for doc_index, spans in enumerate(batch["spans"].to_pylist()):
        removed_spans = _merge_verified_spans(words, doc_index, spans or [])
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span),
            words.counts[doc_index],
        ]
        retained_spans = [
            (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
        ]
        if keep_layout:
            parts = retained_spans if removed_spans else [bounds]
            cleaned_texts.append(
                b"".join(words.source_span(doc_index, *part) for part in parts)
            )
        else:
            parts = (
                words.span(words.first[doc_index] + start, end - start)
                for start, end in retained_spans
            )
            cleaned_texts.append(b"".join(parts)[:-1])
        removed_by_doc.append(removed_spans)
    n_removed = [
        sum(end - start for start, end in removed_spans)
        for removed_spans in removed_by_doc
    ]
    return [batch["doc_id"], words.counts, n_removed, removed_by_doc, cleaned_texts]
