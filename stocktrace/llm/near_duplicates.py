"""Near-duplicate document detection using bottom-k MinHash sketches.

A single hash function maps a document's shingles to 64-bit values. The k smallest form its sketch.

1. Collapse all documents with identical shingle sets into one vertex.
2. Build an inverted index from sketch values to vertices, with prefix filtering. Similar sketches
   must share one of their rarest values, so each vertex is indexed only under those. This stops
   boilerplate from pairing unrelated documents without losing any pair with enough overlap.
3. Compare the members of each posting list with one pivot member. This connects a duplicate group
   of any size at linear cost. Lists that end up within one component need no further work.
4. Prune lists that are still long by dropping members with too many exclusive shingles to meet the
   threshold. This bound is exact. The member with the lowest exclusive ratio is the second pivot.
5. Merge heavily overlapping lists and compare all remaining pairs in tiles, skipping members that
   are already connected.

Each comparison estimates similarity from the union of two sketches, then verifies the surviving
candidates on their full shingle sets. Tasks return a spanning forest of the edges they find.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stocktrace.llm.core.arrays import (
    lengths_to_offsets,
    find_run_starts,
    build_spanning_forest,
)
from stocktrace.llm.core.batches import Columns, map_partitions, map_texts
from stocktrace.llm.core.documents import (
    DOCUMENT_KEY,
    keep_first_per_key,
    join_documents,
    select_keyed_rows,
    select_keyed_texts,
    row_hash,
    exclude_documents,
)
from stocktrace.llm.core.forests import find_forest_roots
from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.core.tiles import partition_by_tile, iter_tile_batches, assign_tiles
from stocktrace.llm.core.words import LOWERCASE_TABLE, WordBatch
from stocktrace.operators.core.joins import join
from stocktrace.sources.scratch import ScratchTable, materialize

# Target documents per tile block. Blocks hold fewer when documents exceed _SHINGLES_PER_DOCUMENT.
_BLOCK_DOCUMENTS = 256
_SHINGLES_PER_DOCUMENT = 4096
_MAX_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection."""

    percent: int = 80
    """Minimum Jaccard similarity between two shingle sets, as a percentage."""
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6
    """Maximum false negative rate of the sketch filter for a pair exactly at ``percent``."""

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(f"Not a usable definition of near-duplicates: {self}")

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of shared values required per ``sketch_size`` values of a union sketch."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are directly or transitively similar.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Returns the document key,
    ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` (whether the
    document has that id).

    A text shorter than a shingle counts as one shingle. Null and empty texts have no shingles and
    match nothing. Texts are never truncated. Duplicate rows get the same result, and different
    texts with the same id are treated as separate documents. Null ids sort last. Empty input
    returns no rows.
    """
    return _assign_duplicate_groups(docs, similarity).rows.select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("keeper.doc_id").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by hash.
    """
    doc_counts = (
        _assign_duplicate_groups(docs, similarity)
        .rows.groupBy(*DOCUMENT_KEY, "keeper")
        .count()
    )
    is_canonical = col("keeper") == _dedup_sort_key()
    duplicates = ScratchTable(
        doc_counts.filter(~is_canonical | (col("count") > 1)).select(
            *DOCUMENT_KEY, is_canonical.alias("is_keeper")
        ),
        keepers=count_if("is_keeper"),
    )
    unique_docs = exclude_documents(docs, duplicates.broadcast_if_few())
    if not duplicates.measures["keepers"]:
        return unique_docs
    canonical_keys = duplicates.broadcast_if_few().filter("is_keeper")
    canonical_rows = join_documents(
        select_keyed_rows(docs, order=row_hash(docs)), canonical_keys, "left_semi"
    )
    return unique_docs.union(
        keep_first_per_key(canonical_rows, DOCUMENT_KEY, "order").select("row.*")
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Return each row's document key, ``n_shingles`` and its group's canonical document."""
    texts = select_keyed_texts(docs)
    with steps_on(docs):
        doc_sketches = ScratchTable(
            map_texts(
                texts,
                partial(_compute_sketches, similarity=similarity),
                "doc_id long, version long, n_shingles long, content binary, sketch array<long>",
            ).withColumn("row_no", monotonically_increasing_id())
        ).rows
        has_words = col("n_shingles") > 0
        first_doc = F.min(
            struct(_dedup_sort_key().alias("keeper"), col("row_no").alias("vertex"))
        )
        vertices = ScratchTable(
            doc_sketches.filter(has_words)
            .groupBy("content", "n_shingles")
            .agg(first_doc.alias("first"))
            .select("content", "n_shingles", "first.*")
        )
        vertex_sketches = doc_sketches.select(
            col("row_no").alias("vertex"), "sketch"
        ).join(vertices.broadcast_if_few().select("vertex"), "vertex", "left_semi")
        postings = _build_inverted_index(vertex_sketches, similarity)
        groups = vertices.rows
        if postings.count:
            shingle_sets = _build_candidate_shingle_sets(
                texts, vertices.rows, postings.rows, similarity
            )
            groups = _with_component(
                groups,
                _find_connected_components(postings.rows, shingle_sets, similarity),
            )
            canonical_docs = groups.groupBy("component").agg(
                F.min("keeper").alias("keeper")
            )
            groups = join(groups.drop("keeper"), canonical_docs, "component")

        columns = [*DOCUMENT_KEY, "n_shingles", "keeper"]
        grouped_docs = join(
            doc_sketches.filter(has_words),
            groups.select("content", "keeper"),
            "content",
        )
        empty_docs = doc_sketches.filter(~has_words).withColumn(
            "keeper", _dedup_sort_key()
        )
        return ScratchTable(
            grouped_docs.select(columns).union(empty_docs.select(columns))
        ).outlive_scope()


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Build (``bucket``, ``vertex``) postings for shared sketch values, using prefix filtering.

    Two sketches with n values in common still share the rarest of them after each drops its
    n - 1 most frequent values.
    """
    min_overlap = ceil(
        F.size("sketch") * similarity.least_overlap / similarity.sketch_size
    )
    postings = sketches.select(
        "vertex", min_overlap.cast("int").alias("needed"), "sketch"
    ).select("vertex", "needed", explode("sketch").alias("bucket"))
    shared_buckets = postings.groupBy("bucket").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("vertex").orderBy(desc("count"), "bucket")
    return ScratchTable(
        join(postings, shared_buckets, "bucket")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("needed"))
        .select("bucket", "vertex")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame,
    vertices: DataFrame,
    lists: DataFrame,
    similarity: SimilarityConfig,
) -> ScratchTable:
    """Compute each indexed vertex's packed ``shingles`` and its ``load`` for block sizing."""
    candidates = vertices.join(lists.select("vertex").distinct(), "vertex")
    candidate_keys = ScratchTable(
        candidates.select("vertex", "keeper.doc_id", "keeper.version")
    )

    def pack_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = _compute_shingle_sets(batch["text"], similarity.shingle_words)
        loads = np.maximum(_get_set_sizes(shingle_sets), _SHINGLES_PER_DOCUMENT)
        return [
            batch["vertex"],
            loads,
            [shingles.tobytes() for shingles in shingle_sets],
        ]

    candidate_texts = join_documents(texts, candidate_keys.broadcast_if_few()).select(
        "vertex", "text"
    )
    unique_texts = keep_first_per_key(candidate_texts, ("vertex",), "vertex")
    return ScratchTable(
        map_texts(
            unique_texts, pack_shingles, "vertex long, load long, shingles binary"
        )
    )


def _find_connected_components(
    lists: DataFrame, candidates: ScratchTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of each ``vertex`` directly or transitively linked to a smaller one."""

    def merge_components(
        roots: DataFrame, tiles: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        return find_forest_roots(
            roots.union(_find_similarity_edges(tiles, shingle_sets, similarity))
        )

    def exclude_pivots(members: DataFrame) -> DataFrame:
        return members.filter(col("vertex") != col("pivot.vertex")).select(
            "bucket", "vertex"
        )

    shingle_sets = candidates.rows
    singletons = lists.withColumns({"component": col("vertex"), "excess": lit(0.0)})
    members = _with_pivots(singletons, similarity)
    empty_roots = members.select("vertex", col("vertex").alias("root")).limit(0)
    roots = merge_components(
        empty_roots, _build_pivot_tiles(members, shingle_sets), shingle_sets
    )
    unresolved = _find_unresolved_members(
        _with_component(exclude_pivots(members), roots)
    )

    if unresolved.measures["in_long_lists"]:
        short_lists = unresolved.rows.filter(~col("is_long")).select("bucket", "vertex")
        long_lists = unresolved.rows.filter("is_long")
        member_sets = materialize(
            long_lists.select("vertex", "component")
            .distinct()
            .join(shingle_sets, "vertex")
        )
        members = _with_pivots(
            _with_exclusive_shingle_ratio(long_lists, member_sets), similarity
        )
        roots = merge_components(
            roots, _build_pivot_tiles(members, member_sets), member_sets
        )
        unresolved = _find_unresolved_members(
            _with_component(short_lists.union(exclude_pivots(members)), roots)
        )
    return (
        merge_components(
            roots,
            _build_posting_list_tiles(unresolved.rows, shingle_sets),
            shingle_sets,
        )
        if unresolved.count
        else roots
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = join(rows, roots, "vertex", "left")
    return labelled.withColumn("component", coalesce("root", "vertex")).drop("root")


def _with_exclusive_shingle_ratio(
    members: DataFrame, member_sets: DataFrame
) -> DataFrame:
    """Add ``excess``, each member's ratio of component-exclusive shingles to shared shingles.

    For members a and b in different components, the Jaccard similarity is at most
    ``1 / (1 + excess_a + excess_b)``.
    """
    schema = "hash long, is_shared boolean, vertex long, component long, size long"
    shingles = map_partitions(member_sets, _aggregate_shingle_owners, schema)
    is_shared = bool_or("is_shared") | (F.min("component") < F.max("component"))
    exclusive_hashes = (
        shingles.groupBy("hash").agg((~is_shared).alias("is_own")).filter("is_own")
    )
    n_exclusive = count("*")
    ratios = (
        join(shingles, exclusive_hashes, "hash")
        .groupBy("vertex")
        .agg(
            coalesce(
                try_divide(n_exclusive, F.max("size") - n_exclusive), lit(math.inf)
            ).alias("excess")
        )
    )
    return members.join(materialize(ratios), "vertex", "left").fillna(0.0, "excess")


def _with_pivots(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each list's lowest-excess member as ``pivot`` and prune by the similarity upper bound.

    Posting lists with the same members select the same pivot, which saves comparisons.
    """
    sort_key = struct("excess", xxhash64("vertex").alias("draw"), "vertex", "component")
    pivots = members.groupBy("bucket").agg(F.min(sort_key).alias("pivot"))
    max_excess = 100 / similarity.percent - 1 + _ROUNDING_TOLERANCE
    return ScratchTable(
        join(members, pivots, "bucket")
        .filter(col("excess") + col("pivot.excess") <= max_excess)
        .select("bucket", "vertex", "component", "pivot")
    ).rows


def _build_pivot_tiles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot (block -1) with the other members of all its lists."""
    candidates = members.filter(col("component") != col("pivot.component"))
    pairs = candidates.select(col("pivot.vertex").alias("bucket"), "vertex").distinct()
    weighted_pairs = join(pairs, shingle_sets.select("vertex", "load"), "vertex")
    block_counts = weighted_pairs.groupBy("bucket").agg(
        _required_block_count(F.sum("load")).alias("blocks")
    )
    block = pmod(xxhash64("vertex"), "blocks")
    non_pivots = join(weighted_pairs, block_counts, "bucket").select(
        "bucket", "vertex", block.alias("block"), block.alias("high")
    )
    pivots = block_counts.select(
        "bucket", "bucket", lit(-1), explode(sequence(lit(0), col("blocks") - 1))
    )
    return non_pivots.union(pivots).withColumns(
        {
            "low": lit(-1),
            "component": col("vertex"),
            "earlier": array().cast("array<long>"),
        }
    )


def _find_unresolved_members(members: DataFrame) -> ScratchTable:
    """Return the members of posting lists that span components, with each list's ``family``.

    ``family`` is the MinHash of the list's members, so overlapping lists are likely to share it.
    ``is_long`` marks lists with more than one block of members outside their largest component.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.min(xxhash64("vertex")).alias("family")
    )
    list_stats = component_stats.groupBy("bucket").agg(
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.min("family").alias("family"),
    )
    n_outside_largest = col("outsiders")
    unresolved = list_stats.filter(n_outside_largest > 0).withColumn(
        "is_long", n_outside_largest > _BLOCK_DOCUMENTS
    )
    return ScratchTable(
        join(members, unresolved, "bucket"), in_long_lists=count_if("is_long")
    )


def _build_posting_list_tiles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a ``family``, except pairs within its largest component.

    ``earlier`` lists a member's families that sort before the current one. Pairs that share an
    earlier family are compared there and can be skipped.
    """
    vertex_window = Window.partitionBy("vertex").orderBy("bucket")
    preceding_window = vertex_window.rowsBetween(Window.unboundedPreceding, -1)
    weighted_members = ScratchTable(
        members.select(col("family").alias("bucket"), "vertex", "component")
        .repartition("vertex")
        .distinct()
        .withColumn("earlier", collect_list("bucket").over(preceding_window))
        .join(shingle_sets.select("vertex", "load"), "vertex")
    ).rows
    block_counts = (
        weighted_members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            _required_block_count(F.sum("load") - F.max("load")).alias("open_blocks"),
            _required_block_count(F.max("load")).alias("settled_blocks"),
        )
    )
    in_largest = col("component") == col("largest")
    vertex_hash = xxhash64("vertex")
    unresolved_blocks = col("open_blocks")
    block = when(in_largest, unresolved_blocks + pmod(vertex_hash, "settled_blocks"))
    blocked_members = join(weighted_members, block_counts, "bucket").withColumn(
        "block", block.otherwise(pmod(vertex_hash, unresolved_blocks))
    )
    blocks_to_compare = unresolved_blocks + when(in_largest, 0).otherwise(
        col("settled_blocks")
    )
    return assign_tiles(blocked_members, lit(0), blocks_to_compare - 1)


def _required_block_count(load: Column) -> Column:
    return ceil(load / (_BLOCK_DOCUMENTS * _SHINGLES_PER_DOCUMENT))


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles_with_shingles = join(
        tiles, shingle_sets.select("vertex", "shingles"), "vertex"
    )
    return map_partitions(
        partition_by_tile(
            tiles_with_shingles, "vertex", "component", "earlier", "shingles"
        ),
        partial(_compare_tiles, similarity=similarity),
        "vertex long, root long",
    )


def _compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = WordBatch(texts, LOWERCASE_TABLE)
    hashes = words.gram_hashes(size).view(np.int64)
    shingle_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(hashes[start : end - size + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            text_digest = (
                xxhash.xxh3_64_digest(words.span(start, end - start))
                if end > start
                else b""
            )
            shingle_sets.append(np.frombuffer(text_digest, np.int64))
    return shingle_sets


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = _compute_shingle_sets(batch["text"], similarity.shingle_words)
    return [
        *(batch[key] for key in DOCUMENT_KEY),
        _get_set_sizes(shingle_sets),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        _to_list_array(
            [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        ),
    ]


def _aggregate_shingle_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield shingle-vertex rows, with one row per batch for shingles shared across its components."""
    for batch in batches:
        shingle_sets = _unpack_shingles(batch["shingles"])
        hashes, set_indices, starts = _merge_sets(shingle_sets)
        components = batch["component"].to_numpy()[set_indices]
        min_component, max_component = (
            ufunc.reduceat(components, starts) for ufunc in (np.minimum, np.maximum)
        )
        is_shared = np.repeat(
            min_component < max_component, np.diff(starts, append=len(hashes))
        )
        rows = np.union1d(starts, np.flatnonzero(~is_shared))
        vertex_columns = (
            batch["vertex"].to_numpy(),
            batch["component"].to_numpy(),
            _get_set_sizes(shingle_sets),
        )
        yield [
            hashes[rows],
            is_shared[rows],
            *(column[set_indices[rows]] for column in vertex_columns),
        ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch, tiles in iter_tile_batches(batches):
        components = batch["component"].to_numpy()
        shingle_sets = _unpack_shingles(batch["shingles"])
        earlier_column = batch["earlier"]
        ends = np.cumsum(earlier_column.value_lengths().to_numpy())
        earlier_buckets = np.split(earlier_column.flatten().to_numpy(), ends[:-1])
        forests = [np.empty((2, 0), np.int64)]
        for left, right in tiles:
            is_candidate = components[left, None] != components[None, right]
            if any(map(len, earlier_buckets[left])):
                is_candidate &= (
                    _compute_intersection_sizes(
                        earlier_buckets[left], earlier_buckets[right]
                    )
                    == 0
                )
            is_candidate = np.triu(is_candidate) if left == right else is_candidate
            rows, columns = _find_similar_pairs(
                shingle_sets[left], shingle_sets[right], is_candidate, similarity
            )
            forests.append(
                build_spanning_forest(
                    components[left][rows], components[right][columns]
                )
            )
        yield list(np.concatenate(forests, axis=1))


def _find_similar_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    is_candidate: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of candidates that pass the sketch and exact Jaccard checks."""
    is_candidate = is_candidate & _passes_estimate(left, right, similarity)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return rows, columns
    left, right = [left[row] for row in rows], [right[column] for column in columns]
    intersection = _compute_intersection_sizes(left, right)
    union = _get_set_sizes(left)[:, None] + _get_set_sizes(right) - intersection
    is_match = is_candidate[np.ix_(rows, columns)] & (
        100 * intersection >= similarity.percent * union
    )
    match_rows, match_columns = np.nonzero(is_match)
    return rows[match_rows], columns[match_columns]


def _passes_estimate(
    left: list[np.ndarray], right: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the pairs whose sketches share a large enough part of their union sketch.

    The union sketch contains the values of both sketches up to the smaller of their cutoffs, and
    is a uniform sample of the union of the sets. A sketch containing its entire set has no cutoff.
    """
    size = similarity.sketch_size
    max_hash = np.iinfo(np.int64).max

    def count_within_cutoff(
        sketches: list[np.ndarray], other_sets: list[np.ndarray]
    ) -> np.ndarray:
        cutoffs = [
            other[size - 1] if len(other) > size else max_hash for other in other_sets
        ]
        return np.stack(
            [sketch.searchsorted(cutoffs, side="right") for sketch in sketches]
        )

    left_sketches, right_sketches = (
        [shingles[:size] for shingles in side] for side in (left, right)
    )
    intersection = _compute_intersection_sizes(left_sketches, right_sketches)
    union = (
        count_within_cutoff(left_sketches, right)
        + count_within_cutoff(right_sketches, left).T
        - intersection
    )
    return intersection * size >= similarity.least_overlap * union


def _compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the left and right sets."""
    if len(left) == 1:
        merged_pairs = (np.sort(np.concatenate([left[0], other])) for other in right)
        return np.array(
            [[np.count_nonzero(merged[1:] == merged[:-1]) for merged in merged_pairs]]
        )
    sets = [*left, *right]
    values, set_indices, starts = _merge_sets(sets)
    counts = np.diff(starts, append=len(values))
    left_counts = np.add.reduceat(set_indices < len(left), starts, dtype=np.int64)
    is_shared = (0 < left_counts) & (left_counts < counts)
    set_indices = set_indices[np.repeat(is_shared, counts)]
    columns = np.repeat(np.arange(np.count_nonzero(is_shared)), counts[is_shared])

    # Multiply incidence matrices over the values present on both sides, in chunks to bound memory.
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start, end in pairwise(
        [*find_run_starts(columns // chunk_width), len(columns)]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] % chunk_width] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _merge_sets(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all values sorted, their source set indices, and each distinct value's start offset."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sets)), _get_set_sizes(sets))[order]
    return values, set_indices, find_run_starts(values)


def _unpack_shingles(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in packed]


def _to_list_array(sets: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(_get_set_sizes(sets)).astype(np.int32), np.concatenate(sets)
    )


def _get_set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))
