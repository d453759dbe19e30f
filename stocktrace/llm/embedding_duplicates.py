"""Find near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (LSH).

See Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions". For unit vectors, a cosine threshold is equivalent to a distance threshold. Each
hash table quantises Gaussian projections of the unit vectors into cells. Vectors that match in
all cells of a table share a bucket, where their exact cosine similarities are computed.

Identical vectors are deduplicated before hashing. Singleton buckets are skipped, and large
buckets are split into tiles. A pair is counted only in the first table in which it collides, so
tasks can return link counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from stocktrace.llm.core.arrays import mix64, build_spanning_forest
from stocktrace.llm.core.batches import Columns, map_partitions
from stocktrace.llm.core.forests import find_forest_roots
from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.core.tiles import partition_by_tile, iter_tile_batches, assign_tiles
from stocktrace.operators.core.joins import join
from stocktrace.sources.scratch import ScratchTable

_CONTENT_KEY = ["content", "checksum"]


@dataclass(frozen=True)
class LshConfig:
    """The similarity threshold and LSH parameters for near-duplicate search."""

    cosine: float = 0.98
    recall: float = 0.9999
    """The probability of finding a pair exactly at the threshold. Sets the number of tables."""
    projections: int = 12
    """Projections per table. Each additional one retains about 40% of a bucket's unrelated pairs."""
    cell_width: float = 7.5
    """The quantisation cell width, as a multiple of the distance threshold."""
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self):
        is_valid = -1 < self.cosine < 1 and 0 < self.recall < 1 and self.cell_width > 0
        if not is_valid or min(self.projections, self.block_rows) < 1:
            raise ValueError(f"Not a usable search: {self}")

    @property
    def tables(self) -> int:
        """The number of hash tables needed to reach the target recall."""
        width = self.cell_width
        split_prob = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
        collision_prob = math.erf(width / math.sqrt(2)) - split_prob
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return one LSH signature per vector and table, hashed from the unit vector's cells."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.projections)
        width = self.cell_width * math.sqrt(2 - 2 * self.cosine)
        projection_matrix = (
            rng.standard_normal((vectors.shape[1], math.prod(shape))) / width
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cells = np.floor(
            (unit_vectors @ projection_matrix).reshape(-1, *shape) + rng.random(shape)
        )
        salts = rng.integers(2**64, size=shape, dtype=np.uint64)
        return (
            mix64(cells.astype(np.int64).view(np.uint64) + salts)
            .sum(axis=2)
            .view(np.int64)
        )


def find_embedding_duplicate_groups(
    vectors_df: DataFrame,
    hashing: LshConfig = LshConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Link rows that share a ``within`` value and whose embeddings meet the cosine threshold.

    Returns ``vec_id``, ``n_links`` (the number of links to other rows), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether that id is the row's own). Pairs
    below the threshold are never linked directly.

    A row has no links if its ``embedding`` is null, empty, all zeros or contains a null or
    non-finite value, or if its ``within`` value is null. Vectors of different dimensions are not
    compared. Duplicate rows count as separate vectors. Null ids sort last. Empty input returns
    no rows.
    """
    group = col(within) if within else lit(0)
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_usable = (
        group.isNotNull() & is_finite & exists(embedding, lambda value: value != 0)
    )
    keyed_df = vectors_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        coalesce(is_usable, lit(False)).alias("is_usable"),
        xxhash64(group).alias("group"),
        embedding,
        *(xxhash64(lit(name), group, embedding).alias(name) for name in _CONTENT_KEY),
    )
    with steps_on(vectors_df):
        vertices = ScratchTable(
            keyed_df.filter("is_usable")
            .groupBy(*_CONTENT_KEY, "group", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("vertex", monotonically_increasing_id())
        )
        vertices_df = vertices.rows
        matches_df = ScratchTable(_compare_buckets(vertices_df, hashing)).rows
        link_counts_df = matches_df.groupBy("vertex").agg(F.sum("links").alias("links"))
        roots_df = find_forest_roots(matches_df)
        components_df = (
            vertices_df.join(link_counts_df, "vertex", "left")
            .join(roots_df, "vertex", "left")
            .select(
                *_CONTENT_KEY,
                "first_id",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("root", "vertex").alias("root"),
            )
        )
        component_ids_df = components_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        results = ScratchTable(
            join(components_df, component_ids_df, "root")
        ).outlive_scope()
    component_id = when(col("is_usable"), col("component_id")).otherwise(col("vec_id"))
    return join(keyed_df, results.rows, _CONTENT_KEY, "left").select(
        "vec_id",
        when(col("is_usable"), col("n_links")).otherwise(0).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compare_buckets(vertices_df: DataFrame, hashing: LshConfig) -> DataFrame:
    """Compare vectors within each LSH bucket.

    Returns rows with a ``vertex``, a partial count of its ``links`` and a connected ``root``.
    """
    signatures_df = map_partitions(
        vertices_df.select("vertex", "group", "embedding"),
        partial(_sign, hashing=hashing),
        "vertex long, group long, signatures array<long>",
    )
    members_df = signatures_df.select(
        "vertex", "group", posexplode("signatures").alias("table", "signature")
    ).select("vertex", "table", xxhash64("group", "signature").alias("bucket"))
    candidate_buckets_df = members_df.groupBy("bucket").count().filter(col("count") > 1)
    num_blocks = ceil(col("count") / hashing.block_rows)
    block = pmod(xxhash64("vertex"), num_blocks)
    blocks_df = join(members_df, candidate_buckets_df, "bucket").withColumn(
        "block", block
    )
    tiles_df = join(
        assign_tiles(blocks_df, lit(0), num_blocks - 1), vertices_df, "vertex"
    )
    return map_partitions(
        partition_by_tile(tiles_df, "table", "vertex", "group", "copies", "embedding"),
        partial(_compare_tiles, hashing=hashing),
        "vertex long, root long, links long",
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each distinct embedding dimension.

    Each vector is scaled by a power of two, which is exact and keeps its squared norm from
    overflowing or underflowing.
    """
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(indices).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield indices, np.ldexp(matrix, -exponents)


def _sign(batches: Iterator[pa.RecordBatch], hashing: LshConfig) -> Iterator[Columns]:
    for batch in batches:
        for indices, matrix in _group_by_dimension(batch["embedding"]):
            flat_signatures = pa.array(hashing.signatures(matrix).ravel())
            signatures = pa.FixedSizeListArray.from_arrays(
                flat_signatures, hashing.tables
            )
            yield [
                batch["vertex"].take(indices),
                batch["group"].take(indices),
                signatures,
            ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], hashing: LshConfig
) -> Iterator[Columns]:
    for batch, tile_slices in iter_tile_batches(batches):
        column_names = ("table", "vertex", "group", "copies")
        table, vertex, group, copies = (batch[name].to_numpy() for name in column_names)
        dims = batch["embedding"].value_lengths().to_numpy()
        vectors = np.zeros((len(batch), dims.max()))
        signatures = np.empty((len(batch), hashing.tables), np.int64)
        for indices, matrix in _group_by_dimension(batch["embedding"]):
            vectors[indices, : matrix.shape[1]] = matrix
            signatures[indices] = hashing.signatures(matrix)
        norms = np.linalg.norm(vectors, axis=1)

        link_counts = np.zeros(len(batch), np.int64)
        forests = [np.empty((2, 0), np.int64)]
        for left, right in tile_slices:
            similarities = (
                vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            )
            rows, columns = np.nonzero(similarities >= hashing.cosine)
            src = rows + left.start
            dst = columns + right.start
            if not (is_new_pair := src < dst).any():
                continue
            is_new_pair &= (group[src] == group[dst]) & (dims[src] == dims[dst])
            src, dst = src[is_new_pair], dst[is_new_pair]
            for earlier_signatures in signatures.T[: table[left.start]]:
                is_new_pair = earlier_signatures[src] != earlier_signatures[dst]
                src, dst = src[is_new_pair], dst[is_new_pair]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            forests.append(build_spanning_forest(vertex[src], vertex[dst]))
        members, roots = np.concatenate(forests, axis=1)
        yield [members, roots, np.zeros_like(members)]
        yield [
            vertex[link_counts > 0],
            vertex[link_counts > 0],
            link_counts[link_counts > 0],
        ]
