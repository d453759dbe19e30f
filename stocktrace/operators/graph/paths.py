"""Forward and reverse graph traversal and path matching. Duplicate rows do not affect results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stocktrace.operators.core.joins import join, semi_join
from stocktrace.operators.core.keys import split_unique_and_duplicates
from stocktrace.operators.graph.binding import Graph
from stocktrace.operators.graph.ontology import End
from stocktrace.sources.scratch import ScratchTable, materialize


@dataclass(frozen=True)
class Node:
    """A node in a path pattern, defining the vertices to match and the columns to return."""

    label: str
    alias: str
    """The output column for the vertex's id."""
    where: Column | None = None
    """A predicate on the vertex's properties."""
    returning: Mapping[str, Column] = field(default_factory=dict)
    """Additional output columns, computed from the vertex's properties."""
    among: DataFrame | None = None
    """If set, restricts matches to the ids in its ``vertex_id`` column."""


@dataclass(frozen=True)
class Hop:
    """A traversal of one relationship to the next node; ``reverse`` follows incoming edges."""

    relationship: str
    to: Node
    reverse: bool = False


def traverse(graph: Graph, frontier: DataFrame, start: Node, hop: Hop) -> DataFrame:
    """Return the distinct one-hop paths from the ids in the frontier's ``start.alias`` column.

    Edges stream through the join and are rebalanced before deduplication, so no single task has
    to hold all edges of a high-degree vertex.
    """
    _validate_hop(graph, start, hop)
    start_ids = ScratchTable(frontier.select(start.alias).distinct()).as_lookup()
    edges = _get_hop_edges(graph, start, hop)
    matched = join(edges, start_ids, start.alias, "left_semi").select(*edges.columns)
    return _join_target_vertices(
        graph, matched.hint("rebalance", *matched.columns).distinct(), hop
    )


def match_path(graph: Graph, start: Node, hops: Sequence[Hop]) -> DataFrame:
    """Return all distinct paths matching the pattern, with each node's id and output columns.

    Paths are expanded from ``start``, so begin at the most selective end for best performance.
    """
    nodes = [start, *(hop.to for hop in hops)]
    for node, hop in zip(nodes, hops):
        _validate_hop(graph, node, hop)
    columns = [name for node in nodes for name in (node.alias, *node.returning)]
    if len(set(columns)) < len(columns):
        raise ValueError(f"A path's output columns need names of their own: {columns}")

    paths = _get_matching_vertices(graph, start).distinct()
    current_node = start
    remaining_hops = list(hops)
    while remaining_hops:
        hop = remaining_hops.pop(0)
        if remaining_hops and _edges_share_row(graph, hop, remaining_hops[0]):
            first_hop, hop = hop, remaining_hops.pop(0)
            paths = _extend_paths_two_hops(graph, paths, current_node, first_hop, hop)
        else:
            paths = _extend_paths(graph, paths, current_node, hop)
        paths = _join_target_vertices(graph, paths, hop)
        current_node = hop.to
    return paths.select(*columns)


def _get_hop_endpoints(graph: Graph, hop: Hop) -> tuple[End, End]:
    return graph.ontology.relationship(hop.relationship).ends(hop.reverse)


def _may_dangle(graph: Graph, hop: Hop, endpoint: End) -> bool:
    return graph.ontology.may_dangle(
        graph.ontology.relationship(hop.relationship), endpoint
    )


def _validate_hop(graph: Graph, start: Node, hop: Hop) -> None:
    source, target = _get_hop_endpoints(graph, hop)
    if (source.label, target.label) != (start.label, hop.to.label):
        raise ValueError(
            f"This hop over {hop.relationship} leads from {source.label} to {target.label}, "
            f"not from {start.label} to {hop.to.label}"
        )


def _get_matching_vertices(
    graph: Graph, node: Node, *extra_columns: Column
) -> DataFrame:
    """Return the output columns of the vertex rows matching the node, without deduplicating."""
    vertices = graph.vertices(node.label)
    if node.where is not None:
        vertices = vertices.filter(node.where)
    if node.among is not None:
        vertices = semi_join(vertices, node.among, "vertex_id")
    output_columns = (value.alias(name) for name, value in node.returning.items())
    return vertices.select(
        col("vertex_id").alias(node.alias), *output_columns, *extra_columns
    )


def _get_hop_edges(graph: Graph, start: Node, hop: Hop) -> DataFrame:
    aliases = [start.alias, hop.to.alias]
    return graph.edges(hop.relationship).toDF(
        *(reversed(aliases) if hop.reverse else aliases)
    )


def _extend_paths(graph: Graph, paths: DataFrame, start: Node, hop: Hop) -> DataFrame:
    """Extend the paths with the target id of each distinct edge."""
    return join(paths, _get_hop_edges(graph, start, hop).distinct(), start.alias)


def _join_target_vertices(graph: Graph, paths: DataFrame, hop: Hop) -> DataFrame:
    """Keep the paths ending at a vertex that matches the hop's target node, and add its columns."""
    node = hop.to
    is_unconstrained = node.where is None and node.among is None and not node.returning
    if is_unconstrained and not _may_dangle(
        graph, hop, _get_hop_endpoints(graph, hop)[1]
    ):
        return paths
    return join(paths, _get_matching_vertices(graph, node).distinct(), node.alias)


def _edges_share_row(graph: Graph, first_hop: Hop, second_hop: Hop) -> bool:
    """Check if both edges are columns of the middle vertex, e.g. a line's order and product."""
    first_target = _get_hop_endpoints(graph, first_hop)[1]
    second_source = _get_hop_endpoints(graph, second_hop)[0]
    return not _may_dangle(graph, first_hop, first_target) and not _may_dangle(
        graph, second_hop, second_source
    )


def _extend_paths_two_hops(
    graph: Graph, paths: DataFrame, start: Node, first_hop: Hop, second_hop: Hop
) -> DataFrame:
    """Extend the paths by two hops at once, reading both edges from the middle vertex's row.

    A path can combine edges from different rows only if those rows have the same id. These few
    duplicates are traversed one hop at a time, which avoids a self-join of the full table.
    """
    entity = graph.ontology.entity(first_hop.to.label)
    unique, duplicates = split_unique_and_duplicates(
        graph.tables[entity.table], entity.key
    )
    two_hop_edges = _get_matching_vertices(
        graph.with_table(entity.table, unique),
        first_hop.to,
        col(_get_hop_endpoints(graph, first_hop)[0].column).alias(start.alias),
        col(_get_hop_endpoints(graph, second_hop)[1].column).alias(second_hop.to.alias),
    ).dropna(subset=second_hop.to.alias)

    duplicate_graph = graph.with_table(entity.table, materialize(duplicates))
    first_hop_paths = _join_target_vertices(
        duplicate_graph,
        _extend_paths(duplicate_graph, paths, start, first_hop),
        first_hop,
    )
    second_hop_paths = _extend_paths(
        duplicate_graph, first_hop_paths, first_hop.to, second_hop
    )
    return join(paths, two_hop_edges, start.alias).unionByName(second_hop_paths)
