"""Graph profiling: vertex and edge counts, dangling edges and join fan-out from duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from stocktrace.functions.quantities import total
from stocktrace.model import Tables
from stocktrace.operators.core.joins import join, union_all
from stocktrace.operators.core.keys import find_duplicate_values
from stocktrace.operators.graph.binding import EDGE_IDS, Graph
from stocktrace.operators.graph.ontology import Relationship
from stocktrace.sources.scratch import materialize_all


def profile_graph(graph: Graph) -> DataFrame:
    """Return row and distinct id counts per label and relationship, with edge integrity metrics.

    ``dangling_count`` is the number of edges that a join to their endpoints would drop, and
    ``joined_count`` the number of rows it would return. On valid data these equal 0 and
    ``row_count``.
    """
    ontology = graph.ontology
    duplicate_ids = materialize_all(
        {
            label: find_duplicate_values(graph.vertex_ids(label), "vertex_id")
            for label in ontology.labels
        }
    )
    vertex_profiles = (
        _profile_vertices(graph, label, duplicate_ids[label])
        for label in ontology.labels
    )
    edge_profiles = (
        _profile_edges(graph, rel, duplicate_ids) for rel in ontology.relationships
    )
    return union_all([*vertex_profiles, *edge_profiles])


def _element_columns(kind: str, element: str) -> tuple[Column, Column]:
    return lit(kind).alias("kind"), lit(element).alias("element")


def _profile_vertices(graph: Graph, label: str, duplicate_ids: DataFrame) -> DataFrame:
    row_count = count("vertex_id")
    duplicate_count = total(col("copies") - 1)
    return union_all([graph.vertex_ids(label), duplicate_ids.select("copies")]).agg(
        *_element_columns("vertex", label),
        row_count.alias("row_count"),
        (row_count - duplicate_count).alias("distinct_count"),
    )


def _profile_edges(
    graph: Graph, relationship: Relationship, duplicate_ids: Tables
) -> DataFrame:
    endpoints = dict(zip(EDGE_IDS, relationship.ends()))
    fk_columns = [
        name
        for name, endpoint in endpoints.items()
        if graph.ontology.may_dangle(relationship, endpoint)
    ]

    # An edge from a row with a unique key is already distinct. Setting that key to null lets all
    # such edges to the same vertex be partially aggregated before the shuffle.
    edges = graph.edges(relationship.name)
    for name in (name for name in endpoints if name not in fk_columns):
        copies_column = f"{name}_copies"
        edges = (
            join(
                edges,
                duplicate_ids[endpoints[name].label].toDF(name, copies_column),
                name,
                "left",
            )
            .withColumn(name, when(col(copies_column).isNotNull(), col(name)))
            .fillna(1, copies_column)
        )
    edge_counts = edges.groupBy(*edges.columns).count()
    for name in fk_columns:
        vertex_counts = (
            graph.vertex_ids(endpoints[name].label, name).groupBy(name).count()
        )
        edge_counts = join(
            edge_counts, vertex_counts.toDF(name, f"{name}_copies"), name, "left"
        )

    row_count = col("count")
    has_null_key = col("src_id").isNull() | col("dst_id").isNull()
    # Multiply the key counts to get the fan-out without running the join.
    joined_count = row_count * col("src_id_copies") * col("dst_id_copies")
    return edge_counts.agg(
        *_element_columns("edge", relationship.name),
        total(row_count).alias("row_count"),
        total(when(has_null_key, row_count).otherwise(1)).alias("distinct_count"),
        total(when(joined_count.isNull(), row_count)).alias("dangling_count"),
        total(joined_count).alias("joined_count"),
    )
