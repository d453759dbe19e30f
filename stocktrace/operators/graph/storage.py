"""Persisted graph snapshots, which change only when refreshed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from stocktrace.functions.quantities import is_short, total
from stocktrace.model import BIGINT, BUSINESS_SCHEMAS, Tables, struct_of
from stocktrace.operators.core.joins import union_all
from stocktrace.operators.graph.binding import Graph
from stocktrace.operators.graph.ontology import (
    SUPPLY_CHAIN,
    End,
    Entity,
    Ontology,
    Relationship,
)
from stocktrace.sources.catalog import REPLACE, LoadedTable, TableStore


def build_graph_schemas(
    ontology: Ontology = SUPPLY_CHAIN,
    sources: Mapping[str, StructType] = BUSINESS_SCHEMAS,
) -> dict[str, StructType]:
    """Build the stored graph's table schemas: one per vertex label and one per relationship."""
    schemas = {
        _vertex_table_name(entity): sources[entity.table]
        for entity in ontology.entities
    }
    for relationship in ontology.relationships:
        src_type, dst_type = (
            sources[relationship.table][endpoint.column].dataType
            for endpoint in relationship.ends()
        )
        schemas[_edge_table_name(relationship)] = struct_of(
            src_id=src_type, dst_id=dst_type
        )
    return schemas


def refresh_graph(
    store: TableStore, graph: Graph, confirm: str | None, *, with_totals: bool = False
) -> dict[str, LoadedTable]:
    """Write and verify a full graph snapshot, overwriting only the store's own tables.

    The first refresh creates the snapshot, and an interrupted refresh is safe to rerun.
    ``with_totals`` also collects the metrics for :func:`get_stored_totals` during read-back.
    """
    ontology = graph.ontology
    tables: Tables = {
        **{
            _vertex_table_name(entity): graph.vertices(entity.label).drop("vertex_id")
            for entity in ontology.entities
        },
        **{
            _edge_table_name(rel): graph.edges(rel.name)
            for rel in ontology.relationships
        },
    }
    measures = (
        dict.fromkeys(_line_table_names(ontology), _line_total_aggregates())
        if with_totals
        else None
    )
    return store.load(tables, mode=REPLACE, confirm=confirm, measures=measures)


def read_stored_graph(store: TableStore, ontology: Ontology = SUPPLY_CHAIN) -> Graph:
    """Read the graph as of its last refresh, for use with any graph operator."""
    entities = (
        replace(entity, table=_vertex_table_name(entity))
        for entity in ontology.entities
    )
    relationships = (
        replace(
            rel,
            table=_edge_table_name(rel),
            src=End(rel.src.label, "src_id"),
            dst=End(rel.dst.label, "dst_id"),
        )
        for rel in ontology.relationships
    )
    return Graph(store.tables(), Ontology(tuple(entities), tuple(relationships)))


def get_stored_totals(
    store: TableStore,
    ontology: Ontology = SUPPLY_CHAIN,
    refresh_result: Mapping[str, LoadedTable] | None = None,
) -> DataFrame:
    """Return one row with the stored vertex and edge counts and order line allocation totals.

    Right after a refresh ``with_totals``, pass its ``refresh_result`` to avoid a second scan.
    """
    if refresh_result is not None:
        return store.spark.range(1, numPartitions=1).select(
            _read_back_totals(ontology, refresh_result)
        )
    elements = [
        store.table(_edge_table_name(rel)).select(lit(True).alias("is_edge"))
        for rel in ontology.relationships
    ]
    for entity in ontology.entities:
        is_line_table = entity.table == "order_lines"
        quantities = (
            col(name) if is_line_table else lit(0).alias(name)
            for name in ("requested_qty", "allocated_qty")
        )
        vertices = store.table(_vertex_table_name(entity))
        elements.append(vertices.select(lit(False).alias("is_edge"), *quantities))
    return union_all(elements).agg(
        count_if(~col("is_edge")).alias("vertex_count"),
        count_if("is_edge").alias("edge_count"),
        *(measure.alias(name) for name, measure in _line_total_aggregates().items()),
    )


def _read_back_totals(
    ontology: Ontology, loaded_tables: Mapping[str, LoadedTable]
) -> list[Column]:
    totals = {
        "vertex_count": sum(
            loaded_tables[_vertex_table_name(entity)].row_count
            for entity in ontology.entities
        ),
        "edge_count": sum(
            loaded_tables[_edge_table_name(rel)].row_count
            for rel in ontology.relationships
        ),
    }
    for name in _line_total_aggregates():
        totals[name] = sum(
            loaded_tables[table].measures[name] for table in _line_table_names(ontology)
        )
    return [lit(value).cast(BIGINT).alias(name) for name, value in totals.items()]


def _line_total_aggregates() -> dict[str, Column]:
    return {
        "allocated_total": total("allocated_qty"),
        "short_lines": count_if(is_short()),
    }


def _line_table_names(ontology: Ontology) -> list[str]:
    return [
        _vertex_table_name(entity)
        for entity in ontology.entities
        if entity.table == "order_lines"
    ]


def _vertex_table_name(entity: Entity) -> str:
    return f"vertices_{entity.label.lower()}"


def _edge_table_name(relationship: Relationship) -> str:
    return f"edges_{relationship.name.lower()}"
