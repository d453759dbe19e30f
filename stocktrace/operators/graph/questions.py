"""User-facing queries over the supply chain graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stocktrace.functions.instants import within
from stocktrace.functions.quantities import is_short, zero_if_null, unallocated_qty
from stocktrace.model import OPEN, REPORT_SCHEMA, REPORTING_WEEK, Period, Tables
from stocktrace.operators.core.compare import table_diff
from stocktrace.operators.core.joins import (
    get_common_keys,
    lookup_join,
    semi_join,
    union_all,
)
from stocktrace.operators.graph.binding import Graph
from stocktrace.operators.graph.ontology import Relationship
from stocktrace.operators.graph.paths import Hop, Node, match_path, traverse
from stocktrace.operators.lookups import requests_about
from stocktrace.operators.orders import filter_due_in_period
from stocktrace.operators.shortages import get_shortages_with_counts
from stocktrace.session import run_concurrently


def find_shortage_paths(graph: Graph, period: Period = REPORTING_WEEK) -> DataFrame:
    """Find shortages due in the period by matching: open order, short line, product, supplier."""
    is_due = (col("status") == OPEN) & within(col("due_at"), period)
    line = Node(
        "OrderLines", "order_line_id", is_short(), {"shortage_qty": unallocated_qty()}
    )
    return match_path(
        graph,
        Node("SalesOrders", "order_id", is_due),
        [
            Hop("contains_line", line),
            Hop("refers_to", Node("Products", "product_id")),
            Hop("supplies", Node("Suppliers", "supplier_id"), reverse=True),
        ],
    ).select(*REPORT_SCHEMA.names)


def trace_supplier_impact(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return all products, lines and orders that depend on a requested supplier, short or not."""
    return match_path(
        graph,
        Node(
            "Suppliers",
            "supplier_id",
            among=requests_about(requests, "Suppliers", "vertex_id"),
        ),
        [
            Hop("supplies", Node("Products", "product_id")),
            Hop("refers_to", Node("OrderLines", "order_line_id"), reverse=True),
            Hop("contains_line", Node("SalesOrders", "order_id"), reverse=True),
        ],
    )


def find_entities(graph: Graph, requests: DataFrame) -> DataFrame:
    """Look up each request by exact label and id, adding a ``found`` flag and ``row_count``."""
    join_keys = ["entity_label", "entity_id"]
    vertices = graph.all_vertices().withColumnRenamed("vertex_id", "entity_id")
    counts = (
        semi_join(vertices.select(*join_keys), requests, join_keys)
        .groupBy(*join_keys)
        .count()
    )
    return lookup_join(requests, counts, join_keys).select(
        "request_id", *join_keys, "found", zero_if_null("count").alias("row_count")
    )


def find_neighbors(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return each requested vertex's neighbors across all relationships, in both directions."""

    def get_neighbors(
        relationship: Relationship, direction: str, reverse: bool
    ) -> DataFrame:
        source, target = relationship.ends(reverse)
        start = Node(source.label, "entity_id")
        frontier = requests_about(requests, source.label, start.alias)
        if graph.ontology.may_dangle(relationship, source):
            frontier = get_common_keys(
                frontier, graph.vertex_ids(source.label, start.alias), start.alias
            )
        hop = Hop(relationship.name, Node(target.label, "neighbor_id"), reverse)
        return traverse(graph, frontier, start, hop).select(
            lit(source.label).alias("entity_label"),
            "entity_id",
            lit(relationship.name).alias("relationship"),
            lit(direction).alias("direction"),
            lit(target.label).alias("neighbor_label"),
            "neighbor_id",
        )

    queries = (
        partial(get_neighbors, relationship, direction, reverse)
        for relationship in graph.ontology.relationships
        for direction, reverse in (("out", False), ("in", True))
    )
    return union_all(run_concurrently(requests.sparkSession, *queries))


def reconcile_shortages(
    graph: Graph, tables: Tables, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Return shortages found in only the graph or only the tables, e.g. after a missed refresh."""
    graph_shortages = find_shortage_paths(graph, period)
    table_shortages = (
        filter_due_in_period(get_shortages_with_counts(tables), period)
        .select(*REPORT_SCHEMA.names)
        .distinct()
    )
    return table_diff(
        graph_shortages, table_shortages, sides=("graph_only", "tables_only")
    ).drop("copies")
