"""Connected components, and clustering of orders that compete for the same short products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    posexplode,
    when,
)

from stocktrace.model import REPORTING_WEEK, Period
from stocktrace.operators.core.joins import join, semi_join
from stocktrace.operators.orders import (
    filter_due_in_period,
    filter_open_orders,
    short_lines,
    filter_has_product,
)
from stocktrace.sources.scratch import ScratchTable, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of a two-column edge list to ``root``, its component's smallest vertex.

    Roots themselves are omitted. Implements the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond": the edge list never grows, and
    the iteration count scales with the logarithm of a component's size, not with its diameter.
    """
    endpoints = edges.columns
    current = _materialize_edges(
        edges.select(
            greatest(*endpoints).alias("vertex"), least(*endpoints).alias("root")
        )
    )
    while current.count and not _is_star_forest(current.rows):
        previous = current
        current = _materialize_edges(_apply_small_star(_apply_large_star(current.rows)))
        previous.discard()
    return current.rows


def find_shortage_clusters(
    orders: DataFrame, lines: DataFrame, period: Period = REPORTING_WEEK
) -> DataFrame:
    """Cluster open orders due in the period that share short products, directly or transitively.

    Each cluster is identified by its smallest order id.
    """
    due_orders = filter_due_in_period(filter_open_orders(orders), period)
    edges = materialize(
        semi_join(filter_has_product(short_lines(lines)), due_orders, "order_id")
        .select("order_id", "product_id")
        .distinct()
    )
    # Linking each order's products to one anchor product preserves connectivity in a much
    # smaller graph.
    anchors = edges.groupBy("order_id").agg(F.min("product_id").alias("anchor"))
    roots = find_connected_components(
        join(edges, anchors, "order_id").select("product_id", "anchor")
    )
    members = materialize(
        join(
            edges, roots.withColumnRenamed("vertex", "product_id"), "product_id", "left"
        ).withColumn("root", coalesce("root", "product_id"))
    )
    clusters = members.groupBy("root").agg(
        F.min("order_id").alias("cluster_id"),
        count_distinct("order_id").alias("cluster_orders"),
        count_distinct("product_id").alias("cluster_products"),
    )
    return join(members.select("order_id", "root").distinct(), clusters, "root").drop(
        "root"
    )


def _materialize_edges(edges: DataFrame) -> ScratchTable:
    return ScratchTable(edges.filter(col("vertex") != col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "vertex")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_leaf"), count("*").alias("n")
    )
    return not degrees.filter((col("is_leaf") == 1) & (col("n") > 1)).count()


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("vertex").agg(F.min("root").alias("smallest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of itself and its neighbours."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("vertex", "root")
    return join(edges, min_neighbors, "root", "left").select(
        "vertex", coalesce("smallest", "root").alias("root")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its smallest neighbour."""
    is_smallest = col("root") == col("smallest")
    return join(edges, _get_min_neighbors(edges), "vertex").select(
        when(is_smallest, col("vertex")).otherwise(col("root")).alias("vertex"),
        col("smallest").alias("root"),
    )
