"""Distributed connected components, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from mealmart.operators.skew import skew_join
from mealmart.session import materialize


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left", spread_by=["high"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges)
    is_not_min = col("low") != col("lowest")
    return skew_join(
        edges, min_neighbours, "high", spread_by=["low"], sample_from=sample_from
    ).select(
        when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_not_min).alias("moved"),
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component`` (smallest reachable node).

    The smallest node of each component is omitted from the output. Edges are undirected;
    duplicates, self-loops and edges with a null endpoint are ignored.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. A path graph converges in a logarithmic number of iterations, the edge count never grows,
    and high-degree nodes are salted. Each iteration is materialized to shared storage, so losing
    an executor only requires recomputing part of one iteration.
    """
    endpoints = greatest(*edge_list.columns).alias("high"), least(
        *edge_list.columns
    ).alias("low")
    valid_edges = edge_list.select(*endpoints).filter(col("high") != col("low"))
    edges = materialize(valid_edges.distinct().withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        star_edges = _small_star(_large_star(edges), sample_from=edges)
        edges = materialize(
            star_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def with_component(
    df: DataFrame,
    node_col: str,
    components: DataFrame,
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An isolated node maps to itself."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias(output_col)
    )
    joined = skew_join(df, lookup, node_col, "left", spread_by=[spread_by])
    return joined.withColumn(output_col, coalesce(output_col, node_col))
