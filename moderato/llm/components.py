"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from moderato.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `component_id`, the smallest id reachable from it.

    The first two columns of `links` are the endpoint ids of each edge. The smallest id in a component gets no row of
    its own. The number of iterations is logarithmic in the component size. Each iteration is materialized to truncate
    the lineage, and no task collects a node's adjacency list.
    """
    id_columns = links.columns[:2]
    edges = links.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Spark's skew join optimization applies only if both sides are shuffled for the join, which a computed key forces.
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .select((col("high") + 0).alias(join_key), "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood, which includes the node itself."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
