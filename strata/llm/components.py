"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    # Written first: a join of two plain shuffles lets Spark split the partition of a node with very many links.
    return stored(edges.groupBy("a").agg(F.min("b").alias("smallest")), "smallest-neighbours")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has at most one smaller neighbour, and that neighbour none."""
    roles = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("hub")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("hub")))
    per_id = roles.groupBy("a").agg((F.sum("up") + F.max("hub")).alias("roles"))
    return per_id.where("roles > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Alternates two steps until every component is a star around its smallest id: every node
    hands its larger neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to the smallest of them.  The number of rounds grows with the logarithm of the
    longest chain of links, and the number of edges never grows.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = _smallest_neighbour(both)
        larger = stored(both.join(hubs, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct(), "links")
        hubs = _smallest_neighbour(larger)
        moved = larger.join(hubs, "a")
        edges = stored(moved.select("a", F.col("smallest").alias("b")).unionByName(
            moved.where("b != smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))).distinct(),
            "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
