"""Property-graph vertex and edge tables.

Vertices are keyed by (identifier, type) and carry a string property map; edges
are keyed by both endpoints and an edge type and carry JSON properties.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import json_object

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type",
                "edge_type", "properties"]


def build_vertices(df: DataFrame, identifier: str, vertex_type: str,
                   properties: Mapping[str, Column]) -> DataFrame:
    """One vertex per row of ``df`` (already one per identifier); property values become text."""
    entries = []
    for key, value in properties.items():
        entries += [F.lit(key), value.cast("string")]
    return df.select(F.col(identifier).alias("identifier"), F.lit(vertex_type).alias("type"),
                     F.create_map(*entries).alias("properties"))


def membership_edges(df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str,
                     edge_type: str, properties: Mapping[str, Column]) -> DataFrame:
    """One edge per row from ``subject`` to ``obj`` with JSON properties (NULL as JSON null)."""
    return df.select(
        F.col(subject).alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
        F.col(obj).alias("object_identifier"), F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"), json_object(**properties).alias("properties"),
    )


def pair_edges(df: DataFrame, group: str, member: str, side: str, measure: str,
               same_type: str, other_type: str) -> DataFrame:
    """Edges between members of the same group, aggregated over groups.

    Each unordered pair appears once per group with the higher member as subject.
    The edge type is ``same_type`` when both ``side`` values are equal and
    non-NULL, otherwise ``other_type``.  Per (subject, object, type): the number
    of groups and each side's summed ``measure``.

    Naming every pair of a group is the output itself, so the self-join cannot be avoided.
    Both sides are plain shuffles on the group, whose large partitions Spark splits.
    """
    def side_of(prefix: str) -> DataFrame:
        return df.select(F.col(group).alias("g"), F.col(member).alias(f"{prefix}_id"),
                         F.col(side).alias(f"{prefix}_side"), F.col(measure).alias(f"{prefix}_measure"))

    pairs = side_of("s").join(side_of("o"), "g").where(F.col("s_id") > F.col("o_id"))
    same = F.coalesce(F.col("s_side") == F.col("o_side"), F.lit(False))
    typed = pairs.select("s_id", "o_id", "s_measure", "o_measure",
                         F.when(same, F.lit(same_type)).otherwise(F.lit(other_type)).alias("edge_type"))
    return typed.groupBy(F.col("s_id").alias("subject_identifier"),
                         F.col("o_id").alias("object_identifier"), "edge_type").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("s_measure").alias("subject_points"),
        F.sum("o_measure").alias("object_points"),
    )
