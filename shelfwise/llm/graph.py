"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); component is the smallest id reachable.

    Each round moves every vertex onto the neighbour, or itself, that comes
    first in an order drawn anew, and joins what lands on the same vertex.  That
    keeps components apart and each of them connected, and removes at least
    one vertex of each component that still has an edge, a fixed share on
    average.  Rounds go on until no edge is left, and each is written to the
    checkpoint folder, so no round is run twice.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    moved = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda vertex: F.struct(F.xxhash64(F.lit(turn), vertex).alias("drawn"), F.col(vertex).alias("vertex"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = stored(both.groupBy("a").agg(F.min(rank("b")).alias("near")).select(
            F.col("a").alias("from"), F.least("near", rank("a"))["vertex"].alias("to")))
        edges = (stored(edges.join(first.withColumnsRenamed({"from": "a", "to": "to_a"}), "a")
                 .join(first.withColumnsRenamed({"from": "b", "to": "to_b"}), "b")
                 .where("to_a <> to_b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct()))
        moved = stored(moved.join(first, moved["at"] == first["from"], "left").select(
            "id", F.coalesce("to", "at").alias("at")))
    smallest = moved.groupBy("at").agg(F.min("id").alias("component"))
    return moved.join(smallest, "at").select("id", "component")
