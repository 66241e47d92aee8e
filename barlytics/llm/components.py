"""Connected components of a graph of links, by alternating large-star and small-star steps.

Each step hangs nodes below smaller neighbours until every component is a star
around its smallest node. A step is one aggregation and one join, so no node's
neighbours are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step on edges (u, v) with u > v; gives edges of the same form."""
    if large:
        links = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        links = edges
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = links.join(smallest, "u")
    moved = joined.where("v > u") if large else joined
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        out = out.union(smallest.select("u", F.col("m").alias("v")))
    return out.where("u > v").distinct()


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the links' first two columns; component is its smallest node.

    Links from a node to itself and repeated links change nothing. Each round is
    written below ``folder``, which must be new.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = written(spark, edges, f"{folder}/edges")
    before = None
    turn = 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = written(spark, _star(_star(edges, large=True), large=False), f"{folder}/round={turn}")
        turn += 1
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
