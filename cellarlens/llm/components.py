"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a`` long, ``b`` long) with the smallest node it reaches.

    Returns (``node``, ``component``), one row per node that has an edge to another node.  Alternates two
    steps until nothing changes: hang a node's larger neighbours on its smallest one, then replace the
    smallest one by its own smallest neighbour.  Each round is a few joins and aggregations on tables no
    larger than the edges; the number of rounds grows with the logarithm of the longest path.  Both sides of
    the joins grow with the graph, so they are merged: Spark would take their compressed files for small tables
    and build them in the driver's memory.
    """
    current = stored(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi <> lo").distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        smallest = current.groupBy("hi").agg(F.min("lo").alias("m"))
        hung = (current.join(smallest.hint("merge"), "hi")
                .select(F.explode(F.array(F.struct("hi", "m"), F.struct(F.col("lo").alias("hi"), "m"))).alias("e"))
                .select("e.hi", F.col("e.m").alias("lo")).where("hi <> lo").distinct())
        smallest = hung.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "lo")
        current = stored(
            hung.join(smallest.hint("merge"), "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct(), "edges")
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
