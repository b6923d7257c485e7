"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges ``(a, b)`` to the smallest node it is linked with, itself included.

    Each round first ties a node's larger neighbours to its smallest one and
    then does the same with its smaller neighbours, which turns every
    component into a star in a number of rounds that grows with the logarithm
    of its size. Returns ``id, component``, without nodes that have no edge
    to another. Nodes can be of any type that sorts. Edges travel as rows; no
    neighbourhood is gathered anywhere.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Read back from a checkpoint, the centres leave Spark free to split a node with very many neighbours.
        centre = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        edges = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        centre = materialize(edges.groupBy("a").agg(F.min("b").alias("m")))
        edges = edges.join(centre, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a > b").distinct()
        edges = materialize(edges)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
