"""Connected components of an edge table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def ends_of(pointers: DataFrame) -> DataFrame:
    """Where following the pointers ends, in the same two columns.

    The first column names each row once, and no pointers go in circles.  In each round every
    row jumps to the place that its present target has reached, so a chain of n takes about
    log2(n) rounds.
    """
    start, target = pointers.columns
    reached = materialize(pointers, "pointers")
    while True:
        further = reached.select(F.col(start).alias(target), F.col(target).alias("__next"))
        moved = reached.join(further, target, "left").select(start, F.coalesce("__next", target).alias(target), F.col("__next").isNotNull().alias("__moved"))
        moved = materialize(moved, "pointers")
        reached = moved.drop("__moved")
        if moved.where("__moved").isEmpty():
            return reached


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has an edge: id, component.

    ``edges`` has a and b (long).  In each round every node points to its smallest neighbour, if
    that is smaller, and moves to where the pointers end, so a long chain becomes one node at
    once.  The edges between the nodes that are left make up the next, much smaller graph.  Each round is
    written to the shared folder.
    """
    pairs = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not pairs.isEmpty():
        # The smaller end of an edge is always a, so only b has a smaller neighbour.
        moves = ends_of(pairs.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to")))
        moved = nodes.join(moves, nodes["component"] == moves["node"], "left")
        nodes = materialize(moved.select("id", F.coalesce("to", "component").alias("component")), "nodes")
        ends = pairs.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a", "left")
        ends = ends.join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        ends = ends.select(F.coalesce("x", "a").alias("x"), "y").where("x <> y")
        pairs = materialize(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return nodes
