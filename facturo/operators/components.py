"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.session import stored, temporary_tables


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the smallest node reachable, for every linked node.

    Each pass points every node at its smallest neighbour (itself included),
    then redraws the links between the nodes pointed at.  The graph shrinks
    quickly, so long chains take a number of passes that follows the
    logarithm of their length.  Links to NULL are ignored; a node linked only
    to itself keeps its own name.
    """
    with temporary_tables(links.sparkSession):
        graph = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                       .filter("a is not null and b is not null").distinct(), "links")
        labels = None
        while True:
            both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
            target = stored(both.groupBy(F.col("a").alias("node"))
                            .agg(F.least(F.min("b"), F.col("node")).alias("target")), "targets")
            if labels is None:
                labels = target.withColumnRenamed("target", "component")
            else:
                moved = target.filter("node != target")
                labels = (labels.join(moved.withColumnRenamed("node", "component"), "component",
                                      "left")
                          .select("node", F.coalesce("target", "component").alias("component")))
            graph = stored(
                graph.join(target.select(F.col("node").alias("a"),
                                         F.col("target").alias("_a")), "a")
                .join(target.select(F.col("node").alias("b"), F.col("target").alias("_b")), "b")
                .filter("_a != _b")
                .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                .distinct(), "links")
            labels = stored(labels, "components")
            if graph.isEmpty():
                return stored(labels, "components", keep=True)
