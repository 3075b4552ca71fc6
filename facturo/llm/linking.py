"""Groups of similar items from an index of the keys they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.operators.components import connected_components
from facturo.session import stored, temporary_tables


def _side(df: DataFrame, side: str, *more: Column) -> DataFrame:
    return df.select("key", F.col("node").alias(side), F.col("about").alias(f"{side}_about"),
                     *more)


def linked_groups(index: DataFrame, may_link: Callable[[Column, Column], Column],
                  verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` for every node that is similar to another.

    ``index`` has ``key, node, weight, about``: nodes that can be similar have
    a key in common.  ``may_link`` holds the ``about`` values of two nodes
    against each other right at the join; ``verify`` gets distinct pairs
    ``a, b`` and returns those that are similar.

    Under each key, all nodes are first compared with the one of the greatest
    weight.  Nodes that are still in different groups are then compared with
    each other.  So every pair is either compared or already in one group, and
    a large group of near copies costs about one comparison for each member.
    """
    with temporary_tables(index.sparkSession):
        # Keys alone are counted: most occur once, and their nodes need not travel for that.
        shared = stored(index.groupBy("key").count().filter("count > 1").select("key"),
                        "shared-keys")
        members = stored(index.join(shared, "key"), "members")
        center = stored(members.groupBy("key")
                        .agg(F.max(F.struct("weight", "node", "about")).alias("top"))
                        .select("key", "top.node", "top.about"), "centers")
        may = may_link(F.col("a_about"), F.col("b_about"))
        first = (_side(members, "a").join(_side(center, "b"), "key")
                 .filter((F.col("a") != F.col("b")) & may))
        links = stored(verify(stored(first.select("a", "b").distinct(), "pairs")), "links")
        found = connected_components(links)

        grouped = stored(members.join(found, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), "grouped")
        apart = stored(grouped.groupBy("key").agg(F.min("component").alias("low"),
                                                  F.max("component").alias("high"))
                       .filter("low < high").select("key"), "keys-apart")
        left = grouped.join(apart, "key")
        rest = (_side(left, "a", F.col("component").alias("a_group"))
                .join(_side(left, "b", F.col("component").alias("b_group")), "key")
                .filter((F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group")) & may))
        pairs = stored(rest.select("a", "b").distinct(), "pairs")
        if pairs.isEmpty():
            return stored(found, "groups", keep=True)
        return stored(connected_components(links.unionByName(verify(pairs))), "groups", keep=True)
