"""Ordering, numbering and top-k without funnelling rows into one task.

A ``row_number()`` over a window with no partition moves every row to a
single task.  ``global_rank`` instead range-partitions on the sort keys, stores
the rows numbered inside each partition, and adds each partition's offset, taken
from one count per partition.  The sort keys must order rows
totally so the numbering is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.session import stored


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order), distributed.

    The sorted rows are written once with their partition and their place in
    it.  Partition sizes and rows are then read from the same table, so they
    always agree, whatever the planner does with either reading.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition << 33) + position in partition
    local = stored(ordered.withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)).drop("_mid"),
        "ranked-rows")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = (local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .select(name, *df.columns))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Number the rows of each group 1..n in ``order`` (a total order), for groups of any size.

    As in :func:`global_rank`, sorted rows are stored with their partition and place.  A
    group can span several partitions; its rows in earlier ones are added from one
    count for each group and partition.  ``keys`` must not be NULL.
    """
    by = [F.col(k) for k in keys]
    ordered = (df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    local = stored(ordered, "ranked-rows")
    runs = local.groupBy(*keys, "_part").agg(F.min("_pos").alias("_first"),
                                             F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*keys, "_part", "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_part"])
            .withColumn(name, F.col("_off") + F.col("_pos") - F.col("_first") + 1)
            .select(*df.columns, name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k
    (TakeOrderedAndProject); only ``k`` rows per task reach the final merge,
    so numbering the result with a window touches ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name),
                          *df.columns)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k.

    ``row_number() <= k`` plans a partial WindowGroupLimit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("int"))
            .filter(F.col(name) <= k))
