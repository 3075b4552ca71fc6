"""Helpers for joins over large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that arrived in fewer partitions than there are cores.

    A single Parquet row group is read by one task; CPU-heavy parsing after
    it would then use one core.  Inputs that already have enough splits (any
    large table) pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
