"""Sinks: table snapshots and JSON exports.

A snapshot is always written to a new folder, never over the table it was
computed from; readers switch to the new folder once the write succeeded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from facturo.schemas import TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_complete(spark, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def write_snapshot(df: DataFrame | Callable[[], DataFrame], path: str, partition_by: list[str] | None = None,
                   table: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table.

    Reading the written files back cuts the lineage, so later steps start
    from stored data instead of recomputing the plan.  A folder that already
    holds a finished write is left as it is and read (a rerun after a stop).
    A function is called for its table only if there is none yet, which spares
    a rerun the jobs that building it takes.
    """
    spark = SparkSession.active() if callable(df) else df.sparkSession
    if not is_complete(spark, path):
        df = df() if callable(df) else df
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    reader = spark.read
    schema = TABLES.get(table) if table else None
    if schema is not None and not partition_by:
        reader = reader.schema(schema)
    out = reader.parquet(path)
    return out if callable(df) else out.select(*df.columns)


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row, with NULL fields written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
