"""Tables that grow by whole batches, without touching what is stored.

Each batch is a folder of its own.  A manifest lists the batches that belong to the table;
a batch becomes visible in full when its line is added, and not before.  What a stopped
write leaves behind is never listed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from facturo.schemas import TABLES
from facturo.sources.sinks import path_exists

_LINE = "batch string, path string"


def _manifest(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def listed_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of each batch; one row a load, so the list is short."""
    if not path_exists(spark, _manifest(folder)):
        return {}
    # Two writers may have added the same batch at once: one of them counts.
    lines = spark.read.schema(_LINE).json(_manifest(folder)).groupBy("batch").agg({"path": "min"})
    return {batch: path for batch, path in lines.collect()}


def _add_line(spark: SparkSession, folder: str, batch: str, path: str) -> None:
    # One row makes one file, which appears at once when the write is committed.
    (spark.createDataFrame([(batch, path)], _LINE).coalesce(1)
     .write.mode("append").json(_manifest(folder)))


def adopt_table(spark: SparkSession, folder: str, batch: str, path: str) -> None:
    """List a stored table as a batch where it lies, without copying it."""
    if batch not in listed_batches(spark, folder):
        _add_line(spark, folder, batch, path)


def add_batch(df: DataFrame, folder: str, batch: str) -> None:
    """Write ``df`` as a new batch; does nothing if the batch is listed already."""
    spark = df.sparkSession
    if batch not in listed_batches(spark, folder):
        path = f"{folder.rstrip('/')}/{batch}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        _add_line(spark, folder, batch, path)


def read_batches(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of all listed batches."""
    paths = sorted(listed_batches(spark, folder).values())
    if not paths:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*paths)
