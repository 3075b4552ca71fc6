"""Scans of the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files), or, if it grows by batches, under ``<root>/<name>.batches``.  The scan
declares the schema, so Parquet pushes filters and column pruning down without
a schema-inference pass over the footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturo.schemas import TABLES
from facturo.sources.batches import read_batches
from facturo.sources.sinks import path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def batch_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.batches"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    if path_exists(spark, batch_folder(root, name)):
        return read_batches(spark, batch_folder(root, name), name)
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
