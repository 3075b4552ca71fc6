"""Compare exported documents with stored ones after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.numbers import as_money

DOCUMENT = ["source_file", "date", "tipo", "punto_venta", "numero", "amount_ars"]


def compare_documents(invoices: DataFrame, docs: DataFrame) -> DataFrame:
    """Equal documents with their number on either side: ``exported, stored, missing, extra``.

    Documents are equal if file, date, type, point of sale, number and amount are, NULL
    being equal to NULL.  Each copy on one side matches one copy on the other.  Both sides
    are counted in the same grouping, so copies are counted before the shuffle and
    nothing is joined.
    """
    exported = invoices.withColumn("numero", F.coalesce("numero", F.lit("nan"))).select(
        *DOCUMENT, F.lit(1).alias("out"), F.lit(0).alias("kept"))
    stored = docs.select(*DOCUMENT, F.lit(0).alias("out"), F.lit(1).alias("kept"))
    return (exported.unionByName(stored).groupBy(*DOCUMENT)
            .agg(F.sum("out").alias("exported"), F.sum("kept").alias("stored"))
            .withColumn("missing", F.greatest(F.col("exported") - F.col("stored"), F.lit(0)))
            .withColumn("extra", F.greatest(F.col("stored") - F.col("exported"), F.lit(0))))


def file_balance(files: DataFrame, compared: DataFrame) -> DataFrame:
    """One row for each of ``files`` and each file of ``compared``, 0 where it has nothing.

    ``exported - missing`` always equals ``stored - extra``.
    """
    counts = ["exported", "stored", "missing", "extra"]
    difference = F.col("amount_ars") * (F.col("exported") - F.col("stored")).cast("decimal(18,0)")
    nothing = files.select("source_file", *[F.lit(0).cast("long").alias(c) for c in counts],
                           F.lit(0).cast("decimal(28,2)").alias("difference"))
    found = compared.select("source_file", *counts, as_money(difference).alias("difference"))
    return (nothing.unionByName(found).groupBy("source_file")
            .agg(*[F.sum(c).alias(c) for c in counts],
                 as_money(F.coalesce(F.sum("difference"), F.lit(0))).alias("net_difference")))
