"""Data-quality reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import unicode_trim
from facturo.operators.ledger import usable_rates, with_period


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Documents stored more than once under the same type, point of sale and number.

    A number stored as the text ``nan`` (blank in the source) is not a key.
    """
    return (docs.filter(F.col("numero") != "nan")
            .groupBy("tipo", "punto_venta", "numero")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct("amount_ars").alias("amounts"),
                 F.min("id").alias("first_id"))
            .filter(F.col("copies") > 1))


def clean_tax_id(col: str = "raw_cuit"):
    """Tax id without outer white space or dashes; ``nan``, ``0`` and blank are NULL."""
    v = F.regexp_replace(unicode_trim(F.col(col)), "-", "")
    return F.when(v.isin("nan", "0", ""), F.lit(None)).otherwise(v)


def multi_taxid_customers(docs: DataFrame) -> DataFrame:
    """Resolved customers whose documents carry two or more distinct tax ids.

    Aggregated per (customer, tax id) first, so the hot customer is a handful
    of rows before the per-customer step.
    """
    per_id = (docs.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", clean_tax_id().alias("tax_id"))
              .agg(F.count(F.lit(1)).alias("_docs")))
    return (per_id.groupBy("customer_id")
            .agg(F.count("tax_id").alias("tax_ids"),
                 F.sum("_docs").cast("long").alias("documents"),
                 F.array_sort(F.collect_list("tax_id")).alias("tax_id_list"))
            .filter(F.col("tax_ids") >= 2))


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Alias texts that point to more than one customer."""
    pairs = aliases.select("alias_name", "customer_id").distinct()
    return (pairs.groupBy("alias_name")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def missing_rate_months(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Months with documents but no usable dollar rate.

    reason is ``missing`` when the month has no stored rate and ``zero`` when
    its rate is 0.  Documents are summed per month before the join.
    """
    months = (with_period(docs).groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.sum("amount_ars").alias("net_ars")))
    stored = rates.groupBy("year", "month").agg(F.max("rate").alias("_rate"))
    usable = usable_rates(rates).select("year", "month", F.lit(True).alias("_ok"))
    joined = (months.join(stored, ["year", "month"], "left")
              .join(usable, ["year", "month"], "left"))
    return (joined.filter(F.col("_ok").isNull())
            .select("year", "month",
                    F.when(F.col("_rate").isNull(), F.lit("missing"))
                    .otherwise(F.lit("zero")).alias("reason"),
                    "documents", "net_ars"))
