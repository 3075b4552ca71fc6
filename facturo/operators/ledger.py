"""The enriched ledger and the currency conversion under every report.

The ledger is each stored document left-joined to its customer, the
customer's category and the dollar rate of the document's month.  Customer
and category ids are unique and rates are unique per month, so the joins
never add or drop rows: aggregates over the ledger equal aggregates over the
documents with their dollar amount.  Reports therefore aggregate documents
first and join customers and categories to the (much smaller) aggregates,
which also collapses the hot customer before any join shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


UNCATEGORISED = "Sin categoría"
UNCATEGORISED_COLOR = "#94a3b8"


def usable_rates(rates: DataFrame) -> DataFrame:
    """One positive rate per (year, month); a zero or missing rate is unusable.

    Grouping bounds the table by the calendar, so it stays small enough to
    broadcast.
    """
    return (rates.filter(F.col("rate") > 0)
            .groupBy("year", "month")
            .agg(F.max("rate").alias("rate")))


def with_period(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("year", F.year("date"))
            .withColumn("month", F.month("date")))


def convert_currency(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``amount_usd`` to documents.

    ``amount_usd = amount_ars / rate`` of the document's month, rounded half
    up to six decimals per row, so sums of dollars are exact and do not
    depend on partitioning.  No usable rate gives NULL, which sums skip.
    """
    # One row per month: Spark broadcasts it when its measured size is under
    # spark.sql.autoBroadcastJoinThreshold, and shuffles otherwise.
    monthly = usable_rates(rates).select(F.col("year").alias("_ry"),
                                         F.col("month").alias("_rm"),
                                         F.col("rate").alias("_rate"))
    dated = with_period(docs)
    joined = dated.join(monthly, (F.col("year") == F.col("_ry"))
                        & (F.col("month") == F.col("_rm")), "left")
    usd = F.round(F.try_divide(F.col("amount_ars"), F.col("_rate")), 6).cast("decimal(24,6)")
    return joined.withColumn("amount_usd", usd).drop("_ry", "_rm", "_rate")


def customer_attributes(customers: DataFrame, categories: DataFrame) -> DataFrame:
    """``customer_id -> customer_name, category_id, category_name, category_color``."""
    cats = categories.select(F.col("id").alias("_cat_id"),
                             F.col("name").alias("category_name"),
                             F.col("color").alias("category_color"))
    return (customers.select(F.col("id").alias("customer_id"),
                             F.col("canonical_name").alias("customer_name"),
                             "category_id")
            .join(cats, F.col("category_id") == F.col("_cat_id"), "left")
            .drop("_cat_id"))


def attach_customers(df: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Left-join customer and category attributes on ``customer_id``.

    Used on aggregates keyed by customer, where the hot customer is already
    one row; on row-level data AQE splits the skewed partition.
    """
    return df.join(customer_attributes(customers, categories), "customer_id", "left")


def enrich_ledger(docs: DataFrame, customers: DataFrame, categories: DataFrame,
                  rates: DataFrame) -> DataFrame:
    """The row-level enriched ledger: one row per document."""
    converted = convert_currency(docs, rates)
    enriched = attach_customers(converted, customers, categories)
    return enriched.select(
        "id", "date", "tipo", "punto_venta", "numero", "customer_id",
        "raw_customer_name", "raw_cuit", "amount_ars", "is_refund", "source_file",
        "year", "month", "customer_name", F.col("raw_cuit").alias("cuit"),
        "category_id", "category_name", "category_color", "amount_usd")


def carried_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate for every month with documents, carrying the last usable one forward.

    ``year, month, rate, filled``: a month without a usable rate takes the
    nearest earlier usable rate (``filled`` true), NULL when none exists.
    The month list is bounded by the calendar, so the ordered window over it
    is small.
    """
    months = with_period(docs).select("year", "month").distinct()
    own = usable_rates(rates)
    both = (months.unionByName(own.select("year", "month")).distinct()
            .join(own, ["year", "month"], "left"))
    order = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.select("year", "month", F.col("rate").isNull().alias("filled"),
                          F.last("rate", ignorenulls=True).over(order).alias("rate"))
    return months.join(carried, ["year", "month"], "left")


def monthly_revenue_carried_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly net in pesos and in dollars at the carried-forward rate."""
    filled = carried_rates(docs, rates).select(
        F.col("year").alias("_ry"), F.col("month").alias("_rm"),
        F.col("rate").alias("rate_used"), "filled")
    dated = with_period(docs).join(filled, (F.col("year") == F.col("_ry"))
                                   & (F.col("month") == F.col("_rm")), "left")
    usd = F.round(F.try_divide(F.col("amount_ars"), F.col("rate_used")), 6).cast("decimal(24,6)")
    return (dated.withColumn("_usd", usd)
            .groupBy("year", "month", "rate_used", "filled")
            .agg(F.sum("amount_ars").alias("net_ars"), F.sum("_usd").alias("net_usd")))
