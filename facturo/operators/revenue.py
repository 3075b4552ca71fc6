"""Revenue measures: headline figures, monthly series and customer totals.

gross is the sum over non-refund documents (NULL when a group has none),
net the sum over all documents; credit notes are stored negative.  Inputs are
documents with ``year``, ``month`` and ``amount_usd`` (see
``ledger.convert_currency``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.numbers import zero_money, as_money, as_usd_total
from facturo.operators.ledger import attach_customers


def gross(col: str) -> Column:
    return F.sum(F.when(~F.col("is_refund"), F.col(col)))


def net(col: str) -> Column:
    return F.sum(F.col(col))


def in_years(years: int | Iterable[int]) -> Column:
    """Date-range predicate for whole calendar years.

    Written on ``date`` rather than ``year(date)`` so Parquet can skip row
    groups by their date statistics.
    """
    ys = sorted({years} if isinstance(years, int) else set(years))
    cond = F.lit(False)
    for y in ys:
        cond = cond | ((F.col("date") >= F.lit(f"{y:04d}-01-01").cast("date"))
                       & (F.col("date") < F.lit(f"{y + 1:04d}-01-01").cast("date")))
    return cond


def global_kpis(converted: DataFrame) -> DataFrame:
    """One row of headline figures over the whole ledger."""
    return converted.agg(
        gross("amount_ars").alias("gross_ars"),
        gross("amount_usd").alias("gross_usd"),
        net("amount_ars").alias("net_ars"),
        net("amount_usd").alias("net_usd"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("is_refund")).alias("credit_notes"),
    )


def monthly_revenue(converted: DataFrame, *keys: str) -> DataFrame:
    """Per calendar month with data, and ``keys`` if any: gross and net in both currencies."""
    return converted.groupBy(*keys, "year", "month").agg(
        gross("amount_ars").alias("gross_ars"),
        gross("amount_usd").alias("gross_usd"),
        net("amount_ars").alias("net_ars"),
        net("amount_usd").alias("net_usd"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("is_refund")).alias("credit_notes"),
    )


def customer_totals(converted: DataFrame) -> DataFrame:
    """Totals per (customer_id, tax id text), before any join.

    Partial aggregation collapses the hot customer inside each task, so the
    shuffle carries one row per key per task.
    """
    return converted.groupBy("customer_id", F.col("raw_cuit").alias("cuit")).agg(
        net("amount_ars").alias("net_ars"),
        net("amount_usd").alias("net_usd"),
        gross("amount_ars").alias("gross_ars"),
        gross("amount_usd").alias("gross_usd"),
        F.count_if(~F.col("is_refund")).alias("invoices"),
        F.count_if(F.col("is_refund")).alias("credit_notes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


SUMMARY_COLUMNS = ["customer_id", "customer_name", "cuit", "category_id", "category_name",
                   "category_color", "net_ars", "net_usd", "gross_ars", "gross_usd",
                   "invoices", "credit_notes", "first_date", "last_date"]


def summary_order() -> list[Column]:
    """Net pesos descending, then customer id (NULL last), then tax id."""
    return [F.col("net_ars").desc(), F.col("customer_id").asc_nulls_last(),
            F.col("cuit").asc_nulls_last()]


def customer_summary(converted: DataFrame, customers: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Customer totals with positive net pesos, with name and category.

    A customer with two tax ids forms two groups; documents with no customer
    form one group per tax id.
    """
    totals = customer_totals(converted).filter(F.col("net_ars") > 0)
    return attach_customers(totals, customers, categories).select(*SUMMARY_COLUMNS)


def yearly_trend(converted: DataFrame) -> DataFrame:
    """Gross and net per year, both currencies, NULL taken as zero."""
    z2, z6 = zero_money(), F.lit(0).cast("decimal(34,6)")
    agg = converted.groupBy("year").agg(
        gross("amount_ars").alias("g_ars"), net("amount_ars").alias("n_ars"),
        gross("amount_usd").alias("g_usd"), net("amount_usd").alias("n_usd"))
    return agg.select(
        "year",
        as_money(F.coalesce("g_ars", z2)).alias("gross_ars"),
        as_money(F.coalesce("n_ars", z2)).alias("net_ars"),
        as_usd_total(F.coalesce("g_usd", z6)).alias("gross_usd"),
        as_usd_total(F.coalesce("n_usd", z6)).alias("net_usd"))


def two_year_monthly(converted: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Monthly gross in both currencies for two years, long form."""
    return (converted.filter(in_years([year_a, year_b]))
            .groupBy("year", "month")
            .agg(gross("amount_ars").alias("gross_ars"),
                 gross("amount_usd").alias("gross_usd")))


def category_monthly(converted: DataFrame, customers: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Gross per category and month, uncategorised documents left out.

    Documents are first summed per (customer, month); the category lookup
    joins those sums.
    """
    per_customer = converted.groupBy("customer_id", "year", "month").agg(
        gross("amount_ars").alias("g_ars"), gross("amount_usd").alias("g_usd"))
    tagged = attach_customers(per_customer, customers, categories).filter(
        F.col("category_id").isNotNull())
    return (tagged.groupBy("category_id", "category_name", "category_color", "year", "month")
            .agg(as_money(F.sum("g_ars")).alias("gross_ars"),
                 as_usd_total(F.sum("g_usd")).alias("gross_usd")))


def point_of_sale_revenue(docs: DataFrame) -> DataFrame:
    """Gross and net pesos per year and point of sale."""
    return (docs.groupBy(F.year("date").alias("year"), "punto_venta")
            .agg(gross("amount_ars").alias("gross_ars"), net("amount_ars").alias("net_ars"),
                 F.count(F.lit(1)).alias("documents")))


def customer_monthly_matrix(docs: DataFrame) -> DataFrame:
    """Gross and net pesos per customer and month; NULL customer is a group."""
    return (docs.groupBy("customer_id", F.year("date").alias("year"),
                         F.month("date").alias("month"))
            .agg(gross("amount_ars").alias("gross_ars"), net("amount_ars").alias("net_ars"),
                 F.count(F.lit(1)).alias("documents")))


def load_preview(docs: DataFrame) -> DataFrame:
    """Per year: gross (0 when none), net and row count, as a pre-load check."""
    return (docs.groupBy(F.year("date").alias("year"))
            .agg(as_money(F.coalesce(gross("amount_ars"), F.lit(0))).alias("gross_ars"),
                 net("amount_ars").alias("net_ars"),
                 F.count(F.lit(1)).alias("rows")))


def select_currency(df: DataFrame, currency: str = "ARS",
                    measures: Iterable[str] = ("gross", "net")) -> DataFrame:
    """Pick the peso or dollar version of each measure, renamed without suffix.

    ``gross_ars``/``gross_usd`` become ``gross`` and so on; totals are not
    converted, only chosen.
    """
    suffix = "usd" if currency.upper() == "USD" else "ars"
    out = df
    for m in measures:
        out = out.withColumnRenamed(f"{m}_{suffix}", m)
        other = "ars" if suffix == "usd" else "usd"
        if f"{m}_{other}" in out.columns:
            out = out.drop(f"{m}_{other}")
    return out
