"""Customer reports: rankings, top lists, comparisons and yearly series.

All of them start from the customer summary (``revenue.customer_summary``):
one row per (customer id, tax id text) with positive net pesos, in summary
order (net pesos descending, customer id with NULL last, tax id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.numbers import zero_money, as_money, as_usd_total, percent_of
from facturo.operators.periods import year_span
from facturo.operators.ranking import global_rank, top_k, top_k_per_group
from facturo.operators.revenue import gross, in_years, net, summary_order



def rank_summary(summary: DataFrame) -> DataFrame:
    """Number every summary row in summary order, distributed."""
    return global_rank(summary, summary_order())


def top_customers(summary: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` summary rows, numbered 1..k."""
    return top_k(summary, summary_order(), k)


def top_customer_union(summary_a: DataFrame, summary_b: DataFrame, k: int = 8) -> DataFrame:
    """Distinct customer ids among the first ``k`` rows of either summary."""
    a = top_k(summary_a, summary_order(), k).select("customer_id")
    b = top_k(summary_b, summary_order(), k).select("customer_id")
    return a.union(b).distinct()


def short_name(col: str = "customer_name", words: int = 3):
    """The first ``words`` space-separated words of a name."""
    return F.substring_index(F.col(col), " ", words)


def compare_top_customers(summary_a: DataFrame, summary_b: DataFrame, per_year: int = 8,
                          k: int = 10) -> DataFrame:
    """Top customers of two years side by side, ten largest by two-year sum.

    Candidates are the non-NULL ids among each year's first ``per_year``
    rows; their net comes from each year's full summary (0 if absent).
    """
    cands = top_customer_union(summary_a, summary_b, per_year).filter(
        F.col("customer_id").isNotNull())
    per_a = summary_a.groupBy("customer_id").agg(F.sum("net_ars").alias("_a"),
                                                 F.max("customer_name").alias("_na"))
    per_b = summary_b.groupBy("customer_id").agg(F.sum("net_ars").alias("_b"),
                                                 F.max("customer_name").alias("_nb"))
    both = (cands.join(per_a, "customer_id", "left").join(per_b, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("_na", "_nb").alias("customer_name"),
                    as_money(F.coalesce("_a", zero_money())).alias("net_a"),
                    as_money(F.coalesce("_b", zero_money())).alias("net_b"))
            .filter((F.col("net_a") > 0) | (F.col("net_b") > 0))
            .withColumn("total", as_money(F.col("net_a") + F.col("net_b")))
            .withColumn("short_name", short_name()))
    order = [F.col("total").desc(), F.col("customer_id").asc()]
    return top_k(both.select("customer_id", "short_name", "net_a", "net_b", "total"),
                 order, k)


def search_customers(summary: DataFrame, text: str, category_id: int | None = None,
                     currency: str = "ARS") -> DataFrame:
    """Filter the summary by category and literal case-insensitive name text.

    ``%`` and ``_`` are plain characters here; a NULL name counts as empty.
    Rows are re-numbered by net in the chosen currency (NULL last).
    """
    value = "net_usd" if currency.upper() == "USD" else "net_ars"
    out = summary
    if category_id is not None:
        out = out.filter(F.col("category_id") == F.lit(category_id))
    out = out.filter(F.lower(F.coalesce(F.col("customer_name"), F.lit(""))).contains(
        text.lower()))
    order = [F.col(value).desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
             F.col("cuit").asc_nulls_last()]
    return global_rank(out.select("customer_id", "cuit", "customer_name", "net_usd",
                                  "net_ars"), order)


def rank_vs_leader(summary: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` by net pesos with each value as a percent of the leader's.

    Ranking is by pesos even for the dollar percent, so pct_usd can exceed
    100.  A NULL dollar total counts as 0.
    """
    top = top_customers(summary, k)
    # k rows: an unpartitioned window over them is bounded.
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lead_ars = F.first("net_ars").over(w)
    lead_usd = F.first("net_usd").over(w)
    usd = F.coalesce(F.col("net_usd"), F.lit(0))
    return top.select(
        "rank", "customer_id", "cuit", "net_usd",
        percent_of(F.col("net_ars"), lead_ars).alias("pct_ars"),
        percent_of(usd, F.coalesce(lead_usd, F.lit(0))).alias("pct_usd"))


def top_customers_per_year(converted: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-net customer groups of every year."""
    totals = (converted.groupBy("year", "customer_id", F.col("raw_cuit").alias("cuit"))
              .agg(net("amount_ars").alias("net_ars"))
              .filter(F.col("net_ars") > 0))
    ranked = top_k_per_group(totals, ["year"], [F.col("net_ars").desc(),
                                                F.col("customer_id").asc_nulls_last(),
                                                F.col("cuit").asc_nulls_last()], k)
    names = customers.select(F.col("id").alias("customer_id"),
                             F.col("canonical_name").alias("customer_name"))
    return (ranked.join(names, "customer_id", "left")
            .select("year", "rank", "customer_id", "customer_name", "cuit", "net_ars"))


def customer_evolution(converted: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Yearly gross pesos for the given customers, zero-filled over all years.

    Totals are keyed by customer id over its whole history and all tax ids.
    """
    ids = customer_ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    sums = (converted.join(F.broadcast(ids), "customer_id", "left_semi")
            .groupBy("customer_id", "year").agg(gross("amount_ars").alias("_g")))
    grid = _id_year_grid(ids, converted)
    return grid.join(sums, ["customer_id", "year"], "left").select(
        "customer_id", "year", as_money(F.coalesce("_g", zero_money())).alias("gross_ars"))


def _id_year_grid(ids: DataFrame, converted: DataFrame) -> DataFrame:
    """Every (customer id, year) pair over the ledger's year range."""
    bounds = converted.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    # The bounds are one row, broadcast and joined on a constant key.
    return (ids.withColumn("_k", F.lit(1))
            .join(F.broadcast(bounds.withColumn("_k", F.lit(1))), "_k")
            .select("customer_id", F.explode(F.sequence("_lo", "_hi")).alias("year")))


def customer_yearly(converted: DataFrame, customer_id: int) -> DataFrame:
    """One customer's gross per year in both currencies, zero-filled."""
    sums = (converted.filter(F.col("customer_id") == F.lit(customer_id))
            .groupBy("year").agg(gross("amount_ars").alias("_g"),
                                 gross("amount_usd").alias("_u")))
    return year_span(converted).join(sums, "year", "left").select(
        "year", as_money(F.coalesce("_g", zero_money())).alias("gross_ars"),
        as_usd_total(F.coalesce("_u", F.lit(0))).alias("gross_usd"))


def customer_history(converted: DataFrame, limit: int = 200,
                     customer_ids: Sequence[int] | None = None) -> DataFrame:
    """Each customer's latest ``limit`` documents, newest first (pos 1..limit)."""
    rows = converted.filter(F.col("customer_id").isNotNull())
    if customer_ids is not None:
        rows = rows.filter(F.col("customer_id").isin(list(customer_ids)))
    ranked = top_k_per_group(rows, ["customer_id"], [F.col("date").desc(), F.col("id").asc()],
                             limit, name="pos")
    return ranked.select("customer_id", "pos", "id", "date", "tipo", "amount_ars",
                         "amount_usd", "is_refund", "source_file")


def customer_churn(converted: DataFrame, customers: DataFrame, year_a: int,
                   year_b: int) -> DataFrame:
    """Customers with positive net pesos in ``year_a`` and no document in ``year_b``.

    Summed per customer id over all tax ids; both years are pre-aggregated
    per customer before the anti join, so the hot customer is one row.
    """
    active = (converted.filter(in_years(year_a) & F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(as_money(net("amount_ars")).alias("net_a"), F.max("date").alias("last_date"))
              .filter(F.col("net_a") > 0))
    later = (converted.filter(in_years(year_b) & F.col("customer_id").isNotNull())
             .select("customer_id").distinct())
    names = customers.select(F.col("id").alias("customer_id"),
                             F.col("canonical_name").alias("customer_name"))
    return (active.join(later, "customer_id", "left_anti").join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "net_a", "last_date"))


def credit_note_ratio(converted: DataFrame) -> DataFrame:
    """Credit notes as a percent of gross pesos per customer and year (gross > 0)."""
    per = (converted.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "year")
           .agg(gross("amount_ars").alias("gross_ars"),
                F.sum(F.when(F.col("is_refund"), -F.col("amount_ars"))).alias("_credit"))
           .filter(F.col("gross_ars") > 0))
    credit = as_money(F.coalesce(F.col("_credit"), zero_money()))
    return per.select("customer_id", "year", as_money(F.col("gross_ars")).alias("gross_ars"),
                      credit.alias("credit_ars"),
                      percent_of(credit, F.col("gross_ars")).alias("credit_pct"))
