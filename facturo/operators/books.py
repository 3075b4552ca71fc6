"""Reports for every year at once, in pesos and in dollars.

Each book sums the documents once; years, currencies and all-time figures are then made
from the sums.  Dollars are converted for each document, never from peso totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.numbers import as_money, as_usd_total, growth_percent, percent_of
from facturo.operators.ledger import attach_customers
from facturo.operators.ranking import rank_within
from facturo.operators.revenue import gross, monthly_revenue, net
from facturo.session import stored

_ALL_TIME = 0


def _by_currency(*measures: str) -> Column:
    """One struct for each currency with its ``measures``; use with ``F.inline``."""
    return F.array(*[
        F.struct(F.lit(currency.upper()).alias("currency"),
                 *[as_usd_total(F.coalesce(f"{m}_{currency}", F.lit(0))).alias(m) for m in measures])
        for currency in ("ars", "usd")])


def annual_book(converted: DataFrame) -> DataFrame:
    """Twelve months and a total (month NULL) for every currency and year.

    ``credit`` is how far gross exceeds net, ``running_net`` the net of the year so far,
    and ``prev_gross`` the gross of the same month a year before, 0 in the first year.
    """
    sums = stored(monthly_revenue(converted), "monthly-sums")
    spine = (sums.agg(F.min("year").alias("first"), F.max("year").alias("last"))
             .select(F.explode(F.sequence("first", "last")).alias("year"))
             .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    months = (spine.join(sums, ["year", "month"], "left")
              .select("year", "month", F.inline(_by_currency("gross", "net"))))
    before = Window.partitionBy("currency", "month").orderBy("year")
    so_far = Window.partitionBy("currency", "year").orderBy("month")
    months = months.select(
        "currency", "year", "month", "gross", "net",
        as_usd_total(F.greatest(F.col("gross") - F.col("net"), F.lit(0))).alias("credit"),
        as_usd_total(F.sum("net").over(so_far)).alias("running_net"),
        F.coalesce(F.lag("gross").over(before), as_usd_total(F.lit(0))).alias("prev_gross"))
    totals = months.groupBy("currency", "year").agg(
        *[as_usd_total(F.sum(c)).alias(c) for c in ("gross", "credit", "net", "prev_gross")])

    def finished(rows: DataFrame, month: Column, running: str, without_base: Column | None):
        change = growth_percent(F.col("prev_gross"), F.col("gross"), without_base, 1, 28)
        return rows.select("currency", "year", month.cast("int").alias("month"), "gross", "credit",
                           "net", F.col(running).alias("running_net"), "prev_gross",
                           change.alias("change_pct"))

    return (finished(months, F.col("month"), "running_net", None)
            .unionByName(finished(totals, F.lit(None), "net", F.lit(0))))


def category_book(converted: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Net, customers, share and average of every category, by year and for all time (year NULL).

    A customer counts in a period if its net pesos there are positive, so years need not
    add up to all time.
    """
    by_year = stored(converted.groupBy("customer_id", "raw_cuit", "year").agg(
        net("amount_ars").alias("net_ars"), net("amount_usd").alias("net_usd")), "customer-years")
    ever = by_year.groupBy("customer_id", "raw_cuit").agg(
        as_money(F.sum("net_ars")).alias("net_ars"), as_usd_total(F.sum("net_usd")).alias("net_usd"))
    summaries = by_year.unionByName(ever.withColumn("year", F.lit(_ALL_TIME))).filter("net_ars > 0")
    found = (attach_customers(summaries, customers, categories).groupBy("year", "category_id")
             .agg(F.sum("net_ars").alias("net_ars"), F.sum("net_usd").alias("net_usd"),
                  F.count(F.lit(1)).alias("customers")))
    # One row that lists the years, for each category to repeat.
    years = by_year.agg(F.array_append(F.collect_set("year"), F.lit(_ALL_TIME)).alias("years"))
    grid = (categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                              F.lit(1).alias("one"))
            .join(F.broadcast(years.filter("size(years) > 1").withColumn("one", F.lit(1))), "one")
            .select("category_id", "category_name", F.explode("years").alias("year")))
    rows = (grid.join(found, ["year", "category_id"], "left")
            .select("year", "category_id", "category_name",
                    F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.inline(_by_currency("net"))))
    total = F.sum("net").over(Window.partitionBy("currency", "year"))
    average = F.when(F.col("customers") > 0, F.round(F.try_divide("net", "customers"), 2))
    return rows.select(
        "currency", F.when(F.col("year") != _ALL_TIME, F.col("year")).alias("year"), "category_id",
        "category_name", "net", "customers", percent_of(F.col("net"), total, 1, 28).alias("share"),
        as_money(F.coalesce(average, F.lit(0))).alias("avg_ticket"))


def customer_year_book(converted: DataFrame) -> DataFrame:
    """Revenue and rank of every customer in every year of the ledger, with or without documents.

    Ranks go by net, then by customer id; no task has to hold all customers of a year.
    """
    sums = stored(converted.groupBy("customer_id", "year").agg(
        gross("amount_ars").alias("gross_ars"), gross("amount_usd").alias("gross_usd"),
        net("amount_ars").alias("net_ars"), net("amount_usd").alias("net_usd")), "customer-years")
    span = sums.agg(F.min("year").alias("first"), F.max("year").alias("last"), F.lit(1).alias("one"))
    grid = (sums.filter("customer_id is not null").select("customer_id", F.lit(1).alias("one"))
            .distinct().join(F.broadcast(span), "one")
            .select("customer_id", F.explode(F.sequence("first", "last")).alias("year")))
    full = (grid.join(sums, ["customer_id", "year"], "left").select(
        "customer_id", "year",
        *[as_type(F.coalesce(f"{m}_{c}", F.lit(0))).alias(f"{m}_{c}")
          for m in ("gross", "net") for c, as_type in (("ars", as_money), ("usd", as_usd_total))]))
    for currency in ("ars", "usd"):
        full = rank_within(full, ["year"], [F.desc(f"net_{currency}"), F.asc("customer_id")],
                           f"rank_{currency}")
    return full.select("customer_id", "year", "gross_ars", "gross_usd", "net_ars", "net_usd",
                       "rank_ars", "rank_usd")
