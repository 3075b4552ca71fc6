"""Calendar reports: twelve-month statements, running totals, year over year.

Every month of a year gets a row even without documents (a 12-row spine
left-joined to the monthly sums), so charts and totals never skip a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.numbers import zero_money, as_money, growth_percent
from facturo.operators.revenue import gross, in_years, net



def month_spine(df: DataFrame) -> DataFrame:
    """Months 1..12 as ``month int``."""
    return df.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))


def year_months(converted: DataFrame, year: int, amount: str = "amount_ars") -> DataFrame:
    """Months 1..12 of ``year``: gross, net (0 when empty) and has_data."""
    sums = (converted.filter(in_years(year)).groupBy("month")
            .agg(gross(amount).alias("_g"), net(amount).alias("_n"),
                 F.count(F.lit(1)).alias("_docs")))
    return (month_spine(converted).join(sums, "month", "left")
            .select("month",
                    as_money(F.coalesce("_g", zero_money())).alias("gross"),
                    as_money(F.coalesce("_n", zero_money())).alias("net"),
                    F.coalesce(F.col("_docs"), F.lit(0)).alias("documents")))


def annual_statement(converted: DataFrame, year: int) -> DataFrame:
    """Twelve rows of gross, credit, net and has_data, plus a total row.

    credit = max(0, gross - net) per month; the total row (month NULL) sums
    the clamped monthly credits.
    """
    months = year_months(converted, year).select(
        "month", "gross", "net",
        as_money(F.greatest(F.col("gross") - F.col("net"), zero_money())).alias("credit"),
        (F.col("documents") > 0).alias("has_data"))
    total = months.agg(
        F.lit(None).cast("int").alias("month"),
        as_money(F.sum("gross")).alias("gross"),
        as_money(F.sum("net")).alias("net"),
        as_money(F.sum("credit")).alias("credit"),
        F.bool_or("has_data").alias("has_data"))
    cols = ["month", "gross", "credit", "net", "has_data"]
    return months.select(*cols).unionByName(total.select(*cols))


def cumulative_net(converted: DataFrame, year: int) -> DataFrame:
    """Year-to-date running net over the twelve months, flat through gaps."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = year_months(converted, year)
    # Twelve rows: an unpartitioned window is bounded here.
    return months.select("month", "net",
                         as_money(F.sum("net").over(w)).alias("running_net"))


def best_worst_month(converted: DataFrame, year: int) -> DataFrame:
    """Highest and lowest gross among months with gross > 0; later month wins ties."""
    active = year_months(converted, year).filter(F.col("gross") > 0)
    return active.agg(
        F.max_by("month", F.struct("gross", "month")).alias("best_month"),
        F.max("gross").alias("best_gross"),
        F.min_by("month", F.struct(F.col("gross"), (-F.col("month")).alias("m"))).alias(
            "worst_month"),
        F.min("gross").alias("worst_gross"))


def annual_kpis(converted: DataFrame, year: int) -> DataFrame:
    """One year's gross, credit, net and active customers.

    Active customers are the year's customer-summary groups with positive
    net, counted over all of them (not a top list).
    """
    months = annual_statement(converted, year).filter(F.col("month").isNull())
    groups = (converted.filter(in_years(year))
              .groupBy("customer_id", "raw_cuit").agg(net("amount_ars").alias("n"))
              .filter(F.col("n") > 0)
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Both sides are single rows; join them on a constant key.
    return (months.withColumn("_k", F.lit(1))
            .join(groups.withColumn("_k", F.lit(1)), "_k")
            .select("gross", "credit", "net", "active_customers"))


def yoy_monthly(converted: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Twelve months of gross for two years, difference and percent change.

    pct is NULL unless the first year's month is positive.
    """
    sums = (converted.filter(in_years([year_a, year_b]))
            .groupBy("month")
            .agg(F.sum(F.when(~F.col("is_refund") & (F.col("year") == year_a),
                              F.col("amount_ars"))).alias("_a"),
                 F.sum(F.when(~F.col("is_refund") & (F.col("year") == year_b),
                              F.col("amount_ars"))).alias("_b")))
    base = month_spine(converted).join(sums, "month", "left").select(
        "month", as_money(F.coalesce("_a", zero_money())).alias("gross_a"),
        as_money(F.coalesce("_b", zero_money())).alias("gross_b"))
    return base.select(
        "month", "gross_a", "gross_b",
        as_money(F.col("gross_b") - F.col("gross_a")).alias("diff"),
        growth_percent(F.col("gross_a"), F.col("gross_b")).alias("pct"))


def yoy_total(converted: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Both years' gross totals, difference and growth (0 without a base)."""
    totals = (converted.filter(in_years([year_a, year_b]) & ~F.col("is_refund"))
              .agg(F.sum(F.when(F.col("year") == year_a, F.col("amount_ars"))).alias("_a"),
                   F.sum(F.when(F.col("year") == year_b, F.col("amount_ars"))).alias("_b")))
    base = totals.select(as_money(F.coalesce("_a", zero_money())).alias("total_a"),
                         as_money(F.coalesce("_b", zero_money())).alias("total_b"))
    return base.select(
        "total_a", "total_b",
        as_money(F.col("total_b") - F.col("total_a")).alias("diff"),
        growth_percent(F.col("total_a"), F.col("total_b"), F.lit(0)).alias("growth"))


def year_span(converted: DataFrame) -> DataFrame:
    """Every year from the ledger's first to its last, as ``year int``."""
    bounds = converted.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("year"))


def monthly_revenue_dense(converted: DataFrame) -> DataFrame:
    """Gross, net and documents for every month of every year in range."""
    sums = converted.groupBy("year", "month").agg(
        gross("amount_ars").alias("_g"), net("amount_ars").alias("_n"),
        F.count(F.lit(1)).alias("_d"))
    spine = year_span(converted).select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return spine.join(sums, ["year", "month"], "left").select(
        "year", "month",
        as_money(F.coalesce("_g", zero_money())).alias("gross_ars"),
        as_money(F.coalesce("_n", zero_money())).alias("net_ars"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("documents"))
