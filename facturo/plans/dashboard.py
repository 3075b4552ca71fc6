"""Dashboard refresh: build the ledger once, write every report as a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from facturo.functions.labels import label_monthly
from facturo.operators import categories as cat_ops
from facturo.operators import customers as cust_ops
from facturo.operators import estimates, periods, revenue
from facturo.operators.ledger import convert_currency, customer_attributes
from facturo.operators.review import pending_reviews, review_queue
from facturo.plans import reports
from pyspark.sql import types as T
from facturo.session import work_dir
from facturo.sources.sinks import export_json, read_json, write_snapshot
from facturo.sources.tables import read_table

log = logging.getLogger(__name__)

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("gross_ars", T.DecimalType(28, 2)), T.StructField("gross_usd", T.DecimalType(34, 6)),
    T.StructField("net_ars", T.DecimalType(28, 2)), T.StructField("net_usd", T.DecimalType(34, 6)),
    T.StructField("documents", T.LongType()), T.StructField("credit_notes", T.LongType()),
])


def dashboard_reports(converted: DataFrame, customers: DataFrame, categories: DataFrame,
                      queue: DataFrame, year: int = reports.YEAR, year_a: int = reports.YEAR_A,
                      year_b: int = reports.YEAR_B) -> dict[str, DataFrame]:
    """Every dashboard report from one converted-document table."""
    summary = revenue.customer_summary(converted, customers, categories)
    summary_y = revenue.customer_summary(converted.filter(revenue.in_years(year)), customers,
                                         categories)
    summary_a = revenue.customer_summary(converted.filter(revenue.in_years(year_a)), customers,
                                         categories)
    summary_b = revenue.customer_summary(converted.filter(revenue.in_years(year_b)), customers,
                                         categories)
    monthly = revenue.monthly_revenue(converted)
    return {
        "global_kpis": revenue.global_kpis(converted),
        "monthly_revenue": monthly,
        "monthly_labels": label_monthly(monthly),
        "yearly_trend": revenue.yearly_trend(converted),
        "customer_summary": cust_ops.rank_summary(summary),
        "top_customers": cust_ops.top_customers(summary),
        "top_customers_year": cust_ops.top_customers(summary_y),
        "rank_vs_leader": cust_ops.rank_vs_leader(summary),
        "category_mix": cat_ops.category_mix(summary),
        "category_scorecard": cat_ops.category_scorecard(categories, summary),
        "category_monthly": revenue.category_monthly(converted, customers, categories),
        "annual_statement": periods.annual_statement(converted, year),
        "annual_kpis": periods.annual_kpis(converted, year),
        "best_worst_month": periods.best_worst_month(converted, year),
        "cumulative_net": periods.cumulative_net(converted, year),
        "yoy_monthly": periods.yoy_monthly(converted, year_a, year_b),
        "yoy_total": periods.yoy_total(converted, year_a, year_b),
        "compare_top_customers": cust_ops.compare_top_customers(summary_a, summary_b),
        "customer_evolution": cust_ops.customer_evolution(
            converted, cust_ops.top_customers(summary)),
        "review_queue": review_queue(queue),
        "pending_review_count": pending_reviews(queue),
    }


def refresh_dashboard(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Build the converted ledger once, then write each report under ``out_dir``.

    Returns ``report, rows, path`` for the written tables.  The ledger is
    materialised as a table first so the twenty reports read stored data
    instead of re-running the joins.
    """
    docs = read_table(spark, root, "fiscal_docs")
    converted = write_snapshot(
        convert_currency(docs, read_table(spark, root, "exchange_rates")),
        f"{out_dir}/_ledger", partition_by=["year"])
    built = dashboard_reports(converted, read_table(spark, root, "customers"),
                              read_table(spark, root, "categories"),
                              read_table(spark, root, "duplicate_review"))
    index = []
    for name, df in built.items():
        path = f"{out_dir}/{name}"
        written = write_snapshot(df, path)
        index.append((name, written.count(), path))
        log.info("wrote report %s", name)
    return spark.createDataFrame(index, "report string, rows long, path string")


def run_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard(spark, root, work_dir(spark, "dashboard"))


def run_report_export_json(spark: SparkSession, root: str) -> DataFrame:
    """Write monthly revenue as JSON lines (nulls kept) and read it back."""
    path = work_dir(spark, "monthly_revenue_json")
    export_json(reports.run_monthly_revenue(spark, root), path)
    return read_json(spark, path, MONTHLY_SCHEMA)


def run_approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return estimates.monthly_active_customers(read_table(spark, root, "fiscal_docs"))


def run_approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "fiscal_docs").select(
        "customer_id", "amount_ars", "is_refund")
    attrs = customer_attributes(read_table(spark, root, "customers"),
                                read_table(spark, root, "categories"))
    ledger = docs.join(attrs.select("customer_id", "category_name"), "customer_id", "left")
    return estimates.ticket_quantiles(ledger)


