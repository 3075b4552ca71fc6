"""Dashboard report jobs over the stored tables under ``root``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators import categories as cat_ops
from facturo.operators import customers as cust_ops
from facturo.operators import books, periods, quality, revenue
from facturo.operators.ledger import (convert_currency, enrich_ledger,
                                     monthly_revenue_carried_rates)
from facturo.operators.ranking import global_rank
from facturo.operators.requests import ReportRequest, answer_requests
from facturo.operators.review import pending_reviews, review_queue
from facturo.functions.labels import label_monthly
from facturo.sources.tables import read_table

# Report parameters of the dashboard pages.
YEAR = 2025
YEAR_A, YEAR_B = 2024, 2025
FILTER_CATEGORY, FILTER_SEARCH = 3, "rio"
SEARCH_CATEGORY, SEARCH_TEXT, SEARCH_CURRENCY = 2, "mar", "USD"
TRACKED_CUSTOMER = 7310459822641109873

#: One request with each kind of filter, and one that mixes them.
REQUESTS = (ReportRequest(), ReportRequest(years=(2024, 2025)), ReportRequest(category_id=2),
            ReportRequest(customer_id=TRACKED_CUSTOMER),
            ReportRequest(years=(2025,), category_id=1, search="d'el_sur"))


def converted_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents with period and dollar amount."""
    return convert_currency(read_table(spark, root, "fiscal_docs"),
                            read_table(spark, root, "exchange_rates"))


def summary_of(spark: SparkSession, root: str, converted: DataFrame) -> DataFrame:
    return revenue.customer_summary(converted, read_table(spark, root, "customers"),
                                    read_table(spark, root, "categories"))


def run_ledger_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return enrich_ledger(*(read_table(spark, root, n) for n in
                           ("fiscal_docs", "customers", "categories", "exchange_rates")))


def run_global_kpis(spark: SparkSession, root: str) -> DataFrame:
    return revenue.global_kpis(converted_docs(spark, root))


def run_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(converted_docs(spark, root))


def run_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    conv = converted_docs(spark, root)
    return cust_ops.rank_summary(summary_of(spark, root, conv))


def filtered_summary(spark: SparkSession, root: str, year: int, category_id: int,
                     search: str) -> DataFrame:
    """The customer summary of one year, for one category and part of a name, not ranked."""
    conv = converted_docs(spark, root).filter(revenue.in_years(year))
    pattern = f"%{search.replace(chr(39), '')}%"
    return (summary_of(spark, root, conv)
            .filter((F.col("category_id") == F.lit(category_id))
                    & F.col("customer_name").ilike(pattern)))


def run_customer_summary_filtered(spark: SparkSession, root: str, year: int = YEAR,
                                  category_id: int = FILTER_CATEGORY,
                                  search: str = FILTER_SEARCH) -> DataFrame:
    summary = filtered_summary(spark, root, year, category_id, search)
    return global_rank(summary, revenue.summary_order()).select(
        "rank", "customer_id", "customer_name", "cuit", "category_id", "net_ars", "gross_ars",
        "invoices", "credit_notes", "first_date", "last_date")


def run_two_year_monthly(spark: SparkSession, root: str, year_a: int = YEAR_A,
                         year_b: int = YEAR_B) -> DataFrame:
    return revenue.two_year_monthly(converted_docs(spark, root), year_a, year_b)


def run_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return revenue.category_monthly(converted_docs(spark, root),
                                    read_table(spark, root, "customers"),
                                    read_table(spark, root, "categories"))


def run_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return revenue.yearly_trend(converted_docs(spark, root))


def run_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.category_mix(summary_of(spark, root, converted_docs(spark, root)))


def run_category_share(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.category_share(summary_of(spark, root, converted_docs(spark, root)))


def run_category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.category_scorecard(read_table(spark, root, "categories"),
                                      summary_of(spark, root, converted_docs(spark, root)))


def run_annual_statement(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return periods.annual_statement(converted_docs(spark, root), year)


def run_cumulative_net(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return periods.cumulative_net(converted_docs(spark, root), year)


def run_best_worst_month(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return periods.best_worst_month(converted_docs(spark, root), year)


def run_annual_kpis(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return periods.annual_kpis(converted_docs(spark, root), year)


def run_yoy_monthly(spark: SparkSession, root: str, year_a: int = YEAR_A,
                    year_b: int = YEAR_B) -> DataFrame:
    return periods.yoy_monthly(converted_docs(spark, root), year_a, year_b)


def run_yoy_total(spark: SparkSession, root: str, year_a: int = YEAR_A,
                  year_b: int = YEAR_B) -> DataFrame:
    return periods.yoy_total(converted_docs(spark, root), year_a, year_b)


def run_monthly_revenue_dense(spark: SparkSession, root: str) -> DataFrame:
    return periods.monthly_revenue_dense(converted_docs(spark, root))


def run_customer_history(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    return cust_ops.customer_history(converted_docs(spark, root), limit)


def run_top_customers(spark: SparkSession, root: str, year: int = YEAR, k: int = 5) -> DataFrame:
    conv = converted_docs(spark, root)
    all_time = cust_ops.top_customers(summary_of(spark, root, conv), k)
    one_year = cust_ops.top_customers(
        summary_of(spark, root, conv.filter(revenue.in_years(year))), k)
    cols = ["rank", "customer_id", "customer_name", "cuit", "net_ars", "net_usd"]
    return (all_time.select(F.lit("all").alias("scope"), *cols)
            .unionByName(one_year.select(F.lit(str(year)).alias("scope"), *cols)))


def run_rank_vs_leader(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cust_ops.rank_vs_leader(summary_of(spark, root, converted_docs(spark, root)), k)


def run_top_customer_union(spark: SparkSession, root: str, year_a: int = YEAR_A,
                           year_b: int = YEAR_B) -> DataFrame:
    conv = converted_docs(spark, root)
    return cust_ops.top_customer_union(
        summary_of(spark, root, conv.filter(revenue.in_years(year_a))),
        summary_of(spark, root, conv.filter(revenue.in_years(year_b))))


def run_compare_top_customers(spark: SparkSession, root: str, year_a: int = YEAR_A,
                              year_b: int = YEAR_B) -> DataFrame:
    conv = converted_docs(spark, root)
    return cust_ops.compare_top_customers(
        summary_of(spark, root, conv.filter(revenue.in_years(year_a))),
        summary_of(spark, root, conv.filter(revenue.in_years(year_b))))


def run_search_customers(spark: SparkSession, root: str, text: str = SEARCH_TEXT,
                         category_id: int = SEARCH_CATEGORY,
                         currency: str = SEARCH_CURRENCY) -> DataFrame:
    return cust_ops.search_customers(summary_of(spark, root, converted_docs(spark, root)),
                                     text, category_id, currency)


def run_customer_evolution(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    conv = converted_docs(spark, root)
    top = cust_ops.top_customers(summary_of(spark, root, conv), k)
    return cust_ops.customer_evolution(conv, top)


def run_customer_yearly(spark: SparkSession, root: str,
                        customer_id: int = TRACKED_CUSTOMER) -> DataFrame:
    return cust_ops.customer_yearly(converted_docs(spark, root), customer_id)


def run_top_customers_per_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cust_ops.top_customers_per_year(converted_docs(spark, root),
                                           read_table(spark, root, "customers"), k)


def run_label_report(spark: SparkSession, root: str) -> DataFrame:
    return label_monthly(revenue.monthly_revenue(converted_docs(spark, root)))


def run_list_categories(spark: SparkSession, root: str) -> DataFrame:
    cats = read_table(spark, root, "categories")
    return global_rank(cats.select("id", "name", "color"), [F.col("name"), F.col("id")])


def run_list_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    rates = read_table(spark, root, "exchange_rates")
    return global_rank(rates.select("year", "month", "rate"), [F.col("year"), F.col("month")])


def run_review_queue(spark: SparkSession, root: str) -> DataFrame:
    return review_queue(read_table(spark, root, "duplicate_review"))


def run_pending_review_count(spark: SparkSession, root: str) -> DataFrame:
    return pending_reviews(read_table(spark, root, "duplicate_review"))


def run_load_preview(spark: SparkSession, root: str) -> DataFrame:
    return revenue.load_preview(read_table(spark, root, "fiscal_docs"))


def run_point_of_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.point_of_sale_revenue(read_table(spark, root, "fiscal_docs"))


def run_customer_monthly_matrix(spark: SparkSession, root: str) -> DataFrame:
    return revenue.customer_monthly_matrix(read_table(spark, root, "fiscal_docs"))


def run_missing_rate_months(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_rate_months(read_table(spark, root, "fiscal_docs"),
                                       read_table(spark, root, "exchange_rates"))


def run_duplicate_document_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_documents(read_table(spark, root, "fiscal_docs"))


def run_multi_taxid_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_taxid_customers(read_table(spark, root, "fiscal_docs"))


def run_alias_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.alias_conflicts(read_table(spark, root, "customer_aliases"))


def run_customer_churn(spark: SparkSession, root: str, year_a: int = YEAR_A,
                       year_b: int = YEAR_B) -> DataFrame:
    return cust_ops.customer_churn(converted_docs(spark, root),
                                   read_table(spark, root, "customers"), year_a, year_b)


def run_credit_note_ratio(spark: SparkSession, root: str) -> DataFrame:
    return cust_ops.credit_note_ratio(converted_docs(spark, root))


def run_monthly_rate_gaps_filled(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_carried_rates(read_table(spark, root, "fiscal_docs"),
                                         read_table(spark, root, "exchange_rates"))


def run_report_requests(spark: SparkSession, root: str,
                        requests: Sequence[ReportRequest] = REQUESTS) -> DataFrame:
    """Monthly revenue for every request of a batch."""
    return answer_requests(converted_docs(spark, root), read_table(spark, root, "customers"),
                           read_table(spark, root, "categories"), requests)


def run_annual_book(spark: SparkSession, root: str) -> DataFrame:
    """Annual pages of every year, in both currencies."""
    return books.annual_book(converted_docs(spark, root))


def run_category_book(spark: SparkSession, root: str) -> DataFrame:
    """Category figures of every year and of all time, in both currencies."""
    return books.category_book(converted_docs(spark, root), read_table(spark, root, "customers"),
                               read_table(spark, root, "categories"))


def run_customer_year_book(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rank of every customer in every year, in both currencies."""
    return books.customer_year_book(converted_docs(spark, root))
