"""Explicit schemas of the stored tables and raw inputs.

Reading with a declared schema skips inference, fails fast on a drifted file
and keeps decimal money types exact, so sums never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
USD = T.DecimalType(24, 6)
RATE = T.DecimalType(18, 6)

SHEET_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

FX_QUOTES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("quote_date", T.StringType()),
    T.StructField("rate", T.StringType()),
])

FISCAL_DOCS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("punto_venta", T.IntegerType()),
    T.StructField("numero", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("raw_customer_name", T.StringType()),
    T.StructField("raw_cuit", T.StringType()),
    T.StructField("amount_ars", MONEY),
    T.StructField("is_refund", T.BooleanType()),
    T.StructField("source_file", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

CUSTOMER_ALIASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("alias_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rate", RATE),
])

DUPLICATE_REVIEW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name_a", T.StringType()),
    T.StructField("name_b", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("resolved_at", T.TimestampType()),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

TABLES = {
    "sheet_rows": SHEET_ROWS,
    "fx_quotes": FX_QUOTES,
    "fiscal_docs": FISCAL_DOCS,
    "customers": CUSTOMERS,
    "customer_aliases": CUSTOMER_ALIASES,
    "categories": CATEGORIES,
    "category_rules": CATEGORY_RULES,
    "exchange_rates": EXCHANGE_RATES,
    "duplicate_review": DUPLICATE_REVIEW,
    "review_decisions": REVIEW_DECISIONS,
}
