"""Ingest jobs: export rows under ``root`` to headers, typed rows and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturo.operators import cleaning, reconciliation
from facturo.session import stored
from facturo.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def _data(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = _rows(spark, root)
    headers = cleaning.detect_headers(rows)
    return headers, cleaning.data_rows(rows, headers)


def run_header_detection(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.header_report(cleaning.detect_headers(_rows(spark, root)))


def run_invoice_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_dates(_data(spark, root)[1])


def run_field_normalization(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_fields(_data(spark, root)[1])


def run_amount_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_amounts(_data(spark, root)[1])


def run_credit_note_flagging(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.flag_credit_notes(_data(spark, root)[1])


def run_invoice_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_invoices(_data(spark, root)[1])


def run_rejected_invoice_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean rows and, beside them, what was rejected; returns the latter."""
    headers, data = _data(spark, root)
    stored(cleaning.clean_invoices(data), "invoices")
    return stored(cleaning.rejected_rows(headers, data), "rejected-rows")


def run_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    headers, data = _data(spark, root)
    return cleaning.ingest_audit(headers, cleaning.clean_invoices(data))


def run_reconcile_load(spark: SparkSession, root: str) -> DataFrame:
    """Balance of exported and stored documents by file; missing documents are stored beside it."""
    rows, docs = _rows(spark, root), read_table(spark, root, "fiscal_docs")
    compared = stored(reconciliation.compare_documents(
        cleaning.clean_invoices(_data(spark, root)[1]), docs), "compared-documents")
    stored(compared.filter("missing > 0").select(*reconciliation.DOCUMENT, "missing"),
           "missing-documents")
    return reconciliation.file_balance(rows.select("source_file").distinct(), compared)
