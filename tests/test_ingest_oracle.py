"""Ingest jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from facturo.plans import ingest
from facturo.plans.sql import load_sql

from tests.oracle import assert_matches

JOBS = {
    "header_detection": ingest.run_header_detection,
    "invoice_date_parsing": ingest.run_invoice_date_parsing,
    "field_normalization": ingest.run_field_normalization,
    "amount_text_parsing": ingest.run_amount_text_parsing,
    "credit_note_flagging": ingest.run_credit_note_flagging,
    "rejected_invoice_rows": ingest.run_rejected_invoice_rows,
    "ingest_audit": ingest.run_ingest_audit,
    "reconcile_load": ingest.run_reconcile_load,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_ingest_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(JOBS[name](spark, root), root, load_sql(name))
