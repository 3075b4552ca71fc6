"""Merging of approved duplicates against a plain model, and laws of the written tables."""

import os

import pytest
from pyspark.sql import functions as F

from facturo.operators import merging
from facturo.sources.tables import read_table


def tables(spark, root):
    return [read_table(spark, root, n) for n in
            ("duplicate_review", "customer_aliases", "customers", "fiscal_docs")]


def test_chains_choices_and_swapped_pairs(spark):
    # Made-up customers: 3, 8 and 5 are joined by way of names that two of them share or lack.
    customers = spark.createDataFrame(
        [(3, "A SA", None), (5, "C SA", 2), (8, "B SA", 4), (9, "Z SA", 1)],
        "id long, canonical_name string, category_id int")
    aliases = spark.createDataFrame(
        [(3, "A"), (8, "B"), (5, "C"), (9, "Z"), (77, "A2"), (8, "B")],
        "customer_id long, alias_name string")
    pairs = [(1, "A", "A2", "approved", "OLD", "2024-01-01"), (2, "A2", "B", "approved", None, "2025-01-01"),
             (3, "B", "NEW", "approved", "FIRST", None), (4, "C", "NEW", "approved", "LAST", "2024-01-01"),
             (5, "C", "Z", "Approved", "NO", "2026-01-01"), (6, "NOBODY", "NONE", "approved", "NO", None)]
    schema = ("id long, name_a string, name_b string, status string, canonical_name string, "
              "resolved_at string")
    for swap in (False, True):
        rows = [(i, b, a, *rest) if swap else (i, a, b, *rest) for i, a, b, *rest in pairs]
        reviews = spark.createDataFrame(rows, schema).withColumn(
            "resolved_at", F.col("resolved_at").cast("timestamp"))
        names, merged = merging.approved_groups(reviews, aliases, customers)
        got = {tuple(r) for r in merging.merge_map(customers, merged).collect()}
        assert got == {(3, 3, "LAST"), (5, 3, "LAST"), (8, 3, "LAST"), (9, 9, "Z SA")}
        left = {tuple(r) for r in merging.surviving_customers(customers, merged).collect()}
        assert left == {(3, "LAST", 2), (9, "Z SA", 1)}
        kept = merging.surviving_aliases(aliases, customers, names, merged).collect()
        assert sorted(map(tuple, kept)) == [(3, "A"), (3, "A2"), (3, "B"), (3, "C"), (3, "NEW"), (9, "Z")]
    none = reviews.filter("id < 0")
    assert merging.merge_map(customers, merging.approved_groups(none, aliases, customers)[1]).count() == 4
