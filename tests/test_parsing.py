"""Golden cases for the export-cell parsers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from facturo.functions.labels import money_label
from facturo.functions.text import token_sort_key

NBSP = " "


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_token_sort(spark):
    got = _one_col(spark, ["SA ACME", " B  A\tC ", ""], token_sort_key)
    assert got == ["ACME SA", "A B C", ""]


def test_money_labels(spark):
    df = spark.createDataFrame([("1234567.89",), ("-1500",), (None,), ("999.5",)], "v string")
    v = F.col("v").cast("decimal(28,2)")
    got = [(r[0], r[1]) for r in df.select(money_label(v, "ARS"), money_label(v, "USD")).collect()]
    assert got == [("$1.2M", "USD 1.23M"), ("-$2k", "-USD 1.5k"), ("$0", "USD 0"),
                   ("$1000", "USD 1000")]
