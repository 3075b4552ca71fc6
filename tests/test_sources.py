"""Sources and sinks: quote CSV and JSON round trips, currency selection."""

import os

from pyspark.sql import functions as F

from facturo.operators.revenue import select_currency
from facturo.plans import reports
from facturo.sources.sinks import export_json, read_json


def test_json_keeps_nulls(spark, root_small, scratch):
    monthly = reports.run_monthly_revenue(spark, root_small)
    path = os.path.join(scratch, "monthly")
    export_json(monthly, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert '"gross_usd":null' in text or monthly.filter(F.col("gross_usd").isNull()).count() == 0
    back = read_json(spark, path, monthly.schema)
    assert back.exceptAll(monthly).count() == 0 and monthly.exceptAll(back).count() == 0


def test_select_currency(spark, root_small):
    monthly = reports.run_monthly_revenue(spark, root_small)
    usd = select_currency(monthly, "USD")
    assert {"gross", "net"} <= set(usd.columns)
    assert "gross_ars" not in usd.columns and "net_usd" not in usd.columns
    assert usd.agg(F.sum("net")).collect()[0][0] == monthly.agg(F.sum("net_usd")).collect()[0][0]
