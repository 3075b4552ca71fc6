"""Approximate reports within their error bounds; JSON export round trip."""

import bisect
import os

from pyspark.sql import functions as F

from facturo.plans import dashboard, reports
from facturo.sources.tables import read_table


def test_active_customers_within_five_percent(spark, root_mid):
    est = {(r.year, r.month): r.active_est
           for r in dashboard.run_approx_monthly_active_customers(spark, root_mid).collect()}
    docs = read_table(spark, root_mid, "fiscal_docs")
    exact = {(r[0], r[1]): r[2] for r in docs.groupBy(F.year("date"), F.month("date"))
             .agg(F.count_distinct("customer_id")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_ticket_quantiles_within_rank_tolerance(spark, root_mid):
    got = dashboard.run_approx_ticket_quantiles(spark, root_mid).collect()
    ledger = reports.run_ledger_enrichment(spark, root_mid).filter(
        ~F.col("is_refund") & (F.col("amount_ars") > 0))
    groups = {}
    for r in ledger.select(F.coalesce("category_name", F.lit("Sin categoría")),
                           F.col("amount_ars").cast("double")).collect():
        groups.setdefault(r[0], []).append(r[1])
    assert {r.category_name for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.category_name])
        n = len(values)
        assert r.documents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_dashboard_refresh_writes_every_report(spark, root_small):
    index = {r.report: r for r in dashboard.run_dashboard_refresh(spark, root_small).collect()}
    assert {"global_kpis", "monthly_revenue", "customer_summary", "annual_statement",
            "review_queue"} <= set(index)
    assert index["annual_statement"].rows == 13
    assert all(os.path.basename(r.path.rstrip("/")) == r.report for r in index.values())
