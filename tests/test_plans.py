"""Physical-plan properties: pushdown, no Python in reports or cleaning, broadcasts."""

from facturo.plans import ingest, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, root_small):
    plan = _plan(reports.filtered_summary(spark, root_small, 2025, 1, "a"))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan and "LessThan(date,2026-01-01)" in plan


def test_column_pruning_on_documents(spark, root_small):
    plan = _plan(reports.run_monthly_revenue(spark, root_small))
    scan = [line for line in plan.splitlines() if "fiscal_docs" in line and "ReadSchema" in line]
    assert scan and "raw_customer_name" not in scan[0] and "numero" not in scan[0]


def test_no_python_in_reports_and_cleaning(spark, root_small):
    for df in (reports.run_customer_summary(spark, root_small),
               reports.run_category_scorecard(spark, root_small),
               ingest.run_invoice_cleaning(spark, root_small),
               ingest.run_rejected_invoice_rows(spark, root_small)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_rates_are_broadcast(spark, root_small):
    plan = _plan(reports.run_monthly_revenue(spark, root_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_lists_use_partial_limits(spark, root_small):
    plan = _plan(reports.run_customer_history(spark, root_small))
    assert "WindowGroupLimit" in plan
    plan = _plan(reports.run_rank_vs_leader(spark, root_small))
    assert "TakeOrderedAndProject" in plan


def test_header_search_reads_cells_of_the_first_rows_only(spark, root_small):
    plan = _plan(ingest.run_header_detection(spark, root_small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    with_cells = [line for line in scans if "cells" in line.split("ReadSchema")[1]]
    assert len(with_cells) == 1 and "LessThanOrEqual(row_no,2)" in with_cells[0]
