"""Laws that tie reports together, checked on the stored tables."""

from pyspark.sql import functions as F

from facturo.plans import reports


def _one(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_months_add_up_to_years_and_total(spark, root_mid):
    monthly = reports.run_monthly_revenue(spark, root_mid)
    total = reports.run_global_kpis(spark, root_mid).collect()[0]
    assert _one(monthly, "net_ars") == total.net_ars
    assert _one(monthly, "documents") == total.documents
    yearly = reports.run_yearly_trend(spark, root_mid)
    assert _one(yearly, "net_ars") == total.net_ars
    assert _one(yearly, "gross_ars") == total.gross_ars


def test_december_running_net_is_the_year_net(spark, root_mid):
    running = reports.run_cumulative_net(spark, root_mid).filter("month = 12").collect()[0]
    statement = reports.run_annual_statement(spark, root_mid).filter("month IS NULL").collect()[0]
    assert running.running_net == statement.net
    kpis = reports.run_annual_kpis(spark, root_mid).collect()[0]
    assert kpis.net == statement.net and kpis.credit == statement.credit


def test_customer_grid_adds_up_to_months(spark, root_mid):
    grid = (reports.run_customer_monthly_matrix(spark, root_mid)
            .groupBy("year", "month").agg(F.sum("net_ars").alias("n")))
    monthly = reports.run_monthly_revenue(spark, root_mid).select("year", "month", "net_ars")
    diff = grid.join(monthly, ["year", "month"], "full").filter(
        F.col("n").isNull() | F.col("net_ars").isNull() | (F.col("n") != F.col("net_ars")))
    assert diff.count() == 0


def test_enrichment_keeps_row_count(spark, root_mid):
    from facturo.sources.tables import read_table
    assert (reports.run_ledger_enrichment(spark, root_mid).count()
            == read_table(spark, root_mid, "fiscal_docs").count())


def test_ranking_survives_repartitioning(spark, root_mid):
    base = {tuple(r) for r in reports.run_customer_summary(spark, root_mid).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in reports.run_customer_summary(spark, root_mid).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
    ranks = sorted(r[0] for r in base)
    assert ranks == list(range(1, len(ranks) + 1))
