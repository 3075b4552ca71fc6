"""Approximate distinct counts and quantiles with bounded error.

Both are mergeable sketches: each task builds a partial sketch and only the
sketches are shuffled, so a hot month or category costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.ledger import UNCATEGORISED

# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def monthly_active_customers(docs: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customers per month (credit notes included)."""
    return (docs.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD)
                 .cast("double").alias("active_est")))


def ticket_quantiles(ledger: DataFrame) -> DataFrame:
    """Exact invoice count and approximate median and 90th percentile per category.

    Over non-refund documents with a positive amount; NULL category name is
    its own group.
    """
    rows = ledger.filter(~F.col("is_refund") & (F.col("amount_ars") > 0))
    q = F.percentile_approx(F.col("amount_ars").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = (rows.groupBy(F.coalesce("category_name", F.lit(UNCATEGORISED)).alias("category_name"))
           .agg(F.count(F.lit(1)).alias("documents"), q.alias("_q")))
    return agg.select("category_name", "documents", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))
