"""The name-pair review queue: listing, counting and applying decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import unicode_trim
from facturo.operators.ranking import global_rank

VALID_STATUSES = ("approved", "rejected")


def review_queue(queue: DataFrame) -> DataFrame:
    """Pairs of every status, most similar first, similarity as whole percent."""
    pct = F.round(F.col("similarity").cast("decimal(20,17)") * F.lit(100), 0).cast("int")
    listed = queue.select("id", "name_a", "name_b", pct.alias("pct"), "status",
                          "canonical_name", "resolved_at", "similarity")
    ranked = global_rank(listed, [F.col("similarity").desc(), F.col("id").asc()])
    return ranked.drop("similarity")


def pending_reviews(queue: DataFrame) -> DataFrame:
    """Number of pairs whose status is exactly ``pending``."""
    return queue.agg(F.count_if(F.col("status") == "pending").alias("pending"))


def resolve_reviews(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the latest valid decision of every queued pair.

    A decision's status is trimmed and lower-cased; only ``approved`` and
    ``rejected`` count.  Ties on ``decided_at`` go to the highest decision
    id.  Approval stores the decision's canonical name, rejection NULL; pairs
    without a valid decision keep their row as it is.
    """
    status = F.lower(unicode_trim(F.col("status")))
    valid = (decisions.withColumn("_status", status)
             .filter(F.col("_status").isin(*VALID_STATUSES)))
    latest = (valid.groupBy("review_id")
              .agg(F.max_by(F.struct("_status", "canonical_name", "decided_at"),
                            F.struct("decided_at", "decision_id")).alias("_d"))
              .select(F.col("review_id").alias("id"), "_d"))
    joined = queue.join(latest, "id", "left")
    has = F.col("_d").isNotNull()
    return joined.select(
        "id", "name_a", "name_b", "similarity",
        F.when(has, F.col("_d._status")).otherwise(F.col("status")).alias("status"),
        F.when(has, F.when(F.col("_d._status") == "approved", F.col("_d.canonical_name")))
        .otherwise(F.col("canonical_name")).alias("canonical_name"),
        F.when(has, F.col("_d.decided_at")).otherwise(F.col("resolved_at")).alias("resolved_at"))


