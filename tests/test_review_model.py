"""The approval model ranks held-out labelled pairs well and scores every pending pair."""

import os

from pyspark.sql import functions as F

from facturo.operators.review_model import train_review_model
from facturo.sources.tables import read_table


def test_review_model_auc_and_coverage(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    queue = read_table(spark, root, "duplicate_review")
    result = train_review_model(queue, seed=42)
    assert result.held_out_auc >= 0.70
    pending = queue.filter(F.col("status") == "pending").select("id")
    got = result.predictions
    assert got.count() == pending.count()
    assert got.join(pending, "id", "left_anti").count() == 0
    assert got.filter((F.col("p_approve") < 0) | (F.col("p_approve") > 1)).count() == 0
