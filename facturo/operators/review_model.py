"""Predict approval of pending name pairs from resolved ones.

Labels are reviews whose status is exactly ``approved`` (1) or ``rejected``
(0).  Features come only from the two names and their stored similarity:
the similarity itself and whether the names are equal once dots, spaces
and dashes are ignored.  A
logistic regression (Spark MLlib, trained on executors) scores the pending
pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Resolved pairs are few and noisy; a small feature set generalises best.
FEATURES = ["similarity", "same_plain"]


def _plain(col: Column) -> Column:
    """Upper-case letters and digits only: dots, spaces and dashes removed."""
    return F.regexp_replace(F.upper(col), r"[^\p{L}\p{N}]", "")


def pair_features(pairs: DataFrame) -> DataFrame:
    """Numeric features of ``name_a``, ``name_b`` and ``similarity``."""
    same = (_plain(F.col("name_a")) == _plain(F.col("name_b"))).cast("double")
    return pairs.select("*", same.alias("same_plain"))


@dataclass
class ReviewModel:
    predictions: DataFrame
    held_out_auc: float


def train_review_model(queue: DataFrame, seed: int = 42, train_share: float = 0.8) -> ReviewModel:
    """Fit on a random share of labelled pairs, report held-out AUC, score pending pairs."""
    labelled = (queue.filter(F.col("status").isin("approved", "rejected"))
                .withColumn("label", (F.col("status") == "approved").cast("double")))
    feats = pair_features(labelled).cache()
    train, test = feats.randomSplit([train_share, 1 - train_share], seed=seed)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    pending = pair_features(queue.filter(F.col("status") == "pending"))
    scored = model.transform(pending).select(
        "id", vector_to_array("probability")[1].alias("p_approve"))
    return ReviewModel(scored, float(auc))
