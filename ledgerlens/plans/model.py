"""Fraud scoring model trained with Spark ML on early labelled transactions.

Features are the raw amounts and balances plus the balance errors that expose
the typical fraud (a victim's whole balance leaving the account), the hour of
day and the transaction type. Gradient-boosted trees are trained on fact rows
up to a cut-off step with a known label and score every later fact row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.simtime import hour_of_day

TRAIN_UNTIL_STEP = 600
NUMERIC_FEATURES = [
    "amount", "oldbalance_org", "newbalance_orig", "oldbalance_dest", "newbalance_dest",
    "orig_error", "dest_error", "drained", "whole_balance", "hour",
]


def fraud_features(rows: DataFrame) -> DataFrame:
    """Fact rows with model features added (label column ``label`` when known)."""
    amount = F.col("amount")
    return rows.withColumns({
        "orig_error": F.col("oldbalance_org") - amount - F.col("newbalance_orig"),
        "dest_error": F.col("oldbalance_dest") + amount - F.col("newbalance_dest"),
        "drained": ((F.col("newbalance_orig") == 0) & (F.col("oldbalance_org") > 0)).cast("double"),
        "whole_balance": (amount == F.col("oldbalance_org")).cast("double"),
        "hour": hour_of_day("step").cast("double"),
        "label": F.col("is_fraud").cast("double"),
    })


def fraud_pipeline(max_iter: int = 12, max_depth: int = 4, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="type", outputCol="type_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["type_vec"], outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                        maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def train_fraud_model(rows: DataFrame, until_step: int = TRAIN_UNTIL_STEP,
                      model_path: str | None = None) -> PipelineModel:
    """Fit on rows with step <= ``until_step`` and a known label; optionally save."""
    train = fraud_features(rows).filter((F.col("step") <= until_step)
                                        & F.col("label").isNotNull())
    model = fraud_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_transactions(model: PipelineModel, rows: DataFrame,
                       after_step: int = TRAIN_UNTIL_STEP) -> DataFrame:
    """(transaction_id, is_fraud, fraud_score) for rows after the training cut-off."""
    later = fraud_features(rows).filter(F.col("step") > after_step)
    scored = model.transform(later)
    return scored.select("transaction_id", F.col("is_fraud").cast("boolean").alias("is_fraud"),
                         vector_to_array("probability")[1].alias("fraud_score"))
