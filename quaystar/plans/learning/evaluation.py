"""Persistence of fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.operators.learning import fit_hashed_regression
from quaystar.operators.relational import single_row
from quaystar.sources.store import Transaction

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
ERRORS = "errors"


def fit_save_and_score(
    txn: Transaction,
    train_df: DataFrame,
    score_df: DataFrame,
    label: str,
    features: Sequence[str],
    slots: int,
) -> DataFrame:
    """Fit and save a model, then use the saved copy to add ``prediction`` to ``score_df`` (null without training data).

    The saved model's directory is recorded in the store's ``model`` note.
    """
    if train_df.isEmpty():
        return score_df.withColumn("prediction", F.lit(None).cast("double"))
    txn.notes["model"] = f"models/{txn.version:06d}-{uuid.uuid4().hex[:12]}"
    path = f"{txn.root}/{txn.notes['model']}"
    fit_hashed_regression(train_df, label, features, slots).save(path)
    return PipelineModel.load(path).transform(score_df)


def write_predictions(
    txn: Transaction,
    df: DataFrame,
    actual: Column,
    prediction_col: str,
    baseline: Column,
) -> DataFrame:
    """Write predictions, and the mean absolute errors of the model and baseline where ``actual`` is not null."""
    result = txn.replace(
        PREDICTIONS,
        df,
        tested=F.count(actual),
        model_error=F.avg(F.abs(F.col(prediction_col) - actual).cast("double")),
        baseline_error=F.avg(F.abs(baseline - actual).cast("double")),
    )
    log.info("%s: %s", prediction_col, result.metrics)
    metrics_df = single_row(txn.spark, **result.metrics)
    txn.replace(
        ERRORS,
        metrics_df.selectExpr(
            "tested", "double(model_error)", "double(baseline_error)"
        ),
    )
    return result.rows
