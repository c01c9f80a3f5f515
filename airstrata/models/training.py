"""Shared helpers to fit, save, reload, score and evaluate the supervised models."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Held-out rows with their predictions, and the evaluation metrics. Undefined metrics are None."""

    rows: DataFrame
    metrics: dict[str, float | None]


def with_features(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the ``features`` vector. Nulls are imputed with 0, so centre each feature such that 0 is neutral."""
    values = (coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    return rows.withColumn("features", array_to_vector(array(*values)))


def fit_predict_regression(
    train_df: DataFrame, rows: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a ridge regression on ``label`` and add a ``prediction`` column to ``rows``."""
    model = _fit_and_save_model(
        LinearRegression(solver="normal", regParam=1e-3), train_df, rows, model_folder
    )
    return (
        model.transform(rows)
        if model
        else rows.withColumn("prediction", lit(None).cast("double"))
    )


def fit_predict_classification(
    train_df: DataFrame, rows: DataFrame, model_folder: str
) -> ScoringResult:
    """Fit a logistic regression on ``label``, add the positive-class ``probability`` to ``rows`` and report ROC AUC."""
    estimator = LogisticRegression(
        family="binomial", maxIter=25, regParam=1e-4, tol=1e-4, probabilityCol="chances"
    )
    if model := _fit_and_save_model(estimator, train_df, rows, model_folder):
        scored = model.transform(rows).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    else:
        scored = rows.withColumn("probability", lit(None).cast("double"))
    labelled = scored.filter(col("label").isNotNull())
    has_both_labels = labelled.agg(F.min("label") < F.max("label")).first()[0]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_labels
        else None
    )
    return report_metrics(scored, model_folder, area_under_roc=auc)


def report_metrics(
    rows: DataFrame, model_folder: str, **metrics: float | None
) -> ScoringResult:
    """Log the held-out metrics and write them as JSON alongside the saved model."""
    log.info("model %s: %s", model_folder, metrics)
    metric_cols = (
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    rows.sparkSession.range(1, numPartitions=1).select(*metric_cols).write.json(
        f"{model_folder}/metrics"
    )
    return ScoringResult(rows, metrics)


def _fit_and_save_model(
    estimator: Estimator, train_df: DataFrame, rows: DataFrame, model_folder: str
) -> Model | None:
    """Fit a model, save it to ``model_folder`` (which must not exist yet) and return the reloaded model.

    If ``train_df`` is empty, return None when there are no ``rows`` to score, and raise ``ValueError`` otherwise.
    """
    if train_df.isEmpty():
        if rows.isEmpty():
            return None
        raise ValueError(
            "there are rows to score but no rows to train on; choose a later cut-off"
        )
    model = estimator.fit(train_df)
    model.save(model_folder)
    return type(model).load(model_folder)
