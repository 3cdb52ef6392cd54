"""Helpers for logistic regression training and scoring on named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*feature_cols)))


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticRegressionModel:
    """Fit a model for a boolean ``label_col`` on non-null ``feature_cols`` of roughly unit scale.

    One all-zero example per class is added as a prior. This keeps the fit finite when the training
    data is empty or has only one class, and has a negligible effect given enough real data.
    """
    examples = df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    prior = df.sparkSession.range(0, 2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        col("id").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        _with_feature_vector(examples.unionByName(prior), feature_cols)
    )


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(_with_feature_vector(df, feature_cols))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
