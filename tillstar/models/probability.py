"""Logistic regression and feature helpers for the churn and cancellation models."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_size(value: Column | str) -> Column:
    """Return ln(1 + x), with negative inputs clipped to 0, to limit the influence of outliers."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def target_encode(
    df: DataFrame, column: str, label_col: str, smoothing: int = 20
) -> DataFrame:
    """Encode each value of `column` as its effect on the log odds of the boolean `label_col`.

    The output column is `<column>_effect`. Each value is smoothed with `smoothing` pseudo-counts at
    the global rate, so rare values have little effect. Callers should use 0 for unseen values.
    """
    count, positives = df.agg(F.count("*"), F.count_if(label_col)).first()
    global_rate = (positives + 1) / (count + 2)
    rate = (F.count_if(label_col) + smoothing * global_rate) / (
        F.count("*") + smoothing
    )
    effect = F.log(rate / (1 - rate)) - math.log(global_rate / (1 - global_rate))
    return df.groupBy(column).agg(effect.alias(f"{column}_effect"))


def fit_probability_model(
    df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return a probability expression.

    Falls back to the smoothed positive rate if `df` does not contain both classes.
    """
    count, positives = df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    inputs = [feature.cast("double") for feature in features]
    train_df = df.select(
        array_to_vector(F.array(*inputs)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    terms = (weight * value for weight, value in zip(weights, inputs, strict=True))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
