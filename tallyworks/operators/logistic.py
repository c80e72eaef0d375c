"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def base_rate(train_df: DataFrame, label_col: str) -> float:
    """Return the fraction of positive labels, with Laplace smoothing."""
    positives, total = _label_counts(train_df, label_col)
    return (positives + 1) / (total + 2)


def fit_logistic_regression(
    train_df: DataFrame,
    label_col: str,
    features: Sequence[Column],
    reg_param: float = 0.001,
) -> Column:
    """Fit a model that predicts the 0/1 `label_col` from `features`, which must not be null.

    Returns the predicted probability as an expression over the same features. Falls back to the
    constant `base_rate` if the training data does not contain both classes.
    """
    positives, total = _label_counts(train_df, label_col)
    if positives in (0, total):
        return F.lit(base_rate(train_df, label_col))

    feature_cols = [feature.cast("double") for feature in features]
    model = LogisticRegression(labelCol=label_col, regParam=reg_param).fit(
        train_df.select(
            label_col, array_to_vector(F.array(*feature_cols)).alias("features")
        )
    )
    # Round the coefficients because their last digits depend on task completion order.
    log_odds = F.lit(round(model.intercept, 6))
    for feature_col, coefficient in zip(feature_cols, model.coefficients, strict=True):
        log_odds += feature_col * round(float(coefficient), 6)
    return 1 / (1 + F.exp(-log_odds))


def _label_counts(train_df: DataFrame, label_col: str) -> tuple[int, int]:
    positives, total = train_df.agg(
        F.count_if(F.col(label_col) == 1), F.count(label_col)
    ).first()
    return positives, total
