"""Dropout prediction for new enrolments."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.logistic import base_rate, fit_logistic_regression
from tallyworks.plans.learning.gold import is_completed, is_dropped
from tallyworks.sources.scratch import materialize

_TARGET_ENCODED_COLUMNS = ("course_id", "instructor_id", "learner_id")

# Target encoding smoothing: each id gets this many pseudo-observations at the overall dropout rate.
_PRIOR_ENROLMENTS = 10


def dropout_prediction(silver: DataFrame, as_of: date) -> DataFrame:
    """Predict the probability of dropout versus completion for enrolments on or after `as_of`.

    The model is trained on earlier enrolments that were dropped or completed. It uses only
    features known at enrolment time: attempts, subscription, difficulty, price and the historical
    dropout rates of the course, instructor and learner. The `dropped` column holds the actual
    outcome, where known, for evaluating the prediction.
    """
    is_new = F.col("enrol_date") >= as_of
    base_features = {
        "extra_attempts": F.log(F.greatest("attempts", F.lit(1))),
        "premium": F.col("subscription_type").eqNullSafe("Premium"),
        "beginner": F.col("difficulty_level").eqNullSafe("Beginner"),
        "advanced": F.col("difficulty_level").eqNullSafe("Advanced"),
        "priced": F.col("price_inr").isNotNull(),
        "price": F.log1p(F.greatest("price_inr", F.lit(0))),
    }
    enrolments = silver.select(
        "enrolment_id",
        *_TARGET_ENCODED_COLUMNS,
        is_new.alias("is_new"),
        F.when(is_dropped(), 1).when(is_completed(), 0).alias("dropped"),
        *[feature.alias(name) for name, feature in base_features.items()],
    ).withColumn("label", F.when(~F.col("is_new"), F.col("dropped")))
    enrolments = materialize(
        enrolments.filter(F.col("is_new") | F.col("label").isNotNull()), "enrolments"
    )

    prior = base_rate(enrolments, "label")
    encoded_df = materialize(_with_target_encoding(enrolments, prior), "track-records")
    features = [F.col(name) for name in (*base_features, *_TARGET_ENCODED_COLUMNS)]
    probability = fit_logistic_regression(
        encoded_df.filter(~F.col("is_new")), "label", features
    )
    return encoded_df.filter("is_new").select(
        "enrolment_id", "dropped", probability.alias("dropout_probability")
    )


def _with_target_encoding(enrolments: DataFrame, prior: float) -> DataFrame:
    """Replace the course, instructor and learner ids with their target encodings."""
    label_counts = materialize(
        enrolments.unpivot("label", list(_TARGET_ENCODED_COLUMNS), "kind", "id")
        .dropna()
        .groupBy("kind", "id")
        .agg(
            F.sum("label").alias("drops"),
            F.sum(1 - F.col("label")).alias("completions"),
        ),
        "outcomes",
    )
    for column in _TARGET_ENCODED_COLUMNS:
        counts_by_id = label_counts.filter(F.col("kind") == column).withColumnRenamed(
            "id", column
        )
        enrolments = (
            enrolments.join(counts_by_id, column, "left")
            .withColumn(column, _log_odds_vs_prior(prior))
            .select(enrolments.columns)
        )
    return enrolments


def _log_odds_vs_prior(prior: float) -> Column:
    """Return the smoothed leave-one-out log-odds of dropout, minus the prior log-odds."""
    label, zero = F.col("label"), F.lit(0)
    drops = F.coalesce("drops", zero) - F.coalesce(label, zero)
    completions = F.coalesce("completions", zero) - F.coalesce(1 - label, zero)
    odds = (drops + prior * _PRIOR_ENROLMENTS) / (
        completions + (1 - prior) * _PRIOR_ENROLMENTS
    )
    return F.log(odds) - math.log(prior / (1 - prior))
