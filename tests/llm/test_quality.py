"""Tests for the quality classifier. The spam generated here is synthetic."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import quality, queries
from tallyworks.llm.calibration import Calibration, sigmoid
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples

RNG = random.Random(10)
TEXTS = [
    random_text(RNG, 40).replace(" ", " " if doc_id % 2 else "!!! ")
    for doc_id in range(120)
]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(100)]


def fit(spark, docs, labels, **options):
    labels_df = with_conflicting_columns(
        create_literal_df(spark, labels, "doc_id long, label int")
    )
    return quality.fit_quality_model(make_documents(spark, docs), labels_df, **options)


def predict_scores(spark, model, texts):
    scores_df = make_documents(spark, enumerate(texts)).select(
        quality.predict_quality("text", model)
    )
    return [score for (score,) in collect_tuples(scores_df)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    ]
    corrupted_label = F.abs(
        F.col("doc_id").isin(held_out_ids).cast("int") - F.col("quality")
    )
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", corrupted_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    predictions = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    assert set(queries.document_quality(spark, str(tmp_path)).collect()) == set(
        predictions.values()
    )
    assert all(predictions[doc_id].held_out for doc_id in held_out_ids)
    assert (
        np.mean(
            [
                predictions[doc_id].predicted == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.97
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, large):
    model = fit(spark, enumerate(TEXTS), LABELS)
    noisy_labels = [
        *LABELS,
        *LABELS,
        (0, 1),
        (None, 1),
        (100, None),
        (101, 7),
        (999, 1),
    ]
    noisy_model = fit(
        large, [*enumerate(TEXTS), (1, TEXTS[1]), (None, "no id")], noisy_labels
    )
    assert (
        noisy_model.weights == model.weights
    ).all() and noisy_model.calibration == model.calibration

    scores = predict_scores(spark, model, [*TEXTS[100:], *EDGE_CASE_TEXTS])
    assert [round(score) for score in scores[:20]] == [0, 1] * 10
    assert scores[20] == scores[21] and all(0 <= score <= 1 for score in scores)
    assert (
        predict_scores(spark, model, [*TEXTS[100:], *EDGE_CASE_TEXTS][::-1])
        == scores[::-1]
    )


def test_empty_or_single_class_training_predicts_smoothed_prior(spark):
    empty_model = fit(spark, [], [])
    assert (
        predict_scores(spark, empty_model, ["text", None]) == [0.5, 0.5]
        and predict_scores(spark, empty_model, []) == []
    )
    positive_only_model = fit(
        spark, [(1, None), *list(enumerate(TEXTS))[2:]], LABELS[1::2], max_examples=18
    )
    assert predict_scores(spark, positive_only_model, [TEXTS[101]]) == [
        pytest.approx(19 / 20, abs=0.01)
    ]


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(11)
    feature_mask = rng.random((60, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = feature_mask[:, 0] ^ (rng.random(60) < 0.2)
    features = (
        feature_mask
        * ratios
        / np.sqrt(np.maximum(feature_mask.sum(1, keepdims=True), 1))
    )

    def objective(params):
        margins = np.where(labels, 1, -1) * (features @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    rows = [np.flatnonzero(row) for row in feature_mask]
    fitted_params = np.append(
        *quality.fit_linear_svm(
            rows, labels, ratios, 1, tolerance=1e-8, max_epochs=5000
        )
    )
    assert objective(fitted_params) <= min(
        map(objective, fitted_params + rng.normal(0, 0.01, (2000, 7)))
    )


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0]), np.array([0, 1]), np.array([1])]
    labels = np.array([1, 1, 0])
    expected = np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3)])
    assert quality.log_count_ratios(rows, labels, 2) == pytest.approx(expected)


def test_calibration_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(12)
    margins = rng.normal(size=20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)
