"""PII detection and redaction using gradient boosting over candidate spans.

Permissive patterns generate overlapping candidate spans. Boosted trees score each candidate on its
format and context, and a per-kind threshold is applied to the calibrated probability. Spans that
pass strict validation, such as a card number with a valid checksum, are selected regardless of score.

The fitted trees are compiled into a single SQL expression, so the corpus is processed row by row
in the JVM, without Python UDFs or a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import spans
from tallyworks.llm.boosting import BoostedTrees
from tallyworks.llm.calibration import Calibration
from tallyworks.llm.pii_candidates import KINDS, candidates, features
from tallyworks.llm.runtime import text_or_empty

_CALIBRATION_MODULUS = 3


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, their calibration, and the per-kind probability threshold a span must exceed."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit_detector(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> PiiDetector:
    """Fit a detector on `text` and its annotated `spans` (`kind`, `start`, `end`; null means none).

    Collects a hash-based sample of at most `max_candidates` candidates. Those from a third of the
    texts are held out from training and used to calibrate the margins and to raise each threshold
    from 0.5 until it achieves `precision`. With no examples, only strictly valid spans are selected.
    """
    candidate = F.col("found")
    span_key = F.struct("found.kind", "found.start", "found.end")
    is_annotated = F.exists(
        "spans", lambda span: F.struct(span.kind, span.start, span.end) == span_key
    )
    sample = (
        examples.select(text_or_empty("text").alias("text"), "spans")
        .withColumn("draw", F.xxhash64("text"))
        .select("draw", "spans", F.explode(candidates(F.col("text"))).alias("found"))
        .select(
            "draw",
            features(candidate).alias("features"),
            candidate.kind.alias("kind"),
            F.coalesce(is_annotated, F.lit(False)).alias("label"),
        )
        .orderBy("draw", "features", "label")
        .take(max_candidates)
    )
    feature_matrix = np.array([row.features for row in sample], np.int64)
    labels = np.array([row.label for row in sample], bool)
    kinds = np.array([row.kind for row in sample], str)
    is_holdout = np.array(
        [row.draw % _CALIBRATION_MODULUS == 0 for row in sample], bool
    )

    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    margins = trees.margins(feature_matrix)
    calibration = Calibration.fit(margins[is_holdout], labels[is_holdout])
    scores = calibration.probability(margins)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(scores[mask], labels[mask], precision)
        for kind, mask in holdout_masks.items()
    }
    return PiiDetector(trees, calibration, thresholds)


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` detected in its full `text`, sorted by start.

    Each span has `start`, `end` (code points, exclusive), `kind`, a probability `score`, and a
    `certain` flag set when its format alone confirms it. Spans may overlap. Null or empty text has
    no spans, and duplicate rows each get their own result.
    """
    return _with_spans(docs.select("doc_id", "text"), detector).select(
        "row.doc_id", "spans"
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in each row's `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Text without PII, null text
    and all other columns are unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    redacted_text = spans.replace(F.col("row.text"), F.col("spans"), build_placeholder)
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {
        "text": redacted_text
    }
    output_columns = [column.alias(name) for name, column in columns.items()]
    return _with_spans(docs, detector).select(output_columns)


def _with_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the detected `spans`, nesting input columns in a `row` struct to avoid name collisions."""

    def with_features(candidate: Column) -> Column:
        span_fields = [
            candidate[name].alias(name) for name in ("start", "end", "kind", "certain")
        ]
        return F.struct(*span_fields, features(candidate).alias("x"))

    def is_pii(span: Column) -> Column:
        thresholds = F.map_from_arrays(
            F.lit(list(detector.thresholds)), F.lit(list(detector.thresholds.values()))
        )
        return span["certain"] | (span["score"] > thresholds[span["kind"]])

    margin_sql = detector.trees.sql("c.x")
    calibration = detector.calibration
    score_sql = f"1 / (1 + exp(-({calibration.slope:.17e} * ({margin_sql}) + {calibration.intercept:.17e})))"
    fields_sql = "'start', c.start, 'end', c.end, 'kind', c.kind, 'certain', c.certain"
    scored_spans = F.expr(
        f"transform(candidates, c -> named_struct({fields_sql}, 'score', {score_sql}))"
    )
    candidate_spans = F.transform(
        spans.let(text_or_empty("text"), candidates), with_features
    )
    return docs.select(
        F.struct("*").alias("row"), candidate_spans.alias("candidates")
    ).select(
        "row",
        F.sort_array(F.array_distinct(F.filter(scored_spans, is_pii))).alias("spans"),
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, that achieves the target `precision`."""
    thresholds = np.unique(np.append(scores[scores > 0.5], 0.5))
    predicted_positives, true_positives = (
        len(subset) - np.searchsorted(np.sort(subset), thresholds, "right")
        for subset in (scores, scores[labels])
    )
    return float(
        thresholds[np.argmax(true_positives >= precision * predicted_positives)]
    )
