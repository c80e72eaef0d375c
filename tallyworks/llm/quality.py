"""A text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. These binary features are
scaled by the log-count ratios of the two classes, and a linear model with hinge loss is fitted to
them by dual coordinate descent (Hsieh et al., 2008).

Several models are trained in parallel, each holding out one fold. They are averaged into the final
classifier, which is calibrated on their out-of-fold margins. Scoring broadcasts two fixed-size
vectors and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import Ragged, count_features, splitmix64
from tallyworks.llm.calibration import Calibration
from tallyworks.llm.runtime import map_texts
from tallyworks.llm.words import Words, hash_slices, shingles

FEATURE_BITS = 18
FOLDS = 4

_NUM_FEATURES = 1 << FEATURE_BITS
_MAX_EPOCHS = 50
_TOLERANCE = 0.1
_LONG_WORD_LENGTH = 8


@dataclass(frozen=True)
class QualityModel:
    """A calibrated linear model: margin = `bias` + sum of a text's n feature weights / sqrt(n)."""

    weights: np.ndarray
    bias: float
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, cost: float = 1.0, max_examples: int = 10_000
) -> QualityModel:
    """Train on the `text` in `docs`, joined on `doc_id` to the binary `label` in `labels`.

    Samples at most `max_examples` documents by id hash, which bounds the label broadcast and the
    memory per fit. Null ids and labels other than 0 or 1 are ignored. Multiple labels for one id
    are resolved by majority vote, with ties going to 1, and only one text per id is used. With no
    training examples, every score is 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    ngrams = map_texts(
        lambda texts: _extract_ngram_features(texts).to_arrow(), "text", "binary"
    )
    fold_results = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(id_hash.alias("draw"), "label", ngrams.alias("ngrams"))
        .groupBy("draw", "label")
        .agg(F.min("ngrams").alias("ngrams"))
        .withColumn("fold", F.pmod(F.xxhash64("ngrams"), FOLDS))
        .withColumn("unseen_fold", F.explode(F.lit(list(range(FOLDS)))))
        .repartitionById(FOLDS, "unseen_fold")
        .groupBy("unseen_fold")
        .applyInArrow(
            lambda examples: _fit_fold(examples, cost),
            "fold int, weights binary, bias double, margins binary, labels binary",
        )
        .toArrow()
        .sort_by("fold")
    )
    weights = Ragged.from_arrow(fold_results["weights"], np.float64).values.reshape(
        -1, _NUM_FEATURES
    )
    calibration = Calibration.fit(
        Ragged.from_arrow(fold_results["margins"], np.float64).values,
        Ragged.from_arrow(fold_results["labels"], bool).values,
    )
    bias = float(fold_results["bias"].to_numpy().sum())
    return QualityModel(weights.sum(axis=0) / FOLDS, bias / FOLDS, calibration)


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text. Nulls are scored as empty strings."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        fitted = broadcast_model.value
        margins = _compute_margins(
            _extract_ngram_features(texts), fitted.weights, fitted.bias
        )
        return pa.array(fitted.calibration.probability(margins))

    return map_texts(score_batch, text, "double")


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0, with add-one smoothing."""
    counts = np.ones((2, num_features))
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_probs[1] - log_probs[0]


def fit_linear_svm(
    rows: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
    max_epochs: int = _MAX_EPOCHS,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each row holds feature indices. Feature values are `ratios` divided by the square root of the
    row's feature count, which normalises for text length.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for index in rng.permutation(len(rows)):
            row = rows[index].astype(np.intp)
            sign = 1 if labels[index] else -1
            values = ratios[row] / max(len(row), 1) ** 0.5
            gradient = sign * (weights[row] @ values + bias) - 1
            dual = min(max(duals[index] - gradient / (values @ values + 1), 0), cost)
            if step := sign * (dual - duals[index]):
                weights[row] += step * values
                bias, duals[index] = bias + step, dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def _fit_fold(examples: pa.Table, cost: float) -> pa.Table:
    fold = examples["unseen_fold"][0].as_py()
    order = np.argsort(examples["draw"].to_numpy())
    labels = examples["label"].to_numpy()
    is_held_out = examples["fold"].to_numpy() == fold
    train_indices = order[~is_held_out[order]]
    held_out_indices = order[is_held_out[order]]
    ngrams = Ragged.from_arrow(examples["ngrams"], np.int32)

    rows = [ngrams[index] for index in train_indices]
    ratios = log_count_ratios(rows, labels[train_indices], _NUM_FEATURES)
    weights, bias = fit_linear_svm(rows, labels[train_indices], ratios, cost)
    margins = _compute_margins(ngrams.take(held_out_indices), weights * ratios, bias)
    return pa.table(
        {
            "fold": pa.array([fold], pa.int32()),
            "weights": [(weights * ratios).tobytes()],
            "bias": [float(bias)],
            "margins": [margins.tobytes()],
            "labels": [labels[held_out_indices].tobytes()],
        }
    )


def _compute_margins(ngrams: Ragged, weights: np.ndarray, bias: float) -> np.ndarray:
    return (
        ngrams.with_values(weights[ngrams.values]).sums() / np.sqrt(ngrams.lengths)
        + bias
    )


def _extract_ngram_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct features: word 1-2-grams, shape 1-3-grams and a length bucket.

    A word's shape encodes its trailing punctuation, the case of its first and last characters,
    whether it is long, and whether it repeats the previous word. Shapes generalise to
    out-of-vocabulary words.
    """
    tokens = Words.find(texts)
    words, raw = tokens.hashes(), tokens.raw
    text_ends = np.repeat(raw.offsets[1:], words.lengths)
    gap_ends = np.minimum(np.append(tokens.starts, len(raw.values))[1:], text_ends)
    is_repeat = np.diff(words.values, prepend=np.uint64(0)) == 0
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    first_upper, last_upper = (
        raw.values[pos] != tokens.folded[pos]
        for pos in (tokens.starts, tokens.ends - 1)
    )
    flags = (
        first_upper
        + 2 * last_upper
        + 4 * is_repeat
        + 8 * (tokens.ends - tokens.starts >= _LONG_WORD_LENGTH)
    )
    shapes = words.with_values(
        hash_slices(raw.values, tokens.ends, gap_ends) + splitmix64(flags)
    )

    length_bucket = Ragged(
        splitmix64(np.frexp(words.lengths)[1]), np.arange(len(texts) + 1)
    )
    groups = [
        length_bucket,
        *map(partial(shingles, words), (1, 2)),
        *map(partial(shingles, shapes), (1, 2, 3)),
    ]
    text_indices = np.concatenate([group.owners for group in groups])
    features = np.concatenate(
        [group.values >> (64 - FEATURE_BITS) for group in groups], dtype=np.uint32
    )
    return count_features(text_indices, features, len(texts), FEATURE_BITS)[0]
