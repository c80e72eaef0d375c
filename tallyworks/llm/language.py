"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts, so the
shuffle and the model have at most languages x 2 ** `FEATURE_BITS` entries, regardless of corpus
size. The log-probability matrix is broadcast, and scoring multiplies sparse batches of counts by
it, without a shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import CHUNK_BYTES, iter_chunks, count_features
from tallyworks.llm.runtime import map_texts, configure_session, text_or_empty
from tallyworks.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 17
MAX_LANGUAGES = 512

_NUM_FEATURES = 1 << FEATURE_BITS
_DOCUMENT_COUNT_INDEX = _NUM_FEATURES
_MAX_LANGUAGES_IN_MEMORY = 64
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, with a log prior and a row of log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on all (`text`, `lang`) rows, without deduplicating them.

    Rows with a null `lang` or no letters are ignored. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` labels, which caps the model size at 256 MB.
    """
    configure_session(examples.sparkSession)
    labelled = examples.filter(F.col("lang").isNotNull())
    counts = materialize(
        labelled.select(
            F.col("lang").cast("string"), text_or_empty("text").alias("text")
        )
        .filter(F.col("text").rlike(r"\p{L}"))
        .mapInArrow(_count_ngrams, "lang string, feature int, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    doc_count_rows = sorted(
        counts.filter(F.col("feature") == _DOCUMENT_COUNT_INDEX).take(MAX_LANGUAGES + 1)
    )
    if len(doc_count_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = [row["lang"] for row in doc_count_rows]

    ngram_counts = counts.filter(F.col("feature") != _DOCUMENT_COUNT_INDEX).toArrow()
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    matrix = np.full((len(languages), _NUM_FEATURES), smoothing)
    matrix[lang_indices, ngram_counts["feature"].to_numpy()] += ngram_counts[
        "count"
    ].to_numpy()
    matrix /= matrix.sum(axis=1, keepdims=True)
    doc_counts = np.array([row["count"] for row in doc_count_rows], float)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(matrix).astype(np.float32),
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely language (`lang`) and probability (`score`).

    Ties are broken alphabetically. Returns `und` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        lambda texts: _predict_batch(texts, broadcast_model.value),
        text,
        "lang string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is in one of `languages` (default: any language in the model)."""
    allowed_languages = model.languages if languages is None else languages
    prediction = predict_language("text", model)
    return docs.filter(
        (prediction["score"] >= min_score) & prediction["lang"].isin(allowed_languages)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language. The index after the last feature stores the document count."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            indices = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(indices)),
                    "feature": indices,
                    "count": counts[indices],
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            if len(counts_by_lang) > _MAX_LANGUAGES_IN_MEMORY:
                yield from flush()
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(
                lang, np.zeros(_NUM_FEATURES + 1, np.int64)
            )
            counts[_DOCUMENT_COUNT_INDEX] += len(texts)
            for chunk in iter_chunks(texts):
                for _, features in _iter_ngram_features(chunk):
                    counts[:_NUM_FEATURES] += np.bincount(
                        features, minlength=_NUM_FEATURES
                    )
    yield from flush()


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    log_scores = np.tile(model.log_priors, (len(texts), 1))
    has_letter = np.zeros(len(texts), bool)
    for text_indices, features in _iter_ngram_features(texts):
        columns, counts = count_features(
            text_indices, features, len(texts), FEATURE_BITS
        )
        has_letter |= columns.lengths > 0
        feature_indices = columns.values.astype(np.intp)
        counts = counts.astype(np.float64)
        for lang_index, log_probs in enumerate(model.log_probabilities):
            log_scores[:, lang_index] += columns.with_values(
                log_probs[feature_indices] * counts
            ).sums()

    best_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        logits = log_scores[has_letter]
        best_indices[has_letter] = logits.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(best_indices), pa.array(scores)], ["lang", "score"]
    )


def _iter_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of (text indices, feature indices) for n-grams containing a letter.

    Letters are lowercased, and all other characters are treated as spaces. Texts are separated by
    enough padding that no n-gram contains letters from two texts.
    """
    pad_length = MAX_NGRAM_SIZE - 1
    lowercased = pc.utf8_lower(texts)
    joined_text = (" " * pad_length).join(["", *lowercased.to_pylist(), ""])
    offsets = np.cumsum([0, *(pc.utf8_length(lowercased).to_numpy() + pad_length)])
    for start in range(0, len(joined_text) - pad_length, CHUNK_BYTES):
        chunk = joined_text[start : start + CHUNK_BYTES + pad_length].encode(
            "utf-32-le"
        )
        code_points = _build_code_point_table().take(np.frombuffer(chunk, np.uint32))
        n_positions = len(code_points) - pad_length
        lengths = np.diff(np.clip(offsets - start, 0, n_positions))
        text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
        hashes = np.ones(n_positions, np.uint32)
        has_letter = np.zeros(n_positions, bool)
        for shift in range(MAX_NGRAM_SIZE):
            next_chars = code_points[shift : shift + n_positions]
            hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_MULTIPLIER
            has_letter |= next_chars != _SPACE
            yield text_indices[has_letter], hashes[has_letter] >> (32 - FEATURE_BITS)


@cache
def _build_code_point_table() -> np.ndarray:
    """Build a lookup table mapping letters to themselves and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )
