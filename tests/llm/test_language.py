"""Tests for language identification. The languages and texts generated here are synthetic."""

import math
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import language, queries
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import (
    make_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

RNG = random.Random(1)
TRAINING_EXAMPLES = [
    (random_text(RNG, 30, letters), lang)
    for lang, letters in [("aa", "abcde"), ("bb", "bcdeж")] * 4
]


def fit(spark, examples):
    examples_df = create_literal_df(spark, examples, "text string, lang string")
    return language.fit_language_model(with_conflicting_columns(examples_df))


def predict_languages(spark, model, texts):
    predictions_df = make_documents(spark, enumerate(texts)).select(
        language.predict_language("text", model)
    )
    return [tuple(row[0]) for row in predictions_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *TRAINING_EXAMPLES,
            TRAINING_EXAMPLES[0],
            (None, "cc"),
            ("42", "cc"),
            ("abc", None),
        ],
    )


def ngrams(text):
    padded = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
    grams = (padded[i : i + size] for size in (1, 2, 3) for i in range(len(padded) - 2))
    return Counter(gram for gram in grams if gram.strip())


def test_scores_match_reference_naive_bayes(spark, model):
    def unnormalized_posterior(text, lang):
        lang_examples = [
            example
            for example, label in [*TRAINING_EXAMPLES, TRAINING_EXAMPLES[0]]
            if label == lang
        ]
        counts = sum(map(ngrams, lang_examples), Counter())
        total = counts.total() + 0.1 * 2**language.FEATURE_BITS
        return len(lang_examples) * math.prod(
            (counts[gram] + 0.1) / total for gram in ngrams(text).elements()
        )

    texts = ["b", "CD", "bc, de", "a", "Ж"]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        posteriors = {name: unnormalized_posterior(text, name) for name in ("aa", "bb")}
        assert lang == max(posteriors, key=posteriors.get)
        assert score == pytest.approx(
            posteriors[lang] / sum(posteriors.values()), abs=1e-4
        )


def test_text_without_letters_is_undetermined_and_excluded_from_training(spark, model):
    assert model.languages == ["aa", "bb"]
    assert set(
        predict_languages(spark, model, [None, "", " \n", "12 + ³ = 😀", "\0"])
    ) == {("und", 0.0)}


def test_long_text_is_classified_without_truncation(spark, model):
    text = TRAINING_EXAMPLES[0][0] * 2000 + TRAINING_EXAMPLES[1][0] * 6000
    assert predict_languages(spark, model, ["a", text, "a"])[1] == ("bb", 1.0)


def test_tie_resolves_alphabetically_and_is_filtered_out(spark):
    tied_model = fit(spark, [("same", "zz"), ("same", "aa")])
    assert predict_languages(spark, tied_model, ["same"]) == [("aa", 0.5)]
    assert (
        collect_tuples(
            language.filter_by_language(
                make_documents(spark, [(1, "same")]), tied_model
            )
        )
        == []
    )


def test_handles_empty_training_and_prediction_inputs(spark, model):
    assert predict_languages(spark, fit(spark, []), ["words"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    aa_text = TRAINING_EXAMPLES[0][0]
    bb_text = TRAINING_EXAMPLES[1][0]
    docs = make_documents(
        spark, [(1, aa_text), (1, aa_text), (None, aa_text), (2, bb_text), (3, None)]
    )
    filtered_df = language.filter_by_language(docs, model, languages=["aa"])
    assert_same_rows(filtered_df, docs.filter(F.col("text") == aa_text))


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit(spark, TRAINING_EXAMPLES)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 3 == 1
    ]
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs = queries.read_table(spark, sample_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = (
        queries.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.99 * len(predictions)
