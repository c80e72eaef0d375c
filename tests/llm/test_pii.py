"""Tests for PII detection and redaction. All addresses, numbers and dates here are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import pii, queries, spans
from tallyworks.llm.boosting import BoostedTrees
from tallyworks.llm.pii_examples import generate_synthetic_examples
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans_per_rule = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_per_rule),
        sha256(",".join(sum(spans_per_rule, [])).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(7)
    fragments = [*"..@@+-- _(😀\n", "0", "12", "255", "0256", "a", "b.c", "1.2.3"]
    fragments.append("4111 1111 1111 1111")
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[:-1], "é a@b.c, 1.2.3.4; " * 700]
    rows = [*enumerate(texts), *[(None, "a@b.c_d@e.f")] * 2]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    report_df = queries.document_personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_physical_plan(report_df)
    )
    assert_same_rows(report_df.drop("spans"), [reference_report(*row) for row in rows])


def test_redaction_depends_on_context(spark, detector):
    redactions = {
        "😀 mail kim.7@example.org now": "😀 mail [EMAIL] now",
        "or kim [at] example [dot] net.": "or [EMAIL].",
        "\ufeffat +1 (212) 555-0147\ufeff ok": "\ufeffat [PHONE]\ufeff ok",
        "please call 2125550147 today": "please call [PHONE] today",
        "her SSN is 987654320.": "her SSN is [NATIONAL_ID].",
        "he was born on 24.03.1971 there": "he was born on [BIRTH_DATE] there",
        "from 2001:db8::7a1:9c and 192.0.2.1": "from [IP] and [IP]",
        "bank DE00 1234 5678 9012 3456 78": "bank [IBAN]",
        "amex 3782 822463 10005": "amex [CARD]",
        "so 4111 1111 1111 1111 01/30": "so [CARD] 01/30",
        "so 192.0.2.17 4111111111111111 too": "so [IP] [CARD] too",
        "so +1 (212) 555-0147 4111111111111111": "so [PHONE] [CARD]",
    }
    clean_texts = [
        "your order 2125550147 left",
        "published on 24.03.1971",
        "at 12:30:05, version 4.0.",
    ]
    clean_texts += [
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "1 " * 100_000,
        "a." * 100_000 + "@",
    ]
    texts = [*redactions, *clean_texts, *redactions]
    docs = make_documents(spark, [(None, text) for text in texts])

    expected = make_documents(
        spark, [(None, redactions.get(text, text)) for text in texts]
    )
    assert collect_tuples(pii.redact(docs, detector)) == collect_tuples(expected)


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 7500).collect()[6000:]
    predictions_df = pii.find_pii(
        make_documents(spark, enumerate(row.text for row in held_out)), detector
    )
    predicted = {
        (row.doc_id, s.kind, s.start, s.end)
        for row in predictions_df.collect()
        for s in row.spans
    }
    annotated = {
        (doc_id, *span) for doc_id, row in enumerate(held_out) for span in row.spans
    }
    assert len(predicted & annotated) >= 0.97 * max(len(predicted), len(annotated))


def test_untrained_detector_redacts_only_rule_based_spans(spark):
    untrained = pii.fit_detector(generate_synthetic_examples(spark, 0))
    docs = make_documents(spark, [(1, "call 2125550147 or a@example.org")])
    assert collect_tuples(pii.redact(docs, untrained), "text") == [
        ("call 2125550147 or [EMAIL]",)
    ]
    assert collect_tuples(pii.redact(docs.limit(0), untrained)) == []


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(8).integers(0, 6, (900, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(features[:600], labels[:600])
    margins = trees.margins(features[600:])
    assert ((margins > 0) == labels[600:]).all()

    features_df = create_literal_df(
        spark, [(row,) for row in features[600:].tolist()], "x array<int>"
    )
    assert np.ravel(
        collect_tuples(features_df.selectExpr(trees.sql("x")))
    ) == pytest.approx(margins)


def test_overlapping_spans_are_replaced_once(spark):
    rng = random.Random(9)
    text = "a😀cdéfghijklmnopqrst"
    cases = [
        [
            dict(zip(("start", "end"), sorted(rng.sample(range(21), 2))))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(300)
    ]

    def reference_replace(case):
        result, cursor = "", 0
        for start, end in sorted((span["start"], span["end"]) for span in case):
            result += text[cursor:start] + "_" if start >= cursor else ""
            cursor = max(cursor, end)
        return result + text[cursor:]

    spans_df = create_literal_df(
        spark, [(case,) for case in cases], "found array<struct<start: int, end: int>>"
    )
    result = spans_df.select(
        spans.replace(F.lit(text), F.col("found"), lambda _: F.lit("_"))
    )
    assert collect_tuples(result) == [(reference_replace(case),) for case in cases]
