"""End-to-end tests for the corpus pipeline. All texts and the email address are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.__main__ import main
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

RNG = random.Random(18)
BENCHMARK_ITEM = random_text(RNG, 20)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    rows = [
        (doc_id, text, "aa", None, text and len(text) or 0) for doc_id, text in texts
    ]
    return with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_texts(
    spark, data_dir, vocabulary
):
    clean_texts = {doc_id: random_text(RNG, 400) for doc_id in range(10)}
    rejected_texts = [
        None,
        "12345",
        clean_texts[0],
        f"{clean_texts[1]} changed",
        f"{random_text(RNG, 50)} {BENCHMARK_ITEM}",
    ]
    texts = [
        *clean_texts.items(),
        *enumerate(rejected_texts, 10),
        (2, clean_texts[2]),
        (20, "ask a@example.org"),
    ]
    table(spark, texts).write.parquet(f"{data_dir}/documents.parquet")

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    decode = Tokenizer.from_file(vocabulary.path).decode
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == {**clean_texts, 20: "ask [EMAIL]"}


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    table(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, data_dir)) == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [5, 6, None, None]),
        (corpus_pipeline.drop_near_duplicates, [0, 2, 3, 4, 5, 6, None]),
        (corpus_pipeline.drop_benchmark_leaks, [*range(7), None, None]),
        (corpus_pipeline.redact_personal_data, [*range(7), None, None]),
    ],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, data_dir, stage, kept
):
    docs = table(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice a@example.org")] * 2]
    )
    result = materialize(stage(spark, docs, data_dir), "stage")
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert result.filter("n_chars <> length(text)").isEmpty()


def test_cli_writes_complete_report(spark, sample_dir, tmp_path):
    main(["document_secrets", sample_dir, str(tmp_path / "report")], spark)
    expected_ids = queries.read_table(spark, sample_dir, "documents").select("doc_id")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")).select("doc_id"), expected_ids
    )


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.document_duplicates])
def test_results_are_unchanged_after_shuffle_output_loss(large, data_root, query):
    data_dir = str(data_root / "sf0.001")
    jvm_context = large._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    expected = collect_tuples(query(large, data_dir))

    # Simulate worker loss only three times: Spark aborts a stage on its fourth failure.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_tuples(query(large, data_dir)))
        for _ in range(3):
            wait([future], timeout=0.6)
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )
    assert_same_rows(future.result(), expected)
