"""Tests for per-document token counts in flat token files against a sequential reference scan."""

from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyworks.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, collect_tuples


def reference_scan(ids, separator):
    ends = [i for i, token in enumerate(ids) if token == separator]
    starts = [0, *[end + 1 for end in ends]]
    for doc_index, (start, end) in enumerate(
        zip(starts, [*ends, len(ids)], strict=True)
    ):
        if start < len(ids):
            yield doc_index, start, end - start, end < len(ids)


@pytest.mark.parametrize(
    ("width", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 10_000)]
)
def test_reassembles_documents_across_block_boundaries(
    large, tmp_path, width, block_tokens
):
    separator = 0x0101
    tokens_by_file = {
        "mixed": np.random.default_rng(6)
        .choice([separator, 0x0100, 0x0001, 5, 6], 448)
        .tolist(),
        "one long é+%20": [5] * 300 + [separator],
        "unterminated": [separator, 5, 5],
        "no separator": [5] * 20,
        "only separators": [separator] * 9,
        "empty": [],
    }
    expected = []
    for name, ids in tokens_by_file.items():
        np.array(ids, f"<u{width}").tofile(tmp_path / name)
        expected += [(name, *document) for document in reference_scan(ids, separator)]

    counts_df = count_tokens(
        large, str(tmp_path), TokenFormat(separator, width), block_tokens
    )
    actual = [
        (unquote(file).rpartition("/")[2], *rest)
        for file, *rest in collect_tuples(counts_df)
    ]
    assert_same_rows(actual, expected)


def test_written_files_contain_only_token_ids_and_separators(
    spark, tmp_path, vocabulary, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "one <|endoftext|> document"]
    token_format = TokenFormat.of(vocabulary)
    docs = make_documents(spark, [(None, text) for text in texts]).coalesce(1)
    write_token_files(docs, str(tmp_path), vocabulary, token_format)

    tokenized_docs = [plain_ids(text, specials_as_text=True) for text in texts]
    (file,) = tmp_path.glob("part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        n for tokens in tokenized_docs for n in (*tokens, token_format.separator)
    ]
    counts_df = count_tokens(spark, str(tmp_path), token_format).orderBy("document")
    assert collect_tuples(counts_df, "n_tokens") == [
        (len(tokens),) for tokens in tokenized_docs
    ]


def test_empty_input_returns_no_documents(spark, tmp_path, vocabulary):
    token_format = TokenFormat.of(vocabulary)
    write_token_files(
        make_documents(spark, []), str(tmp_path), vocabulary, token_format
    )
    assert collect_tuples(count_tokens(spark, str(tmp_path), token_format)) == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="torn is no whole number"):
        count_tokens(spark, str(tmp_path), TokenFormat(0))
