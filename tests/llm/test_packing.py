"""Exact round-trip tests for tokenization and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyworks.llm import queries, tokenizing
from tallyworks.llm.packing import assemble_sequences, pack_documents
from tallyworks.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_tuples

TEXT_FRAGMENTS = [
    *" " * 4,
    *"\n\t\r\x1c\x85\xa0\u2003\u3000",
    *"aé语😀7.<£",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS, as_text=st.booleans())
def test_word_caching_preserves_token_ids(vocabulary, plain_ids, texts, as_text):
    ids = Vocabulary(vocabulary.path, as_text).encode(pa.array(texts))
    assert [ids[row].tolist() for row in range(len(ids))] == [
        plain_ids(t, as_text) for t in texts
    ]


def test_trailing_spaces_are_not_split_when_another_text_follows(tmp_path):
    tokenizer = Tokenizer(BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "spaces.json"))
    ids = Vocabulary(str(tmp_path / "spaces.json")).encode(
        pa.array(["", "a  ", "a   a"])
    )
    assert ids.values.tolist() == [0, 2, 0, 2, 1, 0]


def test_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    rng = random.Random(3)
    for text in (random_text(rng, 100, "ab") for _ in range(20)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizer_types_encode_unsplit_text(vocabulary):
    path = str(Path(vocabulary.path).with_name("word_bpe_49k.json"))
    text = "Two  WORDS"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Vocabulary(path).encode(pa.array(["", text]))[1].tolist() == expected


def test_packing_round_trips_regardless_of_row_order_and_partitioning(
    spark, large, vocabulary, plain_ids
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(rng, rng.randrange(60)) for _ in range(80)],
    ]
    rows = [
        *enumerate(texts),
        *[(7, "twice")] * 2,
        (None, "no id"),
        *[(n, "tie") for n in range(50)],
    ]
    eos_id = 70_000
    pieces = pack_documents(make_documents(large, rows), vocabulary, 64, eos_id)

    sequences = (
        assemble_sequences(pieces, 64, pad_id=1).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {64}
    ids = np.concatenate(
        [np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in sequences]
    )
    unpacked_docs = np.split(ids, np.flatnonzero(ids == eos_id)[:-1] + 1)
    assert Counter(map(tuple, unpacked_docs)) == Counter(
        (*plain_ids(text), eos_id) for _, text in rows
    )
    assert_same_rows(
        pack_documents(
            make_documents(spark, rows[::-1]).coalesce(1), vocabulary, 64, eos_id
        ),
        pieces,
    )


@pytest.mark.parametrize(
    ("text", "expected"), [("a a", [64, 257, 0, *[9] * 5]), ("a", [64, 0])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, vocabulary, text, expected
):
    (sequence,) = assemble_sequences(
        pack_documents(make_documents(spark, [(1, text)]), vocabulary, 8), 8, 9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_packing_order_groups_documents_by_topic(spark, vocabulary):
    rng = random.Random(5)
    topics = [
        random_words(rng, 40, letters)
        for letters in ("abcde", "fghij", "klmno", "prstu")
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 4], k=300))) for n in range(200)]
    first_pieces = pack_documents(make_documents(spark, rows), vocabulary).filter(
        "start = 0"
    )
    topic_order = [
        doc_id % 4
        for (doc_id,) in collect_tuples(
            first_pieces.orderBy("sequence_id", "offset"), "doc_id"
        )
    ]
    assert sum(a == b for a, b in pairwise(topic_order)) > 0.8 * len(topic_order)


def test_sample_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample_dir, plain_ids
):
    tokens_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_sample_rows(sample_dir, "documents")
    }
    doc_offsets, position = defaultdict(int), 0
    pieces = queries.packed_pieces(spark, sample_dir)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == crc32(
            np.array(tokens[piece.start :][: piece.length], "<u4")
        )
        assert 0 < piece.length <= 1024 - piece.offset
        doc_offsets[piece.doc_id] += piece.length
        position += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        collect_tuples(
            assemble_sequences(pack_documents(make_documents(spark, []), vocabulary))
        )
        == []
    )
