"""Test the vectorised helpers against pure Python reference implementations."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.arrays import Ragged, iter_chunks, count_features, seeded_uniforms
from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.tiles import find_component_roots
from tallyworks.llm.words import Words, shingles

TEXTS = st.lists(st.text("aAbz09 _-\n\0éÉ😀", max_size=40), min_size=1, max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_match_iff_words_match(texts, size):
    shingle_hashes = shingles(Words.find(pa.array(texts)).hashes(), size)
    pairs = set()
    for row, text in enumerate(texts):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        pairs |= set(zip(ngrams, shingle_hashes[row], strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 60))
def test_chunking_is_lossless_and_only_single_text_chunks_exceed_limit(texts, limit):
    chunks = [Ragged.from_arrow(chunk) for chunk in iter_chunks(pa.array(texts), limit)]
    assert [
        text.decode() for chunk in chunks for text in chunk.to_arrow().to_pylist()
    ] == texts
    assert all(len(chunk) == 1 or len(chunk.values) <= limit for chunk in chunks)


@pytest.mark.parametrize("bits", [4, 30])
def test_feature_counts_match_counter(bits):
    row_indices, features = np.random.default_rng(1).integers(0, [[5], [16]], (2, 300))
    columns, counts = count_features(row_indices * 2, features, 10, bits)
    actual = dict(zip(zip(columns.owners, columns.values), counts))
    assert actual == Counter(zip(row_indices * 2, features))


def test_seeded_uniforms_are_uniform_and_uncorrelated():
    samples = seeded_uniforms(np.arange(20_000), 5)
    assert 0 < samples.min() and samples.max() < 1
    assert samples.mean(axis=0) == pytest.approx(0.5, abs=0.01)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(5), abs=0.03)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_root_is_lowest_index_in_connected_component(edges):
    expected = list(range(20))
    for a, b in edges * 20:
        expected[a] = expected[b] = min(expected[a], expected[b])
    assert (
        find_component_roots(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )
