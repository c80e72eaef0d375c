"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyworks.errors import ConfigurationError
from tallyworks.llm.arrays import Ragged, chunk_bounds, run_start_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes of text to encode per chunk, large enough to amortize the lookup of its distinct words.
ENCODING_CHUNK_BYTES = 1 << 23

_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 14
_BATCH_WORDS = 1 << 16

# UTF-8 lead bytes of control characters, the space, and non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which must be available at the same path on every machine.

    With `specials_as_text`, special tokens that appear in the input are encoded as plain text.
    """

    path: str
    specials_as_text: bool = False

    @classmethod
    def default(cls, specials_as_text: bool = False) -> "Vocabulary":
        """Return the default byte-level vocabulary from the `TOKENIZER_DIR` directory."""
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                f"set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        return cls(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            specials_as_text,
        )

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if all ids fit, otherwise uint32."""
        return _get_encoder(self).id_type

    def id_of(self, token: str) -> int | None:
        return _get_encoder(self).tokenizer.token_to_id(token)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without truncating or adding special tokens."""
        return _get_encoder(self).encode(texts)


@cache
def _get_encoder(vocabulary: Vocabulary) -> "_Encoder":
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (_WordEncoder if _splits_before_words(tokenizer) else _Encoder)(tokenizer)


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


class _Encoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.id_type = np.dtype(
            "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> Ragged:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return Ragged.of_lengths(np.concatenate(ids), [len(row) for row in ids])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


class _WordEncoder(_Encoder):
    """Caching encoder that tokenizes each distinct word once, giving the same ids much faster.

    A byte-level tokenizer always starts a new token at a space not followed by whitespace. Texts
    can therefore be split into words there, and the words encoded in any order. Each worker caches
    the ids of about `_REMEMBERED_BYTES` of words and clears the cache when it exceeds that size.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._forget()
        vocab = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> Ragged:
        words, distinct_words = self._cut(Ragged.from_arrow(texts))
        words = words.with_values(self._learn(distinct_words)[words.values])
        cached_ids = self._known_ids
        ids = [
            cached_ids.take(words.values[start : start + _BATCH_WORDS]).values
            for start in range(0, len(words.values), _BATCH_WORDS)
        ]
        lengths = words.with_values(
            cached_ids.lengths.astype(np.int32)[words.values]
        ).sums(np.int32)
        return Ragged.of_lengths(np.concatenate(ids), lengths)

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids = Ragged.of_lengths(np.zeros(0, self.id_type), [])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching misses."""
        if self._known_words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
            cached_ids = self._known_ids
            new_ids = self._encode_words(Ragged.from_arrow(words.take(misses)))
            offsets = np.append(
                cached_ids.offsets, new_ids.offsets[1:] + len(cached_ids.values)
            )
            self._known_ids = Ragged(
                np.append(cached_ids.values, new_ids.values), offsets
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
        return cache_indices

    def _cut(self, texts: Ragged) -> tuple[Ragged, pa.Array]:
        """Split texts into words and return each text's word indices and the word dictionary."""
        splits = []
        for start, stop in chunk_bounds(texts.offsets, 1 << 20):
            offsets = texts.offsets[start : stop + 1]
            data = texts.values[offsets[0] : offsets[-1]]
            follows_space = np.append(False, data == ord(" "))
            follows_space[offsets - offsets[0]] = False
            candidates = np.flatnonzero(follows_space)
            space_offsets = (
                candidates[self._starts_word[data[candidates]]] - 1 + offsets[0]
            )
            splits.append(space_offsets.astype(np.int32))
        splits = np.concatenate(splits)
        splits_before = np.searchsorted(splits, texts.offsets.astype(np.int32))
        bounds = np.insert(splits, splits_before, texts.offsets)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(texts.values)]
        words = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        word_indices = Ragged(
            words.indices.to_numpy(), splits_before + np.arange(len(texts) + 1)
        )
        return word_indices, words.dictionary

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in concatenated batches, with one tokenizer call per batch.

        A word with no leading space, such as the first word of a text, starts a new batch.
        """
        data = np.append(words.values, np.zeros(2, np.uint8))
        starts = words.offsets[:-1]
        has_space_prefix = (data[starts] == ord(" ")) & self._starts_word[
            data[starts + 1]
        ]
        starts_batch = (
            ~has_space_prefix
            | (words.lengths < 2)
            | run_start_mask(starts // _BYTES_PER_CALL)
        )
        batches = Ragged(
            words.values, np.append(starts[starts_batch], len(words.values))
        )
        ids = np.concatenate(
            [self._ids(batch.decode()) for batch in batches.to_arrow().to_pylist()]
        )
        return Ragged(
            ids,
            np.searchsorted(self._token_bytes[ids].cumsum(), words.offsets, "right"),
        )
