"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.batches import (
    Batches,
    Words,
    decode_texts,
    map_batches,
    text_bytes,
    iter_text_chunks,
    append_columns,
)
from orderlake.llm.documents import select_id_and_text

DEFAULT_FILE = "word_bpe_49k.json"

# Each chunk requires a full scan of the word cache, so chunks are larger here than elsewhere.
CHUNK_BYTES = 12 * 2**20

_REMEMBERED_BYTES = 40 * 2**20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  one,\ttwo.\n\n3 4\x0b!\x0c? \r\n"


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer definition and an optional end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int | None = None

    @classmethod
    def load(cls, path: str | None = None, end_id: int | None = None) -> "Encoding":
        """Read a tokenizer file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`. Only the driver needs the file."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, bounds = _get_encoder(self.definition).encode(texts)
        if self.end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def encoded_lengths(docs_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row. Null or empty text counts only the end-of-document token, if set."""
    sanitized_df = select_id_and_text(docs_df).withColumn(
        "text", make_valid_utf8("text")
    )
    return map_batches(
        sanitized_df, _count_tokens, "doc_id long, n_tokens long", encoding
    )


def _count_tokens(batches: Batches, encoding: Encoding) -> Batches:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        _, bounds = encoding.encode(chunk["text"])
        yield append_columns(chunk.select(["doc_id"]), n_tokens=np.diff(bounds))


class _TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decode_texts(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )


class _WordEncoder:
    """Encoder that caches token ids per word and tokenizes only cache misses.

    Requires a tokenizer that discards whitespace and uses an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer, word_suffix: str):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]
        ] = True
        self._id_type = np.min_scalar_type(len(self._ends_word))
        self._words = pa.array([], pa.string())
        self._packed = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts))
        packed = self._packed_ids(words.vocabulary).take(words.codes)
        _, offsets, data = packed.buffers()
        bounds = (
            np.frombuffer(offsets, np.int32)[words.bounds].astype(np.int64)
            // self._id_type.itemsize
        )
        return np.frombuffer(data, self._id_type, bounds[-1]), bounds

    def _packed_ids(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Scans the cache once, then tokenizes and caches the misses."""
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()

        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        words, packed = [self._words], [self._packed]
        for mask, tokenize in (
            (is_alpha, self._tokenize_together),
            (~is_alpha, self._tokenize_apart),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, words)) + np.arange(len(misses))
            words.append(vocabulary.take(misses))
            new_words = words[-1].to_numpy(zero_copy_only=False).tolist()
            for start in range(0, len(misses), _WORDS_PER_CALL):
                packed.append(
                    self._pack(*tokenize(new_words[start : start + _WORDS_PER_CALL]))
                )
        self._words, self._packed = pa.concat_arrays(words), pa.concat_arrays(packed)
        result = self._packed.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newer half.
        while self._words.nbytes + self._packed.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._packed = self._words[:half], self._packed[:half]
        return result

    def _pack(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate(([0], ends * self._id_type.itemsize), dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(self._id_type))]
        return pa.Array.from_buffers(pa.binary(), len(ends), buffers)

    def _tokenize_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each word's end offset. Fast path for words the pre-tokenizer does not split."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids,
            np.int64,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._tokenize_apart(words)

    def _tokenize_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return (
            np.array(tokens.ids),
            np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(words)
            ).cumsum(),
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each comma or period that follows a-z, to reduce the number of distinct words."""
    data, bounds = text_bytes(texts)
    chars = np.frombuffer(data, np.uint8)
    punct_idx = np.flatnonzero((chars[1:] == ord(",")) | (chars[1:] == ord("."))) + 1
    punct_idx = punct_idx[
        (chars[punct_idx - 1] >= ord("a")) & (chars[punct_idx - 1] <= ord("z"))
    ]
    spaced = np.insert(chars, punct_idx, ord(" "))
    bounds = bounds + np.searchsorted(punct_idx, bounds)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(spaced)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    """Return the encoder, created once per Python worker so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = _TextEncoder(tokenizer)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not word_suffix:
        return text_encoder
    word_encoder = _WordEncoder(tokenizer, word_suffix)
    probe = pa.array(
        [
            _SPACING_PROBE,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return (
        word_encoder
        if np.array_equal(text_encoder.encode(probe)[0], word_encoder.encode(probe)[0])
        else text_encoder
    )
