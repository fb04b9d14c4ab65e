"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import batched, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from airlag.llm.batches import (
    WordCache,
    chunk_ranges,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    split_words,
)
from airlag.llm.corpus import sanitized_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_SEPARATOR = "\n"
_WORDS_PER_CALL = 128


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, eos_id: int, max_tokens: int
) -> DataFrame:
    """Encode each text with a `tokenizers` file, append `eos_id`, and split every `max_tokens` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). A null or empty text encodes to just `eos_id`, and long
    texts are never truncated. Every row is encoded, including those with null or duplicate ids.
    Empty input gives an empty result. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in batches:
            for row_slice in chunk_ranges(batch["text"]):
                encoded = encoder.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], encoded, eos_id, max_tokens
                )
        # The worker outlives the task and would otherwise retain freed buffers during other stages.
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        documents["doc_id"].cast("long"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


class _Encoder:
    """Encodes texts, caching ids per word if the tokenizer splits on and discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = " a b  " + "c".join(string.whitespace)
        per_word_ids = [
            token_id for word in probe.split() for token_id in self._ids(word)
        ]
        self._word_ids = None
        if tokenizer.pre_tokenizer is not None and np.array_equal(
            self._ids(probe), per_word_ids
        ):
            self._breaks = _punctuation_breaks(tokenizer)
            tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
            self._word_ids = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._word_ids is None:
            return pa.array([self._ids(text).tobytes() for text in texts.to_pylist()])
        words = split_words(self._spaced_at_breaks(texts))
        encoded_vocabulary = self._word_ids.lookup(words.vocabulary, self._encode_words)
        ids = pa.array(encoded_vocabulary, pa.large_binary()).take(words.codes)
        ids_by_text = pa.LargeListArray.from_arrays(words.bounds, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))

    def _spaced_at_breaks(self, texts: pa.Array) -> pa.Array:
        """Insert a space before trailing punctuation to reduce the number of distinct words."""
        data, offsets = to_bytes_and_offsets(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_punct = np.frombuffer(
            data.translate(self._breaks.any(axis=0).tobytes()), bool
        )
        punct_indices = np.flatnonzero(is_punct)
        split_points = punct_indices[
            self._breaks[byte_values[punct_indices - 1], byte_values[punct_indices]]
        ]
        spaced = np.insert(byte_values, split_points, ord(" ")).tobytes()
        return from_bytes_and_offsets(
            spaced, offsets + np.searchsorted(split_points, offsets), pa.large_string()
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches, delimited by a separator token that cannot occur in a word."""
        separator_id = self._tokenizer.token_to_id(_WORD_SEPARATOR)
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._ids(_WORD_SEPARATOR.join(["", *batch, ""]))
            data, offsets = (
                ids.tobytes(),
                np.flatnonzero(ids == separator_id) * _TOKEN_ID_DTYPE.itemsize,
            )
            yield from [
                data[start + _TOKEN_ID_DTYPE.itemsize : end]
                for start, end in pairwise(offsets.tolist())
            ]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _punctuation_breaks(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of (letter, punctuation) byte pairs that the tokenizer never merges."""
    breaks = np.zeros((256, 256), bool)
    for letter, punct in product(string.ascii_letters, string.punctuation):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(letter + punct + letter)
        breaks[ord(letter), ord(punct)] = any(
            start == 1 for _, (start, _) in pre_tokens
        )
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = np.frombuffer(token.content.encode(), np.uint8)
        breaks[:, token_bytes[1:][breaks[token_bytes[:-1], token_bytes[1:]]]] = False
    return breaks


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    data, doc_offsets = to_bytes_and_offsets(encoded)
    ids = np.insert(
        np.frombuffer(data, _TOKEN_ID_DTYPE),
        doc_offsets[1:] // _TOKEN_ID_DTYPE.itemsize,
        eos_id,
    )
    doc_lengths = np.diff(doc_offsets) // _TOKEN_ID_DTYPE.itemsize + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    piece_offsets = (
        np.concatenate([[0], np.cumsum(piece_lengths)]) * _TOKEN_ID_DTYPE.itemsize
    )
    token_ids = from_bytes_and_offsets(ids.tobytes(), piece_offsets, pa.large_binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )
