"""Vectorised steps on the Arrow batches of texts that a task receives."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte tables that define words. Both lower-case A-Z; the second also splits at ASCII punctuation.
LOWERCASE_BYTE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_BYTE_TABLE = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_BYTE_TABLE
)

_CHUNK_BYTES = 2 * 2**20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The words of some texts: text i has the `codes` from `bounds[i]` up to `bounds[i + 1]`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.codes
        ]


def chunk_ranges(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes, which bounds the work arrays."""
    chunk = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
    return (slice(*pair) for pair in pairwise([*starts, len(texts)]))


def map_chunks(
    work: Callable[..., pa.Array], texts: pa.Array, *more: pa.Array
) -> pa.Array:
    """Apply `work`, which gives one value per text, to each chunk of a batch's columns."""
    chunks = list(chunk_ranges(texts)) or [slice(0)]
    return pa.concat_arrays(
        [work(*(column[rows] for column in (texts, *more))) for rows in chunks]
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts end to end, and the bounds between them. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_bytes_and_offsets(
    data: bytes, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The large string or binary array of the stretches of `data` between `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def split_words(texts: pa.Array, table: bytes | None = None) -> EncodedWords:
    """Split texts at ASCII white space, after mapping their bytes through `table`."""
    data, bounds = to_bytes_and_offsets(texts)
    parts = pc.ascii_split_whitespace(
        from_bytes_and_offsets(data.translate(table), bounds, pa.large_string())
    )
    encoded = parts.values.dictionary_encode()
    # White space at either end of a text leaves an empty part there.
    empty = np.flatnonzero(pc.binary_length(parts.values).to_numpy() == 0)
    offsets = parts.offsets.to_numpy()
    return EncodedWords(
        np.delete(encoded.indices.to_numpy(), empty),
        offsets - np.searchsorted(empty, offsets),
        encoded.dictionary,
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds; 0 where there are none."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads each bit over both halves."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO
    return hashes ^ (hashes >> np.uint64(29))


class WordCache:
    """Remembers the results for a bounded number of a task's words.

    It holds no reference back to its owner, so its memory is freed the moment that the task ends.
    """

    def __init__(self, limit: int = 750_000) -> None:
        self._limit = limit
        self._known: dict = {}

    def lookup(self, words: pa.Array, compute: Callable[[list], Iterable]) -> Sequence:
        if len(self._known) > self._limit:
            self._known.clear()
        spellings = words.to_numpy(zero_copy_only=False).tolist()
        missing = [word for word in spellings if word not in self._known]
        self._known.update(zip(missing, compute(missing), strict=True))
        return list(map(self._known.__getitem__, spellings))
