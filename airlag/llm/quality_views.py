"""Feature extraction for the two co-training views: text content, and page metadata and layout."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from airlag.llm.batches import (
    LOWERCASE_BYTE_TABLE,
    map_chunks,
    to_bytes_and_offsets,
    split_words,
)

# Dense numeric features and a set of 32-bit token hashes.
VIEW_TYPE = pa.struct({"measures": pa.list_(pa.float32()), "tokens": pa.binary()})

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
)
# Maps each byte to its class: one of those above, other ASCII, or part of a multi-byte character.
_CHAR_CLASS_BYTE_TABLE = bytes(
    next(
        (i for i, char_class in enumerate(_CHAR_CLASSES) if chr(byte) in char_class),
        len(_CHAR_CLASSES) + (byte >= 0x80),
    )
    for byte in range(256)
)
_CONTENT_BYTE_TABLE = LOWERCASE_BYTE_TABLE.translate(
    bytes.maketrans(b".,;:?!", b"      ")
)


def content_view(texts: pa.Array) -> pa.Array:
    """Extract word hashes, character class ratios and repetition features from each text."""
    return map_chunks(_extract_content_view, texts)


def page_view(texts: pa.Array, tags: pa.Array) -> pa.Array:
    """Extract metadata tag, size and layout features from each page, without using its words."""

    def count_occurrences(pattern: str) -> np.ndarray:
        return pc.count_substring(texts, pattern).fill_null(0).to_numpy()

    num_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
    num_lines = count_occurrences("\n") + 1
    layout = (
        np.log1p(num_bytes),
        np.log(num_lines),
        count_occurrences(".\n") / num_lines,
        count_occurrences("\n\n") / num_lines,
    )
    words = split_words(tags)
    hashes = words.hashes().astype(np.uint32)
    tokens = [hashes[start:end].tobytes() for start, end in pairwise(words.bounds)]
    return pa.array(list(zip(np.column_stack(layout).tolist(), tokens)), VIEW_TYPE)


def page_tags(metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata column's value, including null, into a space-separated list of tokens."""
    return F.concat_ws(
        " ", *(F.xxhash64(F.lit(name), name).cast("string") for name in metadata_cols)
    )


def _extract_content_view(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    char_classes = np.frombuffer(data.translate(_CHAR_CLASS_BYTE_TABLE), np.uint8)
    words = split_words(texts, _CONTENT_BYTE_TABLE)
    hashes = words.hashes().astype(np.uint32)
    rows = [
        _extract_content_features(
            char_classes[slice(*byte_range)], hashes[slice(*word_range)]
        )
        for byte_range, word_range in zip(pairwise(offsets), pairwise(words.bounds))
    ]
    return pa.array(rows, VIEW_TYPE)


def _extract_content_features(
    char_classes: np.ndarray, word_hashes: np.ndarray
) -> tuple[list[float], bytes]:
    unique_hashes, counts = np.unique(word_hashes, return_counts=True)
    repetition_stats = (
        len(unique_hashes),
        counts.max(initial=0),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
    )
    ratios = np.concatenate(
        [
            np.bincount(char_classes, minlength=len(_CHAR_CLASSES) + 2)
            / max(len(char_classes), 1),
            np.array(repetition_stats) / max(len(word_hashes), 1),
        ]
    )
    length_features = np.log1p(
        [len(word_hashes), len(char_classes) / max(len(word_hashes), 1)]
    )
    return (
        np.concatenate([ratios, np.sqrt(ratios), length_features]).tolist(),
        unique_hashes.tobytes(),
    )
