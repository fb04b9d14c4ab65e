"""A `LineSimilarity` variant that computes sketches and exact checks in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airlag.llm.batches import chunk_ranges, mix_hashes
from airlag.llm.hashed_sets import HashedSetSimilarity
from airlag.llm.line_dedup import LineSimilarity

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 2**16


class VectorisedLineSimilarity(HashedSetSimilarity, LineSimilarity):
    """Verifies the same candidates as `LineSimilarity`, but requires Python on the executors."""

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for hashes, bounds in self._hashed_chunks(texts):
            yield from (hashes[start:end] for start, end in pairwise(bounds.tolist()))

    def _hashed_chunks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shingle hashes and line boundary offsets for each chunk of lines."""
        width = self.shingle_characters
        for row_range in chunk_ranges(texts, _CHUNK_BYTES):
            encoded = texts[row_range].cast(pa.binary()).to_numpy(zero_copy_only=False)
            lines = [line.decode(errors="replace").ljust(width) for line in encoded]
            utf32_bytes = "".join(lines).encode("utf-32-le")
            hashes = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
            hashed_width = 1
            while step := min(hashed_width, width - hashed_width):
                hashes = mix_hashes(hashes[:-step]) + hashes[step:]
                hashed_width = hashed_width + step
            line_ends = np.cumsum(list(map(len, lines)))
            cross_line_indices = (line_ends[:-1, None] - np.arange(1, width)).ravel()
            bounds = np.append(0, line_ends) - np.arange(len(line_ends) + 1) * (
                width - 1
            )
            yield mix_hashes(np.delete(hashes, cross_line_indices)), bounds
