"""Exact `Similarity` checks for texts whose shingles are hashed with NumPy."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.llm.buckets import passes_bitmap_filter, meets_jaccard_threshold

_PARITY_SKETCH_TYPE = pa.struct({"size": pa.int64(), "parity": pa.list_(pa.int64())})
_OVERLAP_TYPE = pa.struct({"common": pa.int64(), "union": pa.int64()})


class HashedSetSimilarity(ABC):
    """Jaccard similarity for structs with a `text` field. Other fields are copied to the sketch."""

    threshold: float
    parity_words: int

    @abstractmethod
    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the 64-bit shingle hashes of each text, including duplicates."""

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for hashes in map(np.sort, self.shingles(texts)):
            yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def elements(self, item: Column) -> Column:
        @F.arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            sets = [hashes.view(np.int64) for hashes in self.shingle_sets(texts)]
            return pa.array(sets, pa.list_(pa.int64()))

        return hash_shingles(item["text"])

    def prepared(self, item: Column) -> Column:
        return item["text"]

    def linked(self, left: Column, right: Column) -> Column:
        @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
        def count_overlap(texts: pa.Array, others: pa.Array) -> pa.Array:
            counts = map(
                _overlap_counts, self.shingle_sets(texts), self.shingle_sets(others)
            )
            return pa.array(list(counts), _OVERLAP_TYPE)

        overlap = count_overlap(left, right)
        return meets_jaccard_threshold(
            overlap["common"], overlap["union"], self.threshold
        )

    def sketches(self, items: DataFrame) -> DataFrame:
        @F.arrow_udf(from_arrow_type(_PARITY_SKETCH_TYPE))
        def compute_parity(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            return pa.array(
                [_parity_sketch(hashes, self.parity_words) for hashes in sets],
                _PARITY_SKETCH_TYPE,
            )

        parity = compute_parity("item.text")
        sketch = F.col("item")
        for field in _PARITY_SKETCH_TYPE:
            sketch = sketch.withField(field.name, parity[field.name])
        return items.select("node", sketch.dropFields("text").alias("sketch"))

    def may_link(self, left: Column, right: Column) -> Column:
        def get_bitmap_words(sketch: Column) -> list[Column]:
            return [sketch["parity"][i] for i in range(self.parity_words)]

        return passes_bitmap_filter(left, right, get_bitmap_words, self.threshold)


def _parity_sketch(hashes: np.ndarray, n_words: int) -> tuple[int, np.ndarray]:
    flip_counts = np.bincount(
        (hashes % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words
    )
    return len(hashes), np.packbits(flip_counts & 1).view(np.int64)


def _overlap_counts(hashes: np.ndarray, others: np.ndarray) -> tuple[int, int]:
    n_common = len(np.intersect1d(hashes, others, assume_unique=True))
    return n_common, len(hashes) + len(others) - n_common
