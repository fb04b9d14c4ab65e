"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Each signature is split into m chunks. By the pigeonhole principle, two signatures within Hamming
distance r have a chunk with at most r // m mismatches. Each chunk is therefore indexed once per
combination of that many positions, with those positions masked, which guarantees that such a pair
shares a bucket (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.llm.batches import (
    LOWERCASE_BYTE_TABLE,
    chunk_ranges,
    mix_hashes,
    split_words,
)
from airlag.llm.buckets import link_members, rank_members, filter_shared_buckets
from airlag.llm.corpus import document_key
from airlag.llm.hashed_sets import HashedSetSimilarity
from airlag.llm.union_find import find
from airlag.sources.scratch import materialize, materialize_steps

# Each chunk of b-bit symbols is packed into one long, using most of its bits.
SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5

_SHINGLE_BATCH_SIZE = 1024
_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class DocumentSimilarity(HashedSetSimilarity):
    """Near-duplicate match criteria and the MinHash signatures used to find candidate pairs."""

    shingle_words: int = 5
    threshold: float = 0.8
    chunks: int = 24
    # Probability that a pair exactly at the threshold has signatures too far apart to be joined.
    miss_rate: float = 2e-5
    seed: int = 0
    # Size, in 64-bit words, of the bitmap that prefilters pairs before the exact comparison.
    parity_words: int = 32

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.chunks) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "counts must be positive, and the threshold above 0 and at most 1"
            )
        if self.chunk_errors >= CHUNK_SYMBOLS:
            raise ValueError("at so low a threshold, all signatures would be joined")

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance, in symbols, between the signatures of a joined pair."""
        num_symbols = self.chunks * CHUNK_SYMBOLS
        match_prob = self.threshold
        tail_prob = 0.0
        for distance in range(num_symbols, 0, -1):
            tail_prob += (
                math.comb(num_symbols, distance)
                * (1 - match_prob) ** distance
                * match_prob ** (num_symbols - distance)
            )
            if tail_prob > self.miss_rate:
                return distance
        return 0

    @property
    def chunk_errors(self) -> int:
        return self.max_distance // self.chunks

    @property
    def sure_buckets(self) -> int:
        """Minimum number of buckets shared by any two signatures within `max_distance`."""
        return self.chunks * (self.chunk_errors + 1) - self.max_distance

    def may_link(self, left: Column, right: Column) -> Column:
        within_distance = (
            hamming_distance(left["signature"], right["signature"]) <= self.max_distance
        )
        return super().may_link(left, right) & within_distance

    def signed(self, text_col: str) -> Column:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        shape = (2, self.chunks * CHUNK_SYMBOLS, 1)
        multipliers, offsets = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1
        )

        @F.arrow_udf(from_arrow_type(_SIGNATURE_TYPE))
        def compute_signatures(texts: pa.Array) -> pa.Array:
            rows = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    _minhash_signature(shingles, multipliers, offsets),
                )
                for shingles in self.shingle_sets(texts)
            ]
            return pa.array(rows, _SIGNATURE_TYPE)

        return compute_signatures(text_col)

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for rows in chunk_ranges(texts):
            words = split_words(texts[rows], LOWERCASE_BYTE_TABLE)
            hashes = words.hashes()
            for start, end in pairwise(words.bounds.tolist()):
                width = max(1, min(self.shingle_words, end - start))
                shingles = hashes[start : end - width + 1]
                for offset in range(1, width):
                    shingles = (
                        mix_hashes(shingles) + hashes[start + offset :][: len(shingles)]
                    )
                yield mix_hashes(shingles)


def find_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return `doc_id`, `document_key`, `n_shingles`, `component_id` and `kept` for each document.

    Text is tokenised on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle
    size forms a single shingle. Candidate pairs are verified against the full shingle sets. Each
    connected component is identified by its smallest id, and that document is kept. Identical
    shingle sets are deduplicated before the join.

    Null texts and texts with no words never match, and long texts are not truncated. Rows with a
    null id are dropped; for duplicate ids, the row with the greatest `document_key` is used. Empty
    input produces empty output. Other columns are ignored.
    """
    components = materialize_steps(
        documents.sparkSession,
        lambda: _find_connected_components(documents, similarity),
    )
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _find_connected_components(
    documents: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", document_key().alias("document_key"), "text"
    )
    max_key_row = F.max(
        F.struct("document_key", similarity.signed("text").alias("signed"))
    )
    signatures = texts.groupBy("doc_id").agg(max_key_row.alias("chosen"))
    signatures = signatures.select("doc_id", "chosen.document_key", "chosen.signed.*")
    signatures = materialize(signatures, release_shuffles=True)

    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "document_key", "signature")
    )
    unique_sets = signatures.where("n_shingles > 0").groupBy("fingerprint")
    unique_sets = unique_sets.agg(
        representative.alias("first"), F.count("*").alias("copies")
    )
    unique_sets = materialize(unique_sets.select("fingerprint", "first.*", "copies"))

    members = rank_members(candidate_buckets(unique_sets, similarity))
    items = (
        unique_sets.join(members.select("node").distinct(), "node", "left_semi")
        .join(texts.withColumnRenamed("doc_id", "node"), ["node", "document_key"])
        .dropDuplicates(["node", "document_key"])
        .select("node", F.struct("text", "signature").alias("item"))
    )
    forest = link_members(members, items, similarity)

    min_ids = forest.groupBy("root").agg(F.least(F.min("node"), F.col("root")))
    nodes = signatures.join(
        unique_sets.select("fingerprint", "node"), "fingerprint", "left"
    ).select(
        "doc_id",
        "document_key",
        "n_shingles",
        F.coalesce("node", "doc_id").alias("component_id"),
    )
    with_roots = find(nodes, "component_id", forest)
    return find(with_roots, "component_id", materialize(min_ids.toDF("node", "root")))


def drop_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return one unmodified row for each document that `find_near_duplicates` keeps."""
    representatives = find_near_duplicates(documents, similarity).where("kept")
    join_keys = ["doc_id", "document_key"]
    keyed_df = documents.select(
        F.struct("*").alias("row"), "doc_id", document_key().alias(join_keys[1])
    )
    return (
        keyed_df.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def candidate_buckets(
    unique_sets: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Assign nodes to buckets so that any two signatures within `max_distance` share a bucket.

    Such a pair shares at least `sure_buckets` buckets, so each node can skip its `sure_buckets - 1`
    largest ones: both nodes still appear in the smallest bucket they share.
    """
    symbol_mask = 2**SYMBOL_BITS - 1
    masks = [
        ~sum(symbol_mask << position * SYMBOL_BITS for position in error_positions)
        for error_positions in combinations(
            range(CHUNK_SYMBOLS), similarity.chunk_errors
        )
    ]
    # Each row explodes into over a hundred, so use smaller partitions than the input size suggests.
    unique_sets = unique_sets.repartition(
        int(unique_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
    )
    chunks = unique_sets.select(
        "node", "copies", F.posexplode("signature").alias("number", "chunk")
    )
    with_masks = chunks.withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
    bucket = F.xxhash64("number", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
    shared_buckets = filter_shared_buckets(
        with_masks.select(bucket.alias("bucket"), "node", "copies")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    )
    ranked = shared_buckets.withColumn("crowding", size_rank)
    return ranked.where(F.col("crowding") >= similarity.sure_buckets).drop("crowding")


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the symbols that differ between two signatures."""
    low_bits = sum(1 << position * SYMBOL_BITS for position in range(CHUNK_SYMBOLS))
    high_bits = low_bits << SYMBOL_BITS - 1

    def count_mismatches(a: Column, b: Column) -> Column:
        # The addition carries into a symbol's high bit if any of its lower bits is set.
        diff_bits = a.bitwiseXOR(b)
        carried = diff_bits.bitwiseAND(high_bits - low_bits) + (high_bits - low_bits)
        return F.bit_count(carried.bitwiseOR(diff_bits).bitwiseAND(high_bits))

    return F.aggregate(
        F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
    )


def _minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = (
            shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            * multipliers
        )
        permuted += offsets
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
    symbols = (
        mix_hashes(min_hashes.astype(np.uint64)) >> np.uint64(64 - SYMBOL_BITS)
    ).astype(np.int64)
    return symbols.reshape(-1, CHUNK_SYMBOLS) @ (
        1 << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
    )
