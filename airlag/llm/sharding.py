"""Uniform shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Implements Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
Only the count matrix is sampled on the driver; rows are moved entirely by DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.sources.scratch import materialize

# Caps the size of the broadcast matrix. At the cap, blocks grow instead and their sorts may spill.
_MATRIX_CELLS = 2**20


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
    block_rows: int = 128,
) -> DataFrame:
    """Randomly permute rows, assigning each a `shard` and a contiguous, zero-based `slot` in it.

    Shard sizes differ by at most one. Rows are hashed into blocks, and the matrix specifies how
    many rows each block sends to each shard. Each block is permuted and split by those counts.
    Each shard is then permuted in multiple segments, so that no task holds a whole shard.

    All randomness derives from `seed` and `key_columns`, so input partitioning and task retries do
    not affect the result. Every row gets a unique slot, regardless of its contents. Rows with
    duplicate or null keys hash to the same block, so extend `key_columns` if they cause skew.
    Empty input gives an empty result. Existing `shard` and `slot` columns are overwritten.
    """
    if not 1 <= shards <= _MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {_MATRIX_CELLS}")
    num_blocks = max(
        1, min(math.ceil(df.count() / block_rows), _MATRIX_CELLS // shards)
    )

    def hash_key(salt: str) -> Column:
        return F.xxhash64(F.lit(f"{salt} {seed}"), *key_columns)

    hashed = df.select(
        F.struct("*").alias("row"),
        F.pmod(hash_key("block"), F.lit(num_blocks)).alias("block"),
        hash_key("leave").alias("leaving_order"),
        F.pmod(hash_key("segment"), F.lit(math.ceil(num_blocks / shards))).alias(
            "segment"
        ),
        hash_key("arrive").alias("arrival_order"),
    )
    boundaries = _compute_shard_boundaries(hashed, num_blocks, shards, seed)
    # Tied rows also share a segment, so computing segment sizes only reads the key columns.
    segment_offsets = _compute_segment_offsets(
        _assign_shards(hashed, boundaries, ["leaving_order"])
    )

    with_tiebreaker = hashed.withColumn("tie", F.xxhash64(F.col("row").cast("string")))
    sharded = _assign_shards(with_tiebreaker, boundaries, ["leaving_order", "tie"])
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        "arrival_order", "tie"
    )
    slot = F.col("first_slot") + F.row_number().over(segment_window) - 1
    with_slots = sharded.join(
        F.broadcast(segment_offsets), ["shard", "segment"]
    ).withColumn("slot", slot)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def communication_matrix(
    block_sizes: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows each block sends to each shard under a uniformly random permutation."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(block_sizes), shards)
    remaining_capacity = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, size in enumerate(block_sizes):
        matrix[block] = _sample_without_replacement(rng, remaining_capacity, size)
        remaining_capacity -= matrix[block]
    return matrix


def _sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, count: int
):
    """Draw a multivariate hypergeometric sample without NumPy's population limit of one billion.

    Bernoulli sampling gives a subset that is uniform among subsets of its size. An oversized
    sample becomes the new population; an undersized one is accepted and the remainder resampled.
    """
    sample = np.zeros_like(population)
    while count:
        proposal = rng.binomial(population, count / population.sum())
        if proposal.sum() > count:
            population = proposal
        else:
            sample = sample + proposal
            population = population - proposal
            count = count - proposal.sum()
    return sample


def _compute_shard_boundaries(
    hashed: DataFrame, num_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Return the end rank of each shard's range of rows within each block."""
    block_sizes = dict(hashed.groupBy("block").count().collect())
    matrix = communication_matrix(
        [block_sizes.get(block, 0) for block in range(num_blocks)], shards, seed
    )
    end_ranks = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    one_row = hashed.sparkSession.range(1, numPartitions=1)
    return materialize(one_row.select(F.posexplode(end_ranks).alias("block", "ends")))


def _assign_shards(
    hashed: DataFrame, boundaries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("block").orderBy(*order_by))
    ranked = hashed.withColumn("rank", rank).join(F.broadcast(boundaries), "block")
    shard = F.array_size(F.filter("ends", lambda end: end < F.col("rank")))
    return ranked.withColumn("shard", shard)


def _compute_segment_offsets(sharded: DataFrame) -> DataFrame:
    """Return each segment's start offset in its shard. The result has about one row per block."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("segment"))
    segment_counts = sharded.groupBy("shard", "segment").count()
    first_slot = (running_count - F.col("count")).alias("first_slot")
    return materialize(segment_counts.select("shard", "segment", first_slot))
