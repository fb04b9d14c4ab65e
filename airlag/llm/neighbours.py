"""Approximate maximum inner product search using stable random projections and a kd-tree.

Based on Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional
Euclidean space with a tiny index" (2014). Under m Gaussian projections, a squared distance is
scaled by a chi-square variable with m degrees of freedom. Each query scans leaves in order of
projected distance and stops early once a better neighbour is unlikely to be that far away.

The top levels of the tree partition the vectors into cells, and each task builds its own subtree.
A query searches its own cell first, then only the cells that the same test does not prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.llm.projected_index import (
    KdTree,
    ProjectedIndex,
    Projection,
    chi_square_quantile,
    norms,
)
from airlag.sources.scratch import materialize

_NEIGHBOUR_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "closeness": pa.float64(),
    }
)
_QUERY_BATCH_SIZE = 512
# Approximate number of projections sampled per cell to fit the partition tree. The depth limit
# bounds the sample and the broadcast counts; cells of any size are sharded across tasks by id.
_SAMPLE_PER_CELL = 32
_MAX_DEPTH = 16


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count, recall target and task sizing for nearest neighbour search."""

    k: int = 20
    # Minimum probability, over the random projections, of finding any given true neighbour.
    confidence: float = 0.98
    projections: int = 8
    leaf_rows: int = 64
    # Approximate limits on the number of indexed vectors and queries per task.
    shard_rows: int = 16_384
    block_queries: int = 8_192
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie between 0 and 1")
        if (
            min(
                self.k,
                self.projections,
                self.leaf_rows,
                self.shard_rows,
                self.block_queries,
            )
            < 1
        ):
            raise ValueError("counts must be positive")

    def projection(self, max_norm: float) -> Projection:
        distortion_bound = chi_square_quantile(self.confidence, self.projections)
        return Projection(self.projections, distortion_bound, max_norm, self.seed)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. All vectors are indexed.
    Scores are exact in double precision, and ties are broken by the smaller id.

    A query never matches its own id, and only matches vectors of the same dimension. Rows with a
    null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. For duplicate ids, the greatest vector is used. The result is empty if
    either input is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_vectors, max_norm = vectors.agg(
        F.count("*"), F.max(_map_embeddings(norms, pa.float64()))
    ).first()
    projection = config.projection(max_norm or 1.0)
    partition_tree = _build_partition_tree(vectors, num_vectors, projection, config)

    def assign_cells(
        df: DataFrame, project: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        deduplicated = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        cell = _map_embeddings(
            lambda batch: partition_tree.cell_of(project(batch)), pa.int64()
        )
        with_cells = deduplicated.withColumns(
            {"width": F.array_size("embedding"), "cell": cell}
        )
        return materialize(with_cells, release_shuffles=True)

    def find_candidate_cells(
        batch: np.ndarray, thresholds: np.ndarray
    ) -> Iterable[np.ndarray]:
        return map(
            partition_tree.cells_within,
            projection.of_queries(batch),
            projection.horizon(thresholds),
        )

    partitioned_vectors = _PartitionedVectors(
        assign_cells(vectors, projection.of_vectors), projection, config
    )
    initial_probes = assign_cells(queries, projection.of_queries).withColumn(
        "floor", F.lit(-math.inf)
    )
    initial_matches = materialize(
        partitioned_vectors.search(initial_probes), release_shuffles=True
    )

    kth_similarity = F.when(F.count("*") == config.k, F.min("closeness")).alias("kth")
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_similarity
    )
    with_thresholds = initial_probes.join(thresholds, "vec_id", "left").withColumn(
        "floor", F.greatest("floor", "kth")
    )
    other_cells = F.array_remove(
        _map_embeddings(find_candidate_cells, pa.list_(pa.int64()), "floor"),
        F.col("cell"),
    )
    extra_probes = materialize(
        with_thresholds.withColumn("cell", other_cells).drop("kth")
    )
    extra_matches = partitioned_vectors.search(
        extra_probes.withColumn("cell", F.explode("cell"))
    )
    return _top_k_per_query(initial_matches.union(extra_matches), config.k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _PartitionedVectors:
    """Vectors partitioned by `cell`. Within a cell, each shard is paired with each query block."""

    def __init__(
        self, vectors: DataFrame, projection: Projection, config: SearchConfig
    ) -> None:
        self._vectors = vectors
        self._projection = projection
        self._search = config
        self._shards = materialize(
            _count_blocks_per_cell(vectors, "shards", config.shard_rows)
        )

    def search(self, probes: DataFrame) -> DataFrame:
        projection = self._projection
        config = self._search
        block_counts = _count_blocks_per_cell(probes, "blocks", config.block_queries)
        split_counts = F.broadcast(materialize(block_counts.join(self._shards, "cell")))

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            salt = F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_col}s"))
            salted = df.join(split_counts, "cell").withColumn(salt_col, salt)
            replica_id = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
            replicated = salted.withColumn(replica_col, replica_id).drop(
                "shards", "blocks"
            )
            return replicated.groupBy("cell", "width", "shard", "block")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = []
            if len(shard) and len(block):
                index = ProjectedIndex(*_as_arrays(shard), projection, config.leaf_rows)
                for start in range(0, len(block), _QUERY_BATCH_SIZE):
                    batch = block.slice(start, _QUERY_BATCH_SIZE)
                    thresholds = batch["floor"].to_numpy()
                    results.append(
                        index.search(*_as_arrays(batch), thresholds, config.k)
                    )
            return pa.Table.from_batches(
                map(pa.record_batch, results), pa.schema(_NEIGHBOUR_TYPE)
            )

        cogrouped = salt_and_group(self._vectors, "shard", "block").cogroup(
            salt_and_group(probes, "block", "shard")
        )
        return _top_k_per_query(
            cogrouped.applyInArrow(search_shard, from_arrow_type(_NEIGHBOUR_TYPE)),
            config.k,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Nulls sort first, and NaN sorts after infinity.
    min_value = F.get(F.sort_array("embedding"), 0)
    max_value = F.array_max("embedding")
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return typed_df.where(F.col("vec_id").isNotNull() & is_valid)


def _build_partition_tree(
    vectors: DataFrame, num_vectors: int, projection: Projection, config: SearchConfig
) -> KdTree:
    depth = min((num_vectors // config.shard_rows).bit_length(), _MAX_DEPTH)
    sample_size = _SAMPLE_PER_CELL * 2**depth
    # Sample by content hash so that the tree does not depend on the input partitioning.
    sample_hash = F.pmod(
        F.xxhash64("vec_id", "embedding", F.lit(config.seed)),
        F.lit(max(num_vectors, sample_size)),
    )
    sample = vectors.where(sample_hash < sample_size).distinct()
    points = sample.select(
        _map_embeddings(projection.of_vectors, pa.list_(pa.float64()))
    ).toArrow()
    return KdTree(_to_matrix(points[0].combine_chunks(), config.projections), depth)


def _count_blocks_per_cell(
    df: DataFrame, output_col: str, block_size: int
) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias(output_col))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _map_embeddings(
    func: Callable[..., Iterable], return_type: pa.DataType, *extra_cols: str
) -> Column:
    """Group embeddings by dimension and apply `func` to each group's matrix and `extra_cols`."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*columns: pa.Array) -> pa.Array:
        dims = columns[0].value_lengths().to_numpy()
        results = {}
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            vectors, *extra_arrays = (column.take(rows) for column in columns)
            values = func(
                _to_matrix(vectors, dim), *(array.to_numpy() for array in extra_arrays)
            )
            results.update(zip(rows.tolist(), values))
        return pa.array([results[row] for row in range(len(dims))], return_type)

    return apply("embedding", *extra_cols)


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = _to_matrix(table["embedding"].combine_chunks(), table["width"][0].as_py())
    return table["vec_id"].to_numpy(), vectors


def _to_matrix(list_array: pa.Array, dim: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, dim)
