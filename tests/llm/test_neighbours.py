from __future__ import annotations

import math

import numpy as np
from pytest import approx

from airlag.llm import neighbours
from airlag.llm.neighbours import SearchConfig, find_nearest_neighbours
from airlag.llm.projected_index import ProjectedIndex, chi_square_quantile, norms
from tests.llm.support import documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_knn_pairs(vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    return {
        (q, v)
        for q, row in zip(query_ids, scores)
        for v in np.argsort(-row, kind="stable")[:k]
    }


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.99, 8), (0.5, 7), (0.999, 100)]
    ]
    assert quantiles == approx([3.841, 20.090, 6.346, 149.449], abs=1e-3)


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(k=10, shard_rows=1000, block_queries=60)
    results = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
        ).collect()
    )

    expected = exact_knn_pairs(vectors, np.arange(0, 3000, 20), 10)
    assert [row.rank for row in results] == list(range(1, 11)) * 150
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.98 * len(expected)
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    assert [row.score for row in results] == approx(exact_scores, rel=1e-12)


def clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((100, 48)).repeat(80, axis=0)
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    return vectors / norms(vectors)[:, None], np.arange(0, len(vectors), 50)


def test_early_termination_skips_most_clustered_vectors():
    vectors, query_ids = clustered_vectors()
    index = ProjectedIndex(
        np.arange(len(vectors)), vectors, SearchConfig().projection(1.0), 64
    )
    results = index.search(
        query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf), 20
    )
    expected = exact_knn_pairs(vectors, query_ids, 20)
    assert len(
        expected & set(zip(results["query_id"], results["vec_id"]))
    ) >= 0.98 * len(expected)
    assert index.verified < 0.1 * len(query_ids) * len(vectors)


def test_clustered_queries_probe_few_cells(spark, monkeypatch):
    original_search = neighbours._PartitionedVectors.search
    probe_counts = []

    def search_spy(partitioned_vectors, probes_df):
        probe_counts.append(probes_df.count())
        return original_search(partitioned_vectors, probes_df)

    monkeypatch.setattr(neighbours._PartitionedVectors, "search", search_spy)
    vectors, query_ids = clustered_vectors()
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), SearchConfig(shard_rows=200)
    )
    expected = exact_knn_pairs(vectors, query_ids, 20)
    assert len(
        expected & set(result_df.select("query_id", "vec_id").collect())
    ) >= 0.98 * len(expected)
    assert sum(probe_counts) < 0.25 * 64 * len(query_ids)


def test_seeded_cell_assignment_is_independent_of_input_partitioning(spark):
    vectors, _ = clustered_vectors()
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(shard_rows=200)
    projection = config.projection(1.0)

    def assign_cells(df):
        tree = neighbours._build_partition_tree(df, len(vectors), projection, config)
        return tree.cell_of(projection.of_vectors(vectors))

    assert np.array_equal(
        assign_cells(vectors_df), assign_cells(vectors_df.repartition(5))
    )


def test_edge_case_vectors_and_tie_breaking(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate([*invalid_vectors, [-math.inf, 1.0]], start=100),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 5.0]),
        (1, [3.0, 0.0]),
        (2, [1.0] * 3),
    ]
    rows += [(3, [2.0] * 3), *((vec_id, [2.0, 1.0]) for vec_id in range(10, 60))]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 100")
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, SearchConfig(k=3, leaf_rows=4, shard_rows=20)
    )
    expected = [(0, 1, 1, 3.0), (0, 2, 10, 2.0), (0, 3, 11, 2.0), (2, 1, 3, 6.0)]
    assert sorted(result_df.collect()) == expected


def test_empty_tables(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).isEmpty()
