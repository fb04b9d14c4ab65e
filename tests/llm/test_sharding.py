from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.llm.sharding import communication_matrix, shuffle_into_shards
from tests.llm.support import documents
from tests.support.session import get_query_plan


def test_communication_matrix_follows_hypergeometric_distribution():
    frequencies = Counter(
        communication_matrix([5, 7], 2, seed)[0, 0] for seed in range(4000)
    )
    for k in range(6):
        probability = math.comb(6, k) * math.comb(6, 5 - k) / math.comb(12, 5)
        assert frequencies[k] == pytest.approx(
            4000 * probability, abs=4 * math.sqrt(4000 * probability)
        )


def test_communication_matrix_is_exact_for_large_row_counts():
    sizes = [40 * 10**9, 0, 3, 25 * 10**9]
    matrix = communication_matrix(sizes, 7, seed=0)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_shuffle_is_balanced_uncorrelated_and_deterministic(spark):
    def collect_assignments(df, seed):
        sharded_df = shuffle_into_shards(df, 8, seed=seed, block_rows=20)
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD", get_query_plan(sharded_df)
        )
        return [(row.shard, row.slot) for row in sorted(sharded_df.collect())]

    df = spark.range(2003).toDF("doc_id")
    assignments = collect_assignments(df, seed=0)
    assert sorted(assignments) == sorted((n % 8, n // 8) for n in range(2003))
    assert assignments == collect_assignments(df.repartition(5), seed=0)
    stacked = np.column_stack(
        [range(2003), assignments, collect_assignments(df, seed=1)]
    )
    assert np.abs(np.corrcoef(stacked.T) - np.eye(5)).max() < 0.08


def test_null_large_and_duplicate_rows_get_unique_slots(spark):
    rows = [(None, None), (None, ""), (1, "x" * 1_000_000), *[(2, "copy")] * 4]
    input_df = documents(spark, rows).withColumn("shard", F.lit("old"))
    sharded_df = shuffle_into_shards(input_df, 3)
    assert sharded_df.columns == [*input_df.columns, "slot"]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {(row.shard, row.slot) for row in actual} == {
        (n % 3, n // 3) for n in range(7)
    }


def test_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 8).isEmpty()
