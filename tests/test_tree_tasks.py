"""Tests that tree training scales by adding tasks while keeping rows per task bounded."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from airlag.models.trees import FEATURES_COLUMN, LABEL_COLUMN, TreeTrainer
from airlag.operators.modelling import materialize_custom_table
from airlag.plans.catalog import QUERIES
from airlag.plans.inputs import load_training_history
from airlag.settings import Settings
from airlag.sources.tables import read_table, stream_table
from airlag.streaming.retraining import PromotionPolicy, retrain_and_promote
from tests.support.tree_tasks import ROWS_PER_TASK, max_rows_per_task, capture_fit_rows


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return load_training_history(spark, awkward_dir)


def test_fit_uses_all_training_rows_with_deterministic_partitioning(table):
    trainer = TreeTrainer(table)
    (rows,) = capture_fit_rows(trainer.forest)
    label_counts = Counter(row.arrdelay for row in table.train.collect())
    assert Counter(row[LABEL_COLUMN] for row in rows) == label_counts
    assert capture_fit_rows(trainer.forest) == [rows]


def test_skewed_partition_is_split_into_bounded_tasks(table):
    skewed_table = replace(table, rows=table.rows.repartition(100, "split_name"))
    assert max_rows_per_task(TreeTrainer(skewed_table).boosted) <= ROWS_PER_TASK


def test_partitions_are_sorted_by_most_predictive_feature(spark):
    columns = (
        "1 AS flat",
        "hash(id) AS noise",
        "id % 50 AS cause",
        "id % 3 - id % 50 AS effect",
    )
    settings = Settings(label="effect", numeric=("flat", "noise", "cause"))
    custom_table = materialize_custom_table(
        spark.range(500).selectExpr("id", *columns), "id", settings
    )
    (rows,) = capture_fit_rows(
        TreeTrainer(replace(custom_table, rows=custom_table.rows.coalesce(1))).forest
    )
    sort_keys = [(row.task, row[FEATURES_COLUMN][2]) for row in rows]
    assert len(sort_keys) == custom_table.train.count()
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "departure_delay_comparison",
        "best_model_scores_departures",
        "boosted_predictions",
        "boosting_round_errors",
        "explain_tree_predictions",
        "export_tree_ensembles",
        "tree_feature_importance",
        "model_errors_by_carrier",
        "model_response_curves",
        "portable_model_predictions",
        "resume_model_comparison",
        "forest_depth_search",
        "forest_predictions",
        "own_columns_comparison",
    ],
)
def test_queries_train_with_bounded_task_size(spark, awkward_dir, name):
    assert max_rows_per_task(lambda: QUERIES[name](spark, awkward_dir)) <= ROWS_PER_TASK


def test_streaming_retraining_has_bounded_task_size(spark, awkward_dir, tmp_path):
    stream_dfs = (
        stream_table(spark, awkward_dir, name) for name in ("departures", "arrivals")
    )
    static_dfs = (
        read_table(spark, awkward_dir, name) for name in ("flights", "airports")
    )
    always_retrain_policy = PromotionPolicy(min_new_labels=0, min_growth=0)
    job = retrain_and_promote(
        *stream_dfs, *static_dfs, str(tmp_path), policy=always_retrain_policy
    )
    assert max_rows_per_task(job.catch_up) <= ROWS_PER_TASK
