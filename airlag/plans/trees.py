"""Training, tuning and inspecting the two tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.models.training import (
    BOOSTED,
    FOREST,
    TREE_MODEL_NAMES,
    Trainer,
    train_models,
)
from airlag.plans.inputs import load_training_history
from airlag.reports import tree_studies
from airlag.sources.scratch import create_scratch_folder
from airlag.sources.store import store_table


def _predict_test_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = load_training_history(spark, data_dir)
    model = Trainer(table).train(name)
    return model.score(table.test).select("flight_id", "arrdelay", "prediction")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and score the test set."""
    return _predict_test_set(spark, data_dir, FOREST)


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted trees and score the test set."""
    return _predict_test_set(spark, data_dir, BOOSTED)


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the random forest's validation error at three depths and test error at the best."""
    return tree_studies.search_depths(load_training_history(spark, data_dir))


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and test error per boosting round, to check whether ten are enough."""
    table = load_training_history(spark, data_dir)
    return tree_studies.compute_errors_by_tree_count(
        table, Trainer(table).train(BOOSTED)
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by importance for each tree model."""
    table = load_training_history(spark, data_dir)
    return tree_studies.compute_feature_importances(
        spark, train_models(table, TREE_MODEL_NAMES)
    )


def export_tree_ensembles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export both tree ensembles to a table for auditing or scoring without Spark."""
    table = load_training_history(spark, data_dir)
    trees_df = tree_studies.build_tree_table(
        spark, train_models(table, TREE_MODEL_NAMES)
    )
    return store_table(trees_df, folder or create_scratch_folder(spark), "trees")


def explain_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose both tree models' test predictions into contributions from the 13 features."""
    table = load_training_history(spark, data_dir)
    return tree_studies.explain_predictions(
        table.test, train_models(table, TREE_MODEL_NAMES)
    )
