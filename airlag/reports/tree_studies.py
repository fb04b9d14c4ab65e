"""Experiments on the tree models. Tables must be materialized, as they are scanned repeatedly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airlag.concurrency import run_concurrently
from airlag.functions.metrics import prediction_error, rmse
from airlag.models.training import FOREST, baselines, compute_model_rmse
from airlag.models.tree_structure import (
    Node,
    read_trees,
    with_contributions,
    with_depth_predictions,
)
from airlag.models.trees import LABEL_COLUMN, TreeModel, TreeTrainer
from airlag.operators.modelling import ModellingTable
from airlag.sources.local import create_local_dataframe


def search_depths(
    table: ModellingTable, depths: Sequence[int] = (3, 5, 8)
) -> DataFrame:
    """Cross-validate the random forest at each depth and evaluate the best on the test set.

    Trees are built top-down, so truncating a deep forest is equivalent to training at that depth.
    One forest per fold therefore covers all candidate depths.
    """
    trainer = TreeTrainer(table)
    label = table.settings.label

    def evaluate_fold(fold: int) -> Row:
        forest = trainer.forest(max(depths), without_fold=fold)
        scored_df = with_depth_predictions(
            table.train.filter(f"fold = {fold}"), forest, depths
        )
        return scored_df.agg(
            *(rmse(prediction_error(f"depth_{depth}", label)) for depth in depths)
        ).first()

    fold_errors = run_concurrently(table.spark, evaluate_fold, trainer.folds).values()
    rmse_by_depth = {
        depth: fmean(errors)
        for depth, errors in zip(depths, zip(*fold_errors), strict=True)
    }
    best_depth = min(sorted(depths), key=rmse_by_depth.get)
    test_rmse = compute_model_rmse(
        table.test, {FOREST: trainer.forest(best_depth)}, label
    )[FOREST]
    rows = [
        (
            depth,
            trainer.train_rows,
            cv_rmse,
            depth == best_depth,
            test_rmse if depth == best_depth else None,
        )
        for depth, cv_rmse in rmse_by_depth.items()
    ]
    schema = "max_depth int, train_rows bigint, cv_rmse double, chosen boolean, test_rmse double"
    return create_local_dataframe(table.spark, rows, schema)


def compute_errors_by_tree_count(
    table: ModellingTable, boosted_model: TreeModel
) -> DataFrame:
    """Return the training and test RMSE after each boosting iteration."""

    def compute_staged_rmse(df: DataFrame) -> list[float]:
        labelled_df = boosted_model.with_vectors(df).withColumnRenamed(
            table.settings.label, LABEL_COLUMN
        )
        staged_mse = boosted_model.ensemble.evaluateEachIteration(
            labelled_df, "squared"
        )
        return [math.sqrt(mse) for mse in staged_mse]

    split_stats = baselines(table)
    train_errors = compute_staged_rmse(table.train)
    test_errors = (
        compute_staged_rmse(table.test)
        if split_stats.test_rows
        else [None] * len(train_errors)
    )
    rows = [
        (
            num_trees,
            split_stats.train_rows,
            split_stats.test_rows,
            split_stats.train_stddev,
            *errors,
        )
        for num_trees, errors in enumerate(
            zip(train_errors, test_errors, strict=True), start=1
        )
    ]
    schema = (
        "round_no int, train_rows bigint, test_rows bigint, train_stddev double,"
        " train_rmse double, test_rmse double"
    )
    return create_local_dataframe(table.spark, rows, schema)


def compute_feature_importances(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Return each feature's importance (fraction of squared error reduction) and rank per model."""
    rows = []
    for name, model in models.items():
        importances = model.ensemble.featureImportances.toArray().tolist()
        ranked_slots = sorted(
            range(len(importances)), key=lambda slot: -importances[slot]
        )
        rows += [
            (name, slot, model.features.names[slot], importances[slot], rank)
            for rank, slot in enumerate(ranked_slots, start=1)
        ]
    schema = (
        "model string, slot int, feature string, importance double, importance_rank int"
    )
    return create_local_dataframe(spark, rows, schema)


def build_tree_table(spark: SparkSession, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return one row per tree with its nodes. A prediction is the weighted sum of leaf values."""

    def serialize_node(node_no: int, node: Node) -> tuple:
        leaf_value = None if node.children else node.value
        return node_no, node.feature, node.threshold, node.left_values, leaf_value

    roots = run_concurrently(
        spark, lambda name: read_trees(spark, models[name]), models
    )
    rows = [
        (
            name,
            tree_no,
            weight,
            sorted(starmap(serialize_node, roots[name][tree_no].numbered())),
        )
        for name, model in models.items()
        for tree_no, weight in enumerate(model.tree_weights)
    ]
    schema = (
        "model string, tree_no int, tree_weight double, nodes array<struct<node_no: int,"
        " feature: string, threshold: double, left_values: array<double>, leaf_value: double>>"
    )
    return create_local_dataframe(spark, rows, schema)


def explain_predictions(df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return the prediction, base value and feature contributions for each input row and model."""

    def explain_model(name: str) -> DataFrame:
        contribution_columns = [
            f"{feature}_contribution" for feature in models[name].features.columns
        ]
        return with_contributions(df, models[name]).select(
            "flight_id",
            F.lit(name).alias("model"),
            "prediction",
            "base_value",
            *contribution_columns,
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, explain_model, models).values(),
    )
