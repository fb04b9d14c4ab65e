"""Random forest and gradient-boosted tree models, trained with MLlib."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from threading import Lock
from typing import Any

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.columns import CARRIER_INDEX_COLUMN
from airlag.functions.values import quoted
from airlag.operators.encoding import TreeFeatures, detect_categories
from airlag.operators.modelling import ModellingTable
from airlag.sources.store import TableStore

FEATURES_COLUMN = "_features"
LABEL_COLUMN = "_label"
ENSEMBLE_KINDS = {"forest": RandomForestRegressionModel, "boosted": GBTRegressionModel}

# Below this row count, a task's startup overhead exceeds its work on one tree level.
_MIN_ROWS_PER_TASK = 30_000
# MLlib caches each partition as one block and scans all of it for every tree level. A cached row
# holds an integer per feature and per tree, plus its label, running error and object headers.
_MAX_BYTES_PER_TASK = 128 * 2**20
_ROW_OVERHEAD_BYTES, _INTEGER_BYTES = 320, 4


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with the feature encoding used by its splits."""

    features: TreeFeatures
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    @property
    def kind(self) -> str:
        return "boosted" if isinstance(self.ensemble, GBTRegressionModel) else "forest"

    @property
    def tree_weights(self) -> list[float]:
        """The weight of each tree in the ensemble's prediction."""
        weights = list(self.ensemble.treeWeights)
        return weights if self.kind == "boosted" else [1 / len(weights)] * len(weights)

    def with_vectors(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", self.features.vector(FEATURES_COLUMN))

    def score(
        self, rows: DataFrame, output: str = "prediction", leaves: str = ""
    ) -> DataFrame:
        """Add the prediction and, if `leaves` names a column, the leaf index for each tree."""
        params = {self.ensemble.predictionCol: output, self.ensemble.leafCol: leaves}
        return self.ensemble.transform(self.with_vectors(rows), params).drop(
            FEATURES_COLUMN
        )

    def save(self, store: TableStore) -> dict[str, Any]:
        """Write the ensemble to the store's directory and return JSON-serialisable metadata."""
        name = store.fresh_name("models")
        self.ensemble.save(store.path(name))
        return {"kind": self.kind, "features": asdict(self.features), "path": name}


class TreeTrainer:
    """Trains tree ensembles on the training set of a materialized table.

    Indexed columns, such as the carrier, are unordered categoricals regardless of cardinality.
    """

    def __init__(self, table: ModellingTable) -> None:
        self._table = table
        settings = table.settings
        self._categorical = list(table.indexes)
        if settings.detect_categories:
            unindexed = [
                name for name in settings.target.features if name not in table.indexes
            ]
            self._categorical += detect_categories(
                table.train, unindexed, settings.max_categories
            )
        distinct_values = F.array(
            *(F.collect_set(quoted(name)) for name in self._categorical)
        )
        fold_stats = (
            table.train.groupBy("fold").agg(F.count("*"), distinct_values).collect()
        )
        self._fold_rows = {fold: count for fold, count, _ in fold_stats}
        self._fold_values = {fold: value_sets for fold, _, value_sets in fold_stats}
        self._sort_columns: list[str] = []
        self._lock = Lock()

    @property
    def folds(self) -> list[int]:
        """The IDs of the non-empty folds."""
        return sorted(self._fold_rows)

    @property
    def train_rows(self) -> int:
        return sum(self._fold_rows.values())

    def forest(
        self, max_depth: int | None = None, without_fold: int | None = None
    ) -> TreeModel:
        """Train a forest on bootstrap samples, with a random third of the features per split."""
        settings = self._table.settings
        estimator = RandomForestRegressor(
            numTrees=settings.forest_trees,
            maxDepth=settings.max_depth if max_depth is None else max_depth,
            featureSubsetStrategy="onethird",
            bootstrap=True,
        )
        return self._grow(estimator, without_fold)

    def boosted(self) -> TreeModel:
        """Train gradient-boosted trees on all training rows and features."""
        settings = self._table.settings
        estimator = GBTRegressor(
            maxIter=settings.boosted_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.step_size,
            lossType="squared",
            featureSubsetStrategy="all",
        )
        return self._grow(estimator)

    def _features(self, folds: list[int]) -> TreeFeatures:
        """Build the feature encoding from the categories present in the given folds.

        MLlib caps the number of bins at the row count, so if every row has a distinct category,
        unseen values share the last category.
        """
        table = self._table
        row_count = sum(self._fold_rows[fold] for fold in folds)
        if not row_count:
            raise ValueError("there are no training rows")
        categories = {
            name: sorted(
                {value for fold in folds for value in self._fold_values[fold][index]}
            )
            for index, name in enumerate(self._categorical)
        }
        use_one_hot = table.settings.tree_carrier_indicators
        n_indicators = (
            table.indicator_widths[CARRIER_INDEX_COLUMN] if use_one_hot else 0
        )
        features = table.settings.target.features
        return TreeFeatures(
            features, categories, n_indicators, list(table.indexes), row_count
        )

    def _grow(
        self,
        estimator: RandomForestRegressor | GBTRegressor,
        without_fold: int | None = None,
    ) -> TreeModel:
        settings = self._table.settings
        folds = [fold for fold in self.folds if fold != without_fold]
        features = self._features(folds)
        bin_counts = (
            features.unknown_position(name) + 1 for name in features.categories
        )
        estimator.setParams(
            labelCol=LABEL_COLUMN,
            featuresCol=FEATURES_COLUMN,
            maxBins=max([settings.max_bins, *bin_counts]),
            seed=settings.seed,
        )
        rows = self._table.train.filter(F.col("fold").isin(folds))
        rows = rows.select(*map(quoted, settings.target.columns))
        rows = self._spread(
            rows, sum(self._fold_rows[fold] for fold in folds), features
        )
        label = F.col(quoted(settings.label)).alias(LABEL_COLUMN)
        train_df = rows.select(label, features.vector(FEATURES_COLUMN))
        return TreeModel(features, estimator.fit(train_df))

    def _spread(
        self, rows: DataFrame, row_count: int, features: TreeFeatures
    ) -> DataFrame:
        """Repartition as needed to use the available cores and keep partition sizes bounded."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_ints = len(features.names) + self._table.settings.forest_trees
        max_rows = math.ceil(
            _MAX_BYTES_PER_TASK / (_ROW_OVERHEAD_BYTES + _INTEGER_BYTES * n_ints)
        )
        if row_count > max_rows and _max_partition_rows(rows) > max_rows:
            repartitioned_df = rows.repartition(
                cores * math.ceil(row_count / (cores * max_rows))
            )
            # Seeded sampling depends on row order, which is nondeterministic after a shuffle.
            return self._alike_together(repartitioned_df)
        n_tasks = min(cores, self.train_rows // _MIN_ROWS_PER_TASK)
        return (
            rows.repartition(n_tasks) if rows.rdd.getNumPartitions() < n_tasks else rows
        )

    def _alike_together(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions by all columns, starting with the most likely split features.

        Adjacent rows then follow the same decision paths, which speeds up traversal on the CPU.
        """
        with self._lock:
            self._sort_columns = self._sort_columns or _rank_features_by_correlation(
                self._table
            )
        sort_cols = [*self._sort_columns, self._table.settings.label]
        return rows.sortWithinPartitions(*map(quoted, sort_cols))


def _rank_features_by_correlation(table: ModellingTable) -> list[str]:
    """Return the features in descending order of absolute correlation with the training label."""
    label = quoted(table.settings.label)
    features = table.settings.target.features

    def abs_correlation(name: str) -> Column:
        stddev_product = F.stddev_pop(name) * F.stddev_pop(label)
        correlation = F.try_divide(F.covar_pop(name, label), stddev_product)
        # Round so that floating-point summation order does not affect tie-breaking.
        return F.round(F.abs(F.zeroifnull(F.nanvl(correlation, F.lit(0.0)))), 3)

    correlations = table.train.agg(
        *(abs_correlation(quoted(name)) for name in features)
    ).first()
    return sorted(
        features, key=dict(zip(features, correlations, strict=True)).get, reverse=True
    )


def _max_partition_rows(rows: DataFrame) -> int:
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count")).first()[0]
