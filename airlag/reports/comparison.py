"""Comparison of the three models on the test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.constants import typed_literal
from airlag.functions.metrics import prediction_error, rmse
from airlag.models.linear import LinearModel, linear_features
from airlag.models.training import (
    Baselines,
    Model,
    baselines,
    compute_model_rmse,
    add_model_predictions,
    train_models,
)
from airlag.operators.modelling import ModellingTable
from airlag.reports.profiles import approx_quantiles
from airlag.sources.local import create_local_dataframe

BASELINE = "baseline_stddev"
SUMMARY_COLUMNS = ("model", "rmse", "reg_param", "train_rows", "test_rows")


@dataclass(frozen=True)
class Comparison:
    """Models trained on the same split, with their test RMSE and baseline metrics."""

    table: ModellingTable
    models: Mapping[str, Model]
    errors: Mapping[str, float | None]
    baselines: Baselines

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with one row for the baseline and one per model."""
        stats = self.baselines
        shared_values = (
            stats.train_rows + stats.test_rows,
            stats.train_rows,
            stats.test_rows,
            stats.naive_rmse,
        )
        rows = [(BASELINE, stats.stddev, None, None, *shared_values)]
        for name, model in self.models.items():
            if isinstance(model, LinearModel):
                model_details = model.penalty, len(linear_features(self.table).slots)
            else:
                model_details = None, len(model.features.names)
            rows.append((name, self.errors[name], *model_details, *shared_values))
        schema = (
            "model string, rmse double, reg_param double, feature_count int,"
            " modelling_rows bigint, train_rows bigint, test_rows bigint, naive_rmse double"
        )
        return create_local_dataframe(self.table.spark, rows, schema)

    def to_text(self) -> str:
        stats = self.baselines
        lines = [
            f"Error in {self.table.settings.label}, in minutes"
            f" ({stats.train_rows:,} training and {stats.test_rows:,} test rows)"
        ]
        for name, value in {BASELINE: stats.stddev, **self.errors}.items():
            line = (
                f"  {name:<18} {'none' if value is None else format(value, '.4f'):>10}"
            )
            if isinstance(self.models.get(name), LinearModel):
                line += f"  at penalty {self.models[name].penalty:g}"
            lines.append(line)
        return "\n".join(lines)


def compare_models(table: ModellingTable) -> Comparison:
    """Train all three models on a materialized table and evaluate them on its test set."""
    models = train_models(table)
    rmse_by_model = compute_model_rmse(table.test, models, table.settings.label)
    return Comparison(table, models, rmse_by_model, baselines(table))


def compute_errors_by_carrier(
    df: DataFrame, models: Mapping[str, Model], label: str
) -> DataFrame:
    """Compute errors per model and carrier, and rank the models by RMSE within each carrier."""
    scored_df = add_model_predictions(df, models).unpivot(
        ["uniquecarrier", label], list(models), "model", "prediction"
    )
    metrics_df = scored_df.groupBy("model", "uniquecarrier").agg(
        F.count("*").alias("test_rows"),
        F.avg(label).alias("mean_delay"),
        rmse(prediction_error(label=label)).alias("rmse"),
        F.avg(prediction_error(label=label)).alias("bias"),
    )
    rank_window = Window.partitionBy("uniquecarrier").orderBy("rmse", "model")
    return metrics_df.withColumn("model_rank", F.row_number().over(rank_window))


def compute_partial_dependence(
    df: DataFrame,
    models: Mapping[str, Model],
    features: Sequence[str] = ("depdelay", "taxiout"),
    probabilities: Sequence[float] = (0.01, 0.5, 0.9, 0.99, 1.0),
) -> DataFrame:
    """Compute each model's partial dependence on `features` at the given quantiles.

    Each point is the mean prediction with one feature fixed at a quantile in all rows. This shows
    where the tree models' predictions plateau on long-tailed features.
    """
    quantiles = df.agg(
        *(approx_quantiles(name, probabilities) for name in features)
    ).first()
    grid = [
        {"feature": name, "value": value}
        for name, values in zip(features, quantiles, strict=True)
        for value in sorted(set(values or ()))
    ]
    grid_points = F.inline(
        typed_literal(grid, "array<struct<feature: string, value: double>>")
    )
    expanded_df = df.select("*", grid_points).withColumns(
        {name: F.expr(f"if(feature = '{name}', value, {name})") for name in features}
    )
    means_df = (
        add_model_predictions(expanded_df, models)
        .groupBy("feature", "value")
        .agg(*(F.avg(name).alias(name) for name in models))
    )
    curves_df = means_df.unpivot(
        ["feature", "value"], list(models), "model", "mean_prediction"
    )
    return curves_df.select("model", "feature", "value", "mean_prediction")
