"""Score with linear models stored as rows of (model_name, term, category, weight).

A prediction is the sum of weight * term value over a model's rows. `intercept` evaluates to 1 and
a continuous feature to its column value. `month`, `dayofweek` and `uniquecarrier` evaluate to 1
when the flight matches the row's category. Any other term evaluates to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.columns import CONTINUOUS_FEATURES
from airlag.functions.constants import typed_literal
from airlag.functions.values import parse_double
from airlag.models.linear import LinearModel
from airlag.operators.joins import fits_broadcast, join_lookup
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize
from airlag.sources.tables import SCHEMAS

_SCALAR_TERMS = ("intercept", *CONTINUOUS_FEATURES)
_CATEGORY_TERMS = ("month", "dayofweek", "uniquecarrier")
_MODELS_SCHEMA = "array<struct<model_name: string, position: int, {}>>".format(
    ", ".join(f"{term}: double" for term in _SCALAR_TERMS)
)


def read_weight_table(weights: DataFrame) -> WeightTable:
    """Build a `WeightTable` that can be reused to score multiple DataFrames."""
    sums = (
        F.expr(f"sum(if(term = '{term}', weight, 0)) AS {term}")
        for term in _SCALAR_TERMS
    )
    models = sorted(weights.groupBy("model_name").agg(*sums).collect())
    model_records = [
        row.asDict() | {"position": position} for position, row in enumerate(models)
    ]

    category_exprs = (
        parse_double("category"),
        parse_double("category"),
        F.col("category"),
    )
    category_cols = (
        F.when(F.col("term") == term, expr).alias(term)
        for term, expr in zip(_CATEGORY_TERMS, category_exprs)
    )
    weights_by_category = (
        weights.groupBy("model_name", *category_cols)
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_CATEGORY_TERMS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("model_name", "weight"))).alias(
                "weights"
            )
        )
    )
    names = typed_literal([row.model_name for row in models], "array<string>")
    weight_array = F.transform(
        names, lambda name: F.coalesce(F.col("weights")[name], F.lit(0.0))
    )
    effects = materialize(weights_by_category.withColumn("weights", weight_array))
    if can_broadcast := fits_broadcast(effects):
        effects = weights.sparkSession.createDataFrame(effects.toArrow())
    return WeightTable(
        typed_literal(model_records, _MODELS_SCHEMA), effects, can_broadcast
    )


def model_to_weight_rows(
    spark: SparkSession, name: str, model: LinearModel, carriers: Sequence[str]
) -> DataFrame:
    """Convert a trained model to weight table rows, omitting features with zero weight."""
    rows = [(name, "intercept", None, model.intercept)]
    rows += [
        (name, term, None, weight) for term, weight in model.weights.items() if weight
    ]
    for term, effects in model.effects.items():
        for value, weight in effects:
            if term == "uniquecarrierint":
                rows.append((name, "uniquecarrier", carriers[int(value)], weight))
            else:
                rows.append((name, term, str(int(value)), weight))
    return create_local_dataframe(spark, rows, SCHEMAS["model_weights"])


@dataclass(frozen=True)
class WeightTable:
    """Scores rows that have the continuous features, `month`, `dayofweek` and `uniquecarrier`.

    A lookup join on each of the three categorical columns adds an array of per-model effects. Each
    row is then scored against the `models` array. This avoids shuffling the flights regardless of
    the number of models, unless the effects are too large to broadcast.
    """

    models: Column
    effects: DataFrame
    effects_are_small: bool

    def score(self, df: DataFrame, keep_all: bool = False) -> DataFrame:
        """Return one row per input row and model, with `model_name` and `prediction`.

        If `keep_all` is set and there are no models, return each input row once with nulls.
        """
        explode = F.explode_outer if keep_all else F.explode
        exploded_df = self._with_effects(df).withColumn("_model", explode(self.models))
        prediction = _prediction("_model", "prediction")
        return exploded_df.select(*df.columns, "_model.model_name", prediction)

    def score_pairs(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and model pair a < b, with both names and predictions."""
        later_models = F.slice(
            self.models, F.col("_a.position") + 2, F.array_size(self.models)
        )
        exploded_df = self._with_effects(df).withColumn("_a", F.explode(self.models))
        return exploded_df.withColumn("_b", F.explode(later_models)).select(
            *df.columns,
            F.expr("_a.model_name AS model_a"),
            _prediction("_a", "prediction_a"),
            F.expr("_b.model_name AS model_b"),
            _prediction("_b", "prediction_b"),
        )

    def _with_effects(self, df: DataFrame) -> DataFrame:
        for term in _CATEGORY_TERMS:
            effects = self.effects.selectExpr(term, f"weights AS _{term}").dropna(
                subset=[term]
            )
            df = join_lookup(df, effects, [term], "left", self.effects_are_small)
        return df


def _prediction(model: str, alias: str) -> Column:
    products = (f"{model}.{name} * {name}" for name in CONTINUOUS_FEATURES)
    effects = (
        f"coalesce(get(_{term}, {model}.position), 0)" for term in _CATEGORY_TERMS
    )
    return F.expr(
        f"{' + '.join([f'{model}.intercept', *products, *effects])} AS {alias}"
    )
