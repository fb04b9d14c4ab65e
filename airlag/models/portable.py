"""Export trained models as Spark ML pipelines of built-in stages that load without this library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler

from airlag.columns import CARRIER_INDEX_COLUMN
from airlag.models.linear import LinearModel
from airlag.models.training import Model
from airlag.models.trees import FEATURES_COLUMN


def as_pipeline(model: Model, carriers: Sequence[str]) -> PipelineModel:
    """Build a pipeline that adds only a `prediction` column and handles unseen categories.

    The input needs `uniquecarrier`, numeric `month` and `dayofweek`, and the continuous features.
    """

    def select(*columns: str) -> SQLTransformer:
        return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")

    indexer = StringIndexerModel.from_labels(
        list(carriers), "uniquecarrier", CARRIER_INDEX_COLUMN, handleInvalid="keep"
    )
    if isinstance(model, LinearModel):
        prediction = f"{model.prediction_sql()} AS prediction"
        return PipelineModel(
            [indexer, select(f"* EXCEPT ({CARRIER_INDEX_COLUMN})", prediction)]
        )

    features = model.features
    feature_exprs = [
        *map(features.recoded_sql, features.columns),
        *(
            f"double({CARRIER_INDEX_COLUMN} = {i})"
            for i in range(features.carrier_indicators)
        ),
    ]
    slot_cols = [f"_slot{slot}" for slot in range(len(feature_exprs))]
    return PipelineModel(
        [
            indexer,
            select(
                "*",
                *(f"{expr} AS {slot}" for expr, slot in zip(feature_exprs, slot_cols)),
            ),
            VectorAssembler(inputCols=slot_cols, outputCol=FEATURES_COLUMN),
            model.ensemble,
            select(
                f"* EXCEPT ({', '.join([CARRIER_INDEX_COLUMN, FEATURES_COLUMN, *slot_cols])})"
            ),
        ]
    )
