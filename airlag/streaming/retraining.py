"""Retrain as labelled flights accumulate, and promote challengers that outperform the live model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.metrics import prediction_error, rmse
from airlag.models.deployed import LIVE_MODEL, DeployedModel, load_live_model
from airlag.models.training import (
    LINEAR,
    MODEL_NAMES,
    select_best_model,
    compute_model_rmse,
    train_models,
)
from airlag.operators.modelling import (
    ModellingTable,
    prepare_labelled_inputs,
    build_table_from_inputs,
)
from airlag.settings import STANDARD, Settings
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize
from airlag.sources.store import TableStore
from airlag.streaming.job import StreamJob
from airlag.streaming.labels import (
    LIVE_FLIGHTS,
    get_departed_flights,
    merge_messages,
    union_feeds,
)

CONTESTS, HISTORY = "contests", "history"

_EVALUATION_SCHEMA = (
    "generation int, model string, role string, train_rows bigint, holdout_rows bigint,"
    " holdout_rmse double, goes_live boolean"
)


@dataclass(frozen=True)
class PromotionPolicy:
    """Thresholds for retraining and for promoting a challenger.

    Attributes:
        min_new_labels: Minimum number of new or revised labels required to retrain.
        min_growth: The same minimum as a fraction of the last run's rows, including history.
        min_holdout_rows: Minimum number of live flights in the holdout set required to promote.
        min_improvement: Relative reduction in the live model's error that a challenger must exceed.
    """

    min_new_labels: int = 100
    min_growth: float = 0.1
    min_holdout_rows: int = 30
    min_improvement: float = 0.001

    def is_due(self, new_labels: int, trained_rows: int) -> bool:
        return new_labels >= max(self.min_new_labels, self.min_growth * trained_rows)

    def promotes(
        self, challenger_error: float, live_error: float, holdout_rows: int
    ) -> bool:
        if holdout_rows < max(self.min_holdout_rows, 1):
            return False
        return challenger_error < live_error * (1 - self.min_improvement)


def retrain_and_promote(
    departures: DataFrame,
    arrivals: DataFrame,
    history: DataFrame,
    airports: DataFrame,
    folder: str,
    settings: Settings = STANDARD,
    policy: PromotionPolicy = PromotionPolicy(),
) -> StreamJob:
    """Retrain as labels arrive and promote the best model for live flights according to `policy`.

    If the store has no live model, it is initialized with a linear model (the fastest to fit)
    trained on the history. Each later generation trains all three models on the history and the
    labelled live flights, then compares them with the live model on held-out live flights. The
    split is keyed on `flight_id`, so no generation has trained on the holdout set. Each evaluation
    is logged in the same commit that updates the model loaded by
    `airlag.jobs.scoring.score_with_live_model`.

    The history is prepared once and saved in the store. A label counts as new only if it differs
    from the stored one, so duplicate messages do not trigger retraining.
    """

    def prepare_inputs(flights: DataFrame) -> DataFrame:
        return prepare_labelled_inputs(flights, settings).withColumn(
            "judged", F.lit(True)
        )

    def get_labels(live_flights: DataFrame) -> DataFrame:
        return (
            get_departed_flights(live_flights)
            .select("flight_id", settings.label)
            .dropna()
        )

    def train_and_evaluate(
        store: TableStore, inputs_df: DataFrame, model_names: Sequence[str]
    ) -> None:
        _evaluate_challengers(
            store,
            build_table_from_inputs(inputs_df, airports, settings),
            model_names,
            policy,
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        if HISTORY not in store:
            historical_inputs = store.overwrite(HISTORY, prepare_inputs(history))
            store.notes.update(new_labels=0, trained_rows=historical_inputs.count())
        if LIVE_MODEL not in store.notes:
            train_and_evaluate(store, store.read(HISTORY), [LINEAR])
        before, after = merge_messages(store, batch_df)
        store.notes["new_labels"] += (
            get_labels(after).subtract(get_labels(before)).count()
        )
        if policy.is_due(store.notes["new_labels"], store.notes["trained_rows"]):
            historical_inputs = store.read(HISTORY).withColumn("judged", F.lit(False))
            live_inputs = materialize(
                prepare_inputs(get_departed_flights(store.read(LIVE_FLIGHTS)))
            )
            train_and_evaluate(
                store, historical_inputs.unionByName(live_inputs), MODEL_NAMES
            )

    return StreamJob(union_feeds(departures, arrivals), folder, process_batch)


def _evaluate_challengers(
    store: TableStore,
    table: ModellingTable,
    model_names: Sequence[str],
    policy: PromotionPolicy,
) -> None:
    """Train challengers, compare them with the live model, apply `policy` and log the results."""
    label = table.settings.label
    holdout = table.test.filter("judged")
    count_exprs = (
        "count(*)",
        "count(fold)",
        "count_if(judged AND split_name = 'test')",
    )
    total_rows, train_rows, holdout_rows = table.rows.selectExpr(*count_exprs).first()
    challengers = train_models(table, model_names)
    rmse_by_model = compute_model_rmse(holdout, challengers, label)
    best_name = select_best_model(rmse_by_model)

    generation = store.notes.get("generation", -1) + 1
    should_promote, log_rows = True, []
    if LIVE_MODEL in store.notes:
        live_model = load_live_model(store)
        live_error = (
            live_model.score_prepared(holdout)
            .agg(rmse(prediction_error(label=label)))
            .first()[0]
        )
        should_promote = policy.promotes(
            rmse_by_model[best_name], live_error, holdout_rows
        )
        log_rows = [
            (
                generation,
                live_model.name,
                "incumbent",
                None,
                holdout_rows,
                live_error,
                not should_promote,
            )
        ]
    log_rows += [
        (
            generation,
            name,
            "challenger",
            train_rows,
            holdout_rows,
            error,
            should_promote and name == best_name,
        )
        for name, error in rmse_by_model.items()
    ]
    if should_promote:
        promoted_model = DeployedModel(
            best_name, challengers[best_name], table.carriers, table.settings
        )
        store.notes[LIVE_MODEL] = promoted_model.save(store)
    store.notes.update(generation=generation, new_labels=0, trained_rows=total_rows)
    store.append(
        CONTESTS, create_local_dataframe(store.spark, log_rows, _EVALUATION_SCHEMA)
    )
