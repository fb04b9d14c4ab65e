"""Model comparison with per-stage checkpoints, so an interrupted run can be resumed."""

from __future__ import annotations

from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from airlag.columns import CARRIER_INDEX_COLUMN
from airlag.concurrency import run_concurrently
from airlag.models.training import (
    MODEL_NAMES,
    Model,
    Trainer,
    load_model,
    compute_model_rmse,
)
from airlag.operators.modelling import ModellingTable, materialize_modelling_table
from airlag.reports.profiles import compute_label_stddev
from airlag.settings import STANDARD, Settings
from airlag.sources.local import create_local_dataframe
from airlag.sources.store import TableStore

PREPARATION_STAGE = "modelling_table"
STAGES = (PREPARATION_STAGE, *MODEL_NAMES)


class SettingsMismatchError(ValueError):
    """Raised when the folder contains stages created with different settings."""


class ResumableComparison:
    """A model comparison that reuses the completed stages stored in a folder by earlier runs.

    A stage is complete once its metadata is committed, which happens after all its files are
    written. No metadata references the files of a partially written stage, so that stage is rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = STANDARD
    ) -> None:
        self._store = TableStore(spark, folder)
        self._settings = settings
        self._committing = Lock()
        stored_settings = Settings(
            **self._store.notes.get("settings", settings.to_dict())
        )
        if mismatched := dict(
            stored_settings.to_dict().items() - settings.to_dict().items()
        ):
            raise SettingsMismatchError(
                f"the stages in {folder} were made with {mismatched}"
            )

    @property
    def is_prepared(self) -> bool:
        """Whether the modelling table is stored."""
        return PREPARATION_STAGE in self._store.notes

    def run(
        self,
        flights: DataFrame | None = None,
        airports: DataFrame | None = None,
        stop_after: str = STAGES[-1],
    ) -> DataFrame:
        """Run pending stages through `stop_after` and return each stage's row count and RMSE.

        The raw tables are required only until the modelling table is stored. The preparation stage
        reports the baseline RMSE over all rows; model stages report RMSE on the test set.
        """
        stages = STAGES[: STAGES.index(stop_after) + 1]
        pending = [stage for stage in stages if stage not in self._store.notes]
        if not self.is_prepared:
            if flights is None or airports is None:
                raise ValueError(
                    "flights and airports are needed to build the modelling table"
                )
            self._prepare(flights, airports)
        self._train([stage for stage in pending if stage != PREPARATION_STAGE])

        metadata = self._store.notes
        rows = [
            (
                stage,
                stage not in pending,
                metadata[stage]["row_count"],
                metadata[stage]["rmse"],
            )
            for stage in stages
        ]
        schema = "stage string, reused boolean, row_count bigint, rmse double"
        return create_local_dataframe(self._store.spark, rows, schema)

    def model(self, name: str) -> Model:
        """Load the model saved by a completed stage."""
        return load_model(self._store, self._store.notes[name]["model"])

    def _prepare(self, flights: DataFrame, airports: DataFrame) -> None:
        table = materialize_modelling_table(flights, airports, self._settings)
        self._store.overwrite("carrier_index", table.indexes[CARRIER_INDEX_COLUMN])
        modelling_df = table.rows.select(
            *self._settings.target.columns, "split_name", "fold"
        )
        stored_df = self._store.overwrite(PREPARATION_STAGE, modelling_df)
        label_stats = compute_label_stddev(stored_df, self._settings.label).first()
        self._finish(
            PREPARATION_STAGE,
            row_count=label_stats.row_count,
            rmse=label_stats.baseline,
        )

    def _train(self, model_names: list[str]) -> None:
        if not model_names:
            return
        store = self._store
        modelling_df = store.read(PREPARATION_STAGE)
        index = store.read("carrier_index")
        table = ModellingTable(
            modelling_df, {CARRIER_INDEX_COLUMN: index}, self._settings
        )
        trainer = Trainer(table)
        test_row_count = table.test.count()

        def train_and_commit(name: str) -> None:
            model = trainer.train(name)
            test_rmse = compute_model_rmse(
                table.test, {name: model}, self._settings.label
            )[name]
            self._finish(
                name, row_count=test_row_count, rmse=test_rmse, model=model.save(store)
            )

        run_concurrently(store.spark, train_and_commit, model_names)

    def _finish(self, stage: str, **result: Any) -> None:
        with self._committing:
            self._store.commit(settings=self._settings.to_dict(), **{stage: result})
