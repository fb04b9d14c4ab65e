"""A model bundled with everything needed to score raw flights, except the airports table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.models.training import Model, load_model
from airlag.operators.carriers import carrier_index_from_codes, join_carrier_index
from airlag.operators.preparation import get_scorable_flights
from airlag.settings import Settings
from airlag.sources.store import NotStoredError, TableStore

# Key in `TableStore.notes` for the metadata of the model used for scoring.
LIVE_MODEL = "live_model"


@dataclass(frozen=True)
class DeployedModel:
    """A trained model with the carrier index and settings used to train it."""

    name: str
    model: Model
    carriers: Sequence[str]
    settings: Settings

    def score(self, flights: DataFrame, airports: DataFrame) -> DataFrame:
        """Apply the training-time preprocessing to raw flights, then call `score_prepared`."""
        df = get_scorable_flights(
            flights, airports, self.settings.target, self.settings.clock
        )
        return self.score_prepared(df)

    def score_prepared(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and `known_carrier`. A new carrier is scored as an unseen category."""
        index = carrier_index_from_codes(df.sparkSession, self.carriers)
        index_col = F.col("uniquecarrierint")
        indexed_df = join_carrier_index(
            df.drop("uniquecarrierint"), index, "left"
        ).withColumns(
            {
                "known_carrier": index_col.isNotNull(),
                "uniquecarrierint": F.coalesce(
                    index_col, F.lit(float(len(self.carriers)))
                ),
            }
        )
        return self.model.score(indexed_df)

    def save(self, store: TableStore) -> dict[str, Any]:
        """Write the model files and return the metadata to commit to the store's `notes`."""
        return {
            "name": self.name,
            "model": self.model.save(store),
            "carriers": list(self.carriers),
            "settings": self.settings.to_dict(),
        }


def load_live_model(store: TableStore) -> DeployedModel:
    """Load the model described by the store's `LIVE_MODEL` metadata."""
    if LIVE_MODEL not in store.notes:
        raise NotStoredError(f"{store.folder} holds no live model")
    metadata = store.notes[LIVE_MODEL]
    model = load_model(store, metadata["model"])
    settings = Settings(**metadata["settings"])
    return DeployedModel(metadata["name"], model, tuple(metadata["carriers"]), settings)
