"""Configuration for data preparation, the train/test split and model training."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from airlag.columns import Target
from airlag.functions.schedule import TIME_PARSERS


@dataclass(frozen=True)
class Settings:
    """Settings for a training run. The defaults match the standard model comparison.

    Attributes:
        label: Column to predict; see `airlag.columns.Target`.
        numeric: Numeric features of a custom table, used instead of the flight features.
        categories: Categorical features of a custom table, of any sortable type.
        clock: Parsing mode for scheduled times, ``hhmm`` or ``lenient``.
        seed: Random seed for the train/test split and the tree models.
        train_percent: Percentage of flights used for training; the rest is held out.
        folds: Number of cross-validation folds within the training set.
        penalties: Candidate regularization strengths for the linear model.
        mix: Elastic net mixing parameter (L1 ratio), from 0 (ridge) to 1 (lasso).
        max_iterations: Maximum number of iterations for a linear fit.
        max_categories: Tree features with at most this many distinct training values are
            treated as categorical.
        max_bins: Bins per tree feature; increased if the number of carriers requires it.
        max_depth: Maximum depth of each tree.
        forest_trees: Number of trees in the random forest.
        boosted_trees: Number of trees in the boosted model.
        step_size: Learning rate, applied as the weight of every boosted tree after the first.
        detect_categories: If false, trees treat only the carrier as categorical.
        tree_carrier_indicators: If true, trees also use one-hot encoded carrier features.
    """

    label: str = "arrdelay"
    numeric: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    clock: str = "hhmm"
    seed: int = 42
    train_percent: int = 70
    folds: int = 3
    penalties: tuple[float, ...] = (0.1, 1.0, 10.0)
    mix: float = 1.0
    max_iterations: int = 100
    max_categories: int = 15
    max_bins: int = 32
    max_depth: int = 5
    forest_trees: int = 20
    boosted_trees: int = 10
    step_size: float = 0.1
    detect_categories: bool = True
    tree_carrier_indicators: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "numeric", tuple(self.numeric))
        object.__setattr__(self, "categories", tuple(self.categories))
        Target(self.label, self.numeric, self.categories)
        object.__setattr__(
            self, "penalties", tuple(float(value) for value in self.penalties)
        )
        if self.clock not in TIME_PARSERS:
            raise ValueError(
                f"clock must be one of {tuple(TIME_PARSERS)}, not {self.clock!r}"
            )
        if not 0 < self.train_percent <= 100:
            raise ValueError("train_percent must be between 1 and 100")
        if self.folds < 2:
            raise ValueError("validation needs at least two folds")
        if not self.penalties or min(self.penalties) < 0:
            raise ValueError("penalties must hold at least one value, and none below 0")
        if not 0 <= self.mix <= 1:
            raise ValueError("mix must be between 0 (ridge) and 1 (lasso)")

    @property
    def target(self) -> Target:
        return Target(self.label, self.numeric, self.categories)

    def to_dict(self) -> dict[str, Any]:
        """Return a JSON-serializable dict; ``Settings(**data)`` restores the settings."""
        return asdict(self)


STANDARD = Settings()

# Reproduces models that were trained with lenient time parsing and the wider tree feature set.
LEGACY = Settings(
    clock="lenient", detect_categories=False, tree_carrier_indicators=True
)
