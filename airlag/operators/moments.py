"""Compute per-group means and covariances of all model inputs in a single aggregation.

These are sufficient statistics for fitting a least squares model and computing its squared error,
and they can be merged across disjoint groups. Any number of penalties, folds, years or feature
sets can therefore share one pass over the flights.

The indicators of one column are mutually exclusive, so their covariances can be derived from their
means. They are not stored for the last categorical column, which keeps the result size linear in
that column's cardinality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.constants import typed_literal
from airlag.functions.values import quoted
from airlag.operators.encoding import indicator_slot_sql

# A variance below this fraction of the squared mean suffers from catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-6
_DOUBLE_RESOLUTION = 1e-15


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and scatter matrix (summed products of deviations from the means).

    `scatter` has a column for every variable, but no rows for the last column's indicators.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta[: len(self.scatter)], delta) * (
            self.count * other.count / count
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    @cached_property
    def covariance(self) -> np.ndarray:
        """Population covariances."""
        return self.scatter / self.count

    @cached_property
    def stddev(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant variable."""
        proportions = self.mean[len(self.scatter) :]
        std = np.sqrt(
            np.append(np.diag(self.covariance), proportions * (1 - proportions)).clip(0)
        )
        return np.where(std > _DOUBLE_RESOLUTION * np.abs(self.mean), std, 0.0)

    def variance_of(self, weights: np.ndarray) -> float:
        """Return the population variance of a weighted sum of the variables."""
        num_rows = len(self.scatter)
        effects = weights[num_rows:]
        proportions = self.mean[num_rows:]
        covariance_term = (
            weights[:num_rows]
            @ self.covariance
            @ np.append(weights[:num_rows], 2 * effects)
        )
        return max(
            float(
                covariance_term
                + proportions @ effects**2
                - (proportions @ effects) ** 2
            ),
            0.0,
        )

    def to_dict(self) -> dict[str, Any]:
        return {
            "count": self.count,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Moments:
        return cls(data["count"], np.array(data["mean"]), np.array(data["scatter"]))


EMPTY_MOMENTS = Moments(0, np.zeros(0), np.zeros((0, 0)))


def merge_moments(parts: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return sum(parts, EMPTY_MOMENTS)


def compute_grouped_moments(
    df: DataFrame,
    group_key: Column,
    numeric_columns: Sequence[str],
    indicator_widths: Mapping[str, int] | None = None,
) -> Mapping[int, Moments]:
    """Compute moments per `group_key`, which must be a non-null, low-cardinality integer.

    The variables are `numeric_columns`, followed by the one-hot slots of each column in
    `indicator_widths`. The amount of data collected to the driver depends on the number of groups
    and variables, not on the number of rows.
    """
    widths = dict(indicator_widths or {})
    value_columns = [f"x{position}" for position in range(len(numeric_columns))]
    slots = {f"slot{position}": width for position, width in enumerate(widths.values())}
    inputs = df.select(
        group_key.alias("cell"),
        *(F.col(quoted(name)) for name in numeric_columns),
        *(F.expr(indicator_slot_sql(*entry)) for entry in widths.items()),
    ).toDF("cell", *value_columns, *slots)
    group_moments = _LazyCellMoments(_aggregate(inputs, value_columns, slots), slots)
    if all(
        _is_numerically_stable(moments, len(value_columns))
        for moments in group_moments.values()
    ):
        return group_moments

    # A variance is too small relative to its mean. Centre each group and aggregate again.
    group_means = {
        key: moments.mean[: len(value_columns)].tolist()
        for key, moments in group_moments.items()
    }
    group_mean = typed_literal(group_means, "map<string, array<double>>")[
        F.col("cell").cast("string")
    ]
    centred = inputs.withColumns(
        {
            name: F.col(name) - group_mean[position]
            for position, name in enumerate(value_columns)
        }
    )
    return _LazyCellMoments(
        _aggregate(centred, value_columns, slots), slots, group_means
    )


def compute_moments(df: DataFrame, numeric_columns: Sequence[str]) -> Moments:
    """Compute the moments of `numeric_columns` over all rows."""
    return merge_moments(
        compute_grouped_moments(df, F.lit(0), numeric_columns).values()
    )


def _is_numerically_stable(moments: Moments, numeric_count: int) -> bool:
    variance = np.diag(moments.covariance)[:numeric_count]
    min_variance = _MIN_VARIANCE_RATIO * moments.mean[:numeric_count] ** 2
    return moments.count == 1 or bool(np.all(variance >= min_variance))


def _aggregate(
    inputs: DataFrame, value_columns: Sequence[str], slots: Mapping[str, int]
) -> pa.Table:
    """Sum the values and their products by group key and each pair of categorical columns.

    The product of an indicator and a value sums to that value's total within the category, and the
    product of two indicators sums to a count, so there is no need to build one-hot vectors.
    """
    groupings = list(combinations(slots, 2)) or [tuple(slots)]
    sums = ", ".join(f"sum({name})" for name in value_columns)
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(value_columns, 2)
    )
    in_first_grouping = " AND ".join(
        ["true", *(f"{slot} IS NOT NULL" for slot in groupings[0])]
    )
    return (
        inputs.groupingSets(
            [["cell", *grouping] for grouping in groupings], "cell", *slots
        )
        .agg(
            F.expr("count(*) AS count"),
            F.expr(f"array({sums}) AS sums"),
            F.expr(f"array({products}) AS products"),
        )
        .withColumn("products", F.expr(f"if({in_first_grouping}, products, NULL)"))
        .toArrow()
    )


class _LazyCellMoments(Mapping[int, Moments]):
    """A mapping that stores sparse totals and builds the moments of a group (cell) on access."""

    def __init__(
        self,
        totals: pa.Table,
        slots: Mapping[str, int],
        centres: Mapping[int, Sequence[float]] | None = None,
    ) -> None:
        totals = totals.sort_by("cell")
        runs = np.unique(
            totals["cell"].to_numpy(), return_index=True, return_counts=True
        )
        self._totals = {
            int(key): totals.slice(offset, count) for key, offset, count in zip(*runs)
        }
        self._slots, self._centres = slots, centres or {}

    def __getitem__(self, key: int) -> Moments:
        moments = _assemble_moments(self._totals[key], self._slots)
        centre = self._centres.get(key, ())
        moments.mean[: len(centre)] += centre
        return moments

    def __iter__(self) -> Iterator[int]:
        return iter(self._totals)

    def __len__(self) -> int:
        return len(self._totals)


def _assemble_moments(totals: pa.Table, slots: Mapping[str, int]) -> Moments:
    """Build the Gram matrix from one group's totals and centre it to get the group's moments."""
    counts = totals["count"].to_numpy()
    sums = _to_matrix(totals["sums"])
    in_first_grouping = totals["products"].is_valid().to_numpy()
    numeric_count = sums.shape[1]
    num_variables = numeric_count + sum(slots.values())
    num_rows = numeric_count + sum(list(slots.values())[:-1])

    # Map categories to variable indices; `num_variables` is a sentinel for rows with no indicator.
    variable_indices, offset = [], numeric_count
    for slot, width in slots.items():
        categories = totals[slot].fill_null(width).to_numpy()
        variable_indices.append(
            np.where(categories < width, offset + categories, num_variables)
        )
        offset += width

    upper_gram = np.zeros((num_rows + 1, num_variables + 1))
    upper_gram[np.triu_indices(numeric_count)] = _to_matrix(
        totals["products"].drop_null()
    ).sum(axis=0)
    for row_indices, column_indices in combinations(variable_indices, 2):
        np.add.at(
            upper_gram, (np.minimum(row_indices, num_rows), column_indices), counts
        )
    indicator_totals = np.zeros((num_variables + 1, 1 + numeric_count))
    for indices in variable_indices:
        np.add.at(indicator_totals, indices, np.column_stack([counts, sums]))
    # Correct for overcounting: each categorical column was grouped once with each of the others.
    indicator_totals = indicator_totals[numeric_count:num_variables] / max(
        len(slots) - 1, 1
    )
    upper_gram = upper_gram[:num_rows, :num_variables]
    upper_gram[:numeric_count, numeric_count:] = indicator_totals[:, 1:].T
    diagonal = np.arange(numeric_count, num_rows)
    upper_gram[diagonal, diagonal] = indicator_totals[: len(diagonal), 0]

    count = int(counts[in_first_grouping].sum())
    variable_sums = np.concatenate(
        [sums[in_first_grouping].sum(axis=0), indicator_totals[:, 0]]
    )
    scatter = np.triu(
        upper_gram - np.outer(variable_sums[:num_rows], variable_sums / count)
    )
    scatter[:, :num_rows] += np.triu(scatter[:, :num_rows], 1).T
    return Moments(count, variable_sums / count, scatter)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
