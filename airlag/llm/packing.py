"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. Attention cost is the sum of
the squared piece lengths when attention is masked at document boundaries. The two bin selection
heuristics follow Panigrahy et al., "Heuristics for vector bin packing" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.sources.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing among the sequences a piece fits in."""

    tokens: int = 4096
    documents: int = 256
    # Attention budget, as a fraction of the cost of a single document that fills the sequence.
    attention: float = 1.0
    # "norm" minimises the weighted residual norm; "dot" minimises its dot product with the demand.
    rule: Literal["norm", "dot"] = "norm"
    # Weights for tokens, documents and attention. Unused tokens become padding, so tokens dominate.
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("capacities must be positive")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), group_pieces: int = 8192
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous, 0-based `offset`.

    Rows are randomly partitioned into groups of about `group_pieces`, regardless of id or source,
    and each group is packed independently. This costs about one partly filled sequence per group.

    Duplicate rows are packed separately. Ties are broken by the earliest sequence. A null length
    is treated as 0, and a piece that exceeds a capacity on its own gets a dedicated sequence. Empty
    input produces empty output. Existing `sequence_id` and `offset` columns are replaced, and all
    other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the row ids so that they stay stable across task retries.
    row_id = F.monotonically_increasing_id().alias("number")
    with_ids = materialize(
        pieces.select(F.struct("*").alias("row"), row_id), release_shuffles=True
    )
    num_groups = max(1, math.ceil(with_ids.count() / group_pieces))
    with_groups = with_ids.withColumns(
        {
            "group": F.pmod(F.xxhash64("number"), F.lit(num_groups)),
            "length": F.greatest(F.col("row.length").cast("long"), F.lit(0)),
        }
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = pack_best_fit(group["length"].to_numpy(), config)
        sequence_ids = local_ids * num_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        with_ids.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = with_groups.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `token_ids`, per-piece `doc_ids` and `offsets`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one group's pieces in input order and return their sequence indices and offsets."""
    capacity = np.array(
        [config.tokens, config.documents, config.attention * config.tokens**2]
    )
    weights = np.array(config.weights) / capacity**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    num_bins = 0
    for piece, demand in enumerate(demands):
        feasible_bins = np.flatnonzero(
            (remaining[:, :num_bins] >= demand[:, None]).all(axis=0)
        )
        if len(feasible_bins):
            residual = remaining[:, feasible_bins] - demand[:, None]
            cost = (
                weights @ residual**2
                if config.rule == "norm"
                else (weights * demand) @ residual
            )
            best_bin = feasible_bins[cost.argmin()]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        sequences[piece], offsets[piece] = (
            best_bin,
            config.tokens - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
    return sequences, offsets
