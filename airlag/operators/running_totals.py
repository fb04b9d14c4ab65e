"""Exact running sums and maxima over groups of any size, for ranks, deciles and as-of joins.

A plain window would sort each group in a single task. Instead, rows are range-partitioned on
sampled boundaries, each range is windowed separately, and per-range subtotals are carried across
the boundaries. The rows are materialized once and shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airlag.sources.scratch import materialize

_RANGES_PER_PARTITION = 16
# Limits the number of range boundaries and subtotals, both of which are sent to every task.
_MAX_RANGES = 2**15

_FRAMES = {"before": (Window.unboundedPreceding, -1)}
_FRAMES_WITH_TOTAL = _FRAMES | {
    "total": (Window.unboundedPreceding, Window.unboundedFollowing)
}


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `<column>_before`, the sum of the group's preceding rows, and its `<column>_total`.

    `order_by` is ascending with nulls first. The order of tied rows is nondeterministic.
    """
    aggregated = _aggregate_over_ranges(
        df, group_by, order_by, value_columns, F.sum, _FRAMES_WITH_TOTAL
    )
    sums = []
    for name in value_columns:
        preceding_sums = (
            F.coalesce(f"_{scope}_{name}_before", F.lit(0))
            for scope in ("carried", "own")
        )
        total = F.coalesce(f"_carried_{name}_total", f"_own_{name}_total", F.lit(0))
        sums += [
            sum(preceding_sums).alias(f"{name}_before"),
            total.alias(f"{name}_total"),
        ]
    return aggregated.select(*df.columns, *sums)


def add_running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_column: str,
) -> DataFrame:
    """Add `<column>_before`, the maximum of the group's preceding rows, or null if none exist."""
    aggregated = _aggregate_over_ranges(
        df, group_by, order_by, [value_column], F.max, _FRAMES
    )
    preceding_max = F.greatest(
        f"_carried_{value_column}_before", f"_own_{value_column}_before"
    )
    return aggregated.select(*df.columns, preceding_max.alias(f"{value_column}_before"))


def _aggregate_over_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
    aggregate: Callable[[str], Column],
    frames: dict[str, tuple[int, int]],
) -> DataFrame:
    """Aggregate each window frame within ranges, and across ranges for groups that span several."""

    def build_window_columns(scope: str, window: WindowSpec) -> list[Column]:
        return [
            aggregate(name)
            .over(window.rowsBetween(*bounds))
            .alias(f"_{scope}_{name}_{frame}")
            for name in value_columns
            for frame, bounds in frames.items()
        ]

    keyed = materialize(df).withColumn("_group", F.struct(F.lit(0), *group_by))
    with_ranges, boundaries = _assign_ranges(
        keyed.withColumn("_key", F.struct("_group", *order_by))
    )
    boundary_groups = (
        F.get(boundaries, F.col("_range") - offset)["_group"] for offset in (0, 1)
    )
    subtotals = (
        with_ranges.filter(F.col("_group").isin(*boundary_groups))
        .groupBy("_group", "_range")
        .agg(*(aggregate(name).alias(name) for name in value_columns))
    )
    cross_range_aggs = build_window_columns(
        "carried", Window.partitionBy("_group").orderBy("_range")
    )
    in_range_aggs = build_window_columns(
        "own", Window.partitionBy("_range", *group_by).orderBy(*order_by)
    )
    cross_range_totals = F.broadcast(
        subtotals.select("_group", "_range", *cross_range_aggs)
    )
    return with_ranges.select("*", *in_range_aggs).join(
        cross_range_totals, ["_group", "_range"], "left"
    )


def _assign_ranges(keyed: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows with `_range`, the count of boundaries below `_key`, and the boundaries."""
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    sample = keyed.select("_key").sample(
        num_ranges / max(keyed.count(), num_ranges), seed=0
    )
    boundary_table = sample.agg(
        F.sort_array(F.collect_list("_key")).alias("cuts")
    ).toArrow()
    # A scalar subquery stores the boundaries once. A literal would be copied and printed per use.
    boundaries = keyed.sparkSession.createDataFrame(boundary_table).scalar()
    range_id = F.col("_range")

    with_ranges = keyed.withColumn("_range", F.lit(0))
    for step in (
        2**bit for bit in reversed(range(len(boundary_table["cuts"][0]).bit_length()))
    ):
        exceeds_boundary = F.get(boundaries, range_id + step - 1) < F.col("_key")
        with_ranges = with_ranges.withColumn(
            "_range", range_id + F.when(exceeds_boundary, step).otherwise(0)
        )
    # explode blocks predicate pushdown, which would double a filter's size per binary search step.
    return with_ranges.withColumn("_range", F.explode(F.array(range_id))), boundaries
