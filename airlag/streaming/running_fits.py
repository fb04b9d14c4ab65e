"""Incremental statistics and model fits over all flights seen so far, using bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.columns import CONTINUOUS_FEATURES
from airlag.models.elastic_net import RIDGE, fit_elastic_net
from airlag.operators.moments import Moments, compute_moments
from airlag.operators.preparation import clean_flights, drop_unused_columns
from airlag.sources.local import create_local_dataframe
from airlag.sources.store import TableStore
from airlag.streaming.job import StreamJob

BASELINES, WEIGHTS = "baselines", "weights"


def track_baseline(flights: DataFrame, airports: DataFrame, folder: str) -> StreamJob:
    """Maintain the mean and standard deviation of arrival delay, per carrier and overall.

    The overall row has a null carrier. Each group also stores `scatter`, its sum of squared
    deviations, so the next batch can be merged incrementally.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        stats = (
            clean_flights(batch_df, airports)
            .rollup("uniquecarrier")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("avg(arrdelay) AS mean_delay"),
                F.expr("count(*) * var_pop(arrdelay) AS scatter"),
            )
        )
        if BASELINES in store:
            combined_stats = stats.union(store.read(BASELINES).select(*stats.columns))
            mean_diff = "max(mean_delay) - min(mean_delay)"
            between_group_scatter = f"pow({mean_diff}, 2) * min(row_count) * max(row_count) / sum(row_count)"
            stats = combined_stats.groupBy("uniquecarrier").agg(
                F.expr("sum(row_count) AS row_count"),
                F.expr("sum(row_count * mean_delay) / sum(row_count) AS mean_delay"),
                F.expr(f"sum(scatter) + {between_group_scatter} AS scatter"),
            )
        stddev = F.expr("sqrt(try_divide(scatter, row_count - 1))")
        store.overwrite(BASELINES, stats.withColumn("baseline", stddev))

    return StreamJob(drop_unused_columns(flights), folder, process_batch)


def refit_ridge(
    flights: DataFrame, airports: DataFrame, folder: str, penalty: float = 1.0
) -> StreamJob:
    """Refit ridge regression on the continuous features and store the weights after each batch.

    Each batch's moments are merged with the stored moments, so the weights match a fit on all
    flights seen so far without rereading earlier batches.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        moments = compute_moments(
            clean_flights(batch_df, airports), ["arrdelay", *CONTINUOUS_FEATURES]
        )
        if "moments" in store.notes:
            moments = Moments.from_dict(store.notes["moments"]) + moments
        rows = []
        if moments.count:
            weights = fit_elastic_net(moments, penalty, RIDGE).named(
                CONTINUOUS_FEATURES
            )
            rows = [(feature, weight, moments.count) for feature, weight in weights]
        schema = "feature string, weight double, row_count bigint"
        store.overwrite(WEIGHTS, create_local_dataframe(store.spark, rows, schema))
        store.notes["moments"] = moments.to_dict()

    return StreamJob(drop_unused_columns(flights), folder, process_batch)
