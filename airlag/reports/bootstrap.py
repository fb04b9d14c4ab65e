"""Poisson bootstrap confidence intervals for model RMSE.

Drawing a weight for every row and resample would multiply the work by the number of resamples.
Instead, rows are hashed into many buckets and each bucket gets a Poisson weight (Chamandy et al.,
"Estimating Uncertainty for Massive Data Streams", 2012). Each bucket is a random subset, so the
variance of the resampled errors matches a row-level bootstrap, and all rows are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.columns import AIRPORT_FIELDS, COORDINATE_COLUMNS
from airlag.functions.constants import double_sql
from airlag.functions.metrics import prediction_error
from airlag.operators.preparation import parse_airports

BUCKETS = 2048

# Composite key for a flight and the origin and destination airport rows it was joined to.
PAIRING_KEY = ("flight_id", *COORDINATE_COLUMNS, "origincopy", "destcopy")

# CDF of a Poisson distribution with mean 1, truncated where it is effectively 1.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def number_duplicate_airports(airports_df: DataFrame) -> DataFrame:
    """Add a `copy` number to distinguish duplicate airport rows, making `PAIRING_KEY` unique."""
    counts_df = parse_airports(airports_df).groupBy(*AIRPORT_FIELDS).count()
    return counts_df.selectExpr(*AIRPORT_FIELDS, "explode(sequence(1, count)) AS copy")


def compute_rmse_intervals(
    scored_df: DataFrame,
    key_columns: Sequence[str] = ("flight_id",),
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each model's exact RMSE with its bootstrap standard error and percentile interval.

    Rows with equal `key_columns` are sampled together. All models use the same resamples.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_columns), BUCKETS)
    bucket_totals_df = scored_df.groupBy("model_name", bucket.alias("bucket")).agg(
        F.count("*").alias("size"), F.sum(prediction_error() ** 2).alias("squares")
    )
    weight_sql = " + ".join(
        f"int(draw >= {double_sql(threshold)})" for threshold in _POISSON_CDF
    )
    resamples_df = (
        bucket_totals_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
        )
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "resample", "bucket") / 2.0**64 + 0.5
        )
        .withColumn("weight", F.expr(weight_sql))
        .groupBy("model_name", "resample")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("sqrt(sum(squares) / sum(size)) AS rmse"),
            F.expr(
                "sqrt(try_divide(sum(weight * squares), sum(weight * size))) AS resampled"
            ),
        )
    )
    tail_probability = (1 - confidence) / 2
    return resamples_df.groupBy("model_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("rmse").alias("rmse"),
        F.stddev_samp("resampled").alias("std_error"),
        F.percentile("resampled", tail_probability).alias("rmse_low"),
        F.percentile("resampled", 1 - tail_probability).alias("rmse_high"),
    )
