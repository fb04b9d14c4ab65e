"""Overall and per-segment prediction accuracy metrics.

Inputs named `scored_df` have one row per cleaned flight and model, with `model_name` and
`prediction` columns. The predictions may come from any model type.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.metrics import prediction_error, mae, rmse, round_to_six_decimals
from airlag.operators.joins import fits_broadcast, join_lookup
from airlag.operators.running_totals import add_running_totals
from airlag.operators.split import filter_test_rows, filter_train_rows
from airlag.reports.profiles import approx_quantiles
from airlag.sources.scratch import materialize

# Minimum arrival delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def compute_overall_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each model's RMSE, MAE, bias and R-squared, along with the naive baseline."""
    error = prediction_error()
    unexplained_variance_ratio = F.try_divide(F.avg(error**2), F.var_pop("arrdelay"))
    return scored_df.groupBy("model_name").agg(
        F.count("*").alias("row_count"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(
            F.min("arrdelay") < F.max("arrdelay"), 1 - unexplained_variance_ratio
        ).alias("r2"),
        F.stddev_samp("arrdelay").alias("baseline"),
    )


def compute_segment_errors(scored_df: DataFrame) -> DataFrame:
    """Compute each model's RMSE and bias overall and per carrier, origin, dest, year and month."""
    # Pre-aggregate into two grouping sets instead of six, then roll the subtotals up by segment.
    route_keys = ["origin", "dest"]
    carrier_period_keys = ["uniquecarrier", "flight_year", "month"]
    grouping_sets = [["model_name", *route_keys], ["model_name", *carrier_period_keys]]
    subtotals_df = scored_df.groupingSets(
        grouping_sets, "model_name", *route_keys, *carrier_period_keys
    ).agg(
        F.count("*").alias("flights"),
        F.sum(prediction_error()).alias("errors"),
        F.sum(prediction_error() ** 2).alias("squares"),
    )
    segments_df = subtotals_df.selectExpr(
        "*",
        """explode(map(
            'uniquecarrier', uniquecarrier, 'origin', origin, 'dest', dest,
            'year', string(flight_year), 'month', string(int(month)),
            'all', nvl2(month, 'all', NULL)
        )) AS (segment, segment_value)""",
    )
    return (
        segments_df.filter("segment_value IS NOT NULL")
        .groupBy("model_name", "segment", "segment_value")
        .agg(
            F.expr("sum(flights) AS row_count"),
            F.expr("sqrt(sum(squares) / sum(flights)) AS rmse"),
            F.expr("sum(errors) / sum(flights) AS bias"),
        )
    )


def compute_calibration(scored_df: DataFrame, bin_minutes: float = 10.0) -> DataFrame:
    """Compute mean predicted delay, mean actual delay and RMSE per model and prediction bin."""
    scaled = F.col("prediction") / bin_minutes
    # Round down without `floor`, whose 64-bit integer result would limit the range of the bins.
    bin_start = (F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")) * bin_minutes
    return scored_df.groupBy("model_name", bin_start.alias("band_start")).agg(
        F.count("*").alias("row_count"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("arrdelay").alias("mean_delay"),
        rmse(prediction_error()).alias("rmse"),
    )


def find_largest_errors(scored_df: DataFrame, per_origin: int = 10) -> DataFrame:
    """Return the largest absolute errors per model and origin.

    Spark applies the per-group limit within each task before the shuffle, so busy airports do not
    cause shuffle skew.
    """
    rank_window = Window.partitionBy("origin", "model_name").orderBy(
        round_to_six_decimals(F.col("abs_error")).desc(), "flight_id", "prediction"
    )
    detail_columns = ("flight_id", "arrdelay", "prediction", "abs_error")
    return (
        scored_df.withColumn("abs_error", F.abs(prediction_error()))
        .withColumn("miss_rank", F.row_number().over(rank_window))
        .filter(F.col("miss_rank") <= per_origin)
        .select("model_name", "origin", "miss_rank", *detail_columns)
    )


def compute_paired_differences(
    pairs_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Summarize the per-flight difference in squared error for each pair of models.

    `pairs_df` comes from `WeightTable.score_pairs`. A model wins on a flight if its absolute error
    is lower by more than `tolerance` minutes.
    """
    abs_error_a = F.abs(prediction_error("prediction_a"))
    abs_error_b = F.abs(prediction_error("prediction_b"))
    squared_error_diff = abs_error_a**2 - abs_error_b**2
    return pairs_df.groupBy("model_a", "model_b").agg(
        F.count("*").alias("row_count"),
        F.avg(squared_error_diff).alias("mean_difference"),
        (F.stddev_samp(squared_error_diff) / F.sqrt(F.count("*"))).alias("std_error"),
        F.count_if(abs_error_b - abs_error_a > tolerance).alias("a_wins"),
        F.count_if(abs_error_a - abs_error_b > tolerance).alias("b_wins"),
    )


def evaluate_late_classification(
    scored_df: DataFrame, late_minutes: float = LATE_MINUTES
) -> DataFrame:
    """Compute each model's confusion matrix and exact AUC as a late-arrival classifier.

    The AUC uses the cumulative count of on-time flights below each distinct prediction, which
    avoids a pairwise join of flights.
    """
    is_late = F.col("arrdelay") >= late_minutes
    score_counts_df = scored_df.groupBy(
        "model_name", round_to_six_decimals(F.col("prediction")).alias("score")
    ).agg(F.count_if(is_late).alias("late"), F.count_if(~is_late).alias("punctual"))
    cumulative_df = add_running_totals(
        score_counts_df, ["model_name"], ["score"], ["punctual"]
    )
    concordant_pairs = "sum(late * (punctual_before + punctual / 2))"
    return (
        cumulative_df.withColumn("flagged", F.col("score") >= late_minutes)
        .groupBy("model_name")
        .agg(
            F.expr("sum(if(flagged, late, 0)) AS true_positives"),
            F.expr("sum(if(flagged, punctual, 0)) AS false_positives"),
            F.expr("sum(if(flagged, 0, late)) AS false_negatives"),
            F.expr("sum(if(flagged, 0, punctual)) AS true_negatives"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(late)) * sum(punctual)) AS auc"
            ),
        )
    )


def compute_residual_intervals(
    scored_df: DataFrame, tail_probability: float = 0.05
) -> DataFrame:
    """Compute a training residual interval and its test coverage per model and carrier.

    `scored_df` must already have a train/test split. The interval excludes `tail_probability` of
    the residuals at each end.
    """
    keys = ["model_name", "uniquecarrier"]
    residuals_df = scored_df.withColumn(
        "residual", round_to_six_decimals(-prediction_error())
    )
    bounds = approx_quantiles("residual", [tail_probability, 1 - tail_probability])
    intervals_df = (
        filter_train_rows(residuals_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("train_rows"),
            bounds[0].alias("low_offset"),
            bounds[1].alias("high_offset"),
        )
    )
    # Quantile sketches merge in any order; materialize so the reported and tested bounds match.
    intervals_df = materialize(intervals_df)
    coverage_df = (
        join_lookup(filter_test_rows(residuals_df), intervals_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr(
                "avg(double(residual >= low_offset AND residual <= high_offset)) AS coverage"
            ),
        )
    )
    return (
        intervals_df.join(coverage_df, keys, "left")
        .fillna(0, subset=["test_rows"])
        .select(
            *keys, "train_rows", "test_rows", "low_offset", "high_offset", "coverage"
        )
    )


def evaluate_naive_predictors(split_df: DataFrame) -> DataFrame:
    """Compute test errors for five naive baselines from cleaned flights with a train/test split."""
    keys_by_segment = {"carrier": ["uniquecarrier"], "route": ["origin", "dest"]}
    grouping_sets = list(keys_by_segment.values())
    grouped = filter_train_rows(split_df).groupingSets(
        grouping_sets, *chain(*grouping_sets)
    )
    means_df = materialize(
        grouped.agg(F.avg("arrdelay").alias("mean"), F.count("*").alias("flights"))
    )
    carrier_means_df = means_df.filter("uniquecarrier IS NOT NULL")
    overall_mean = carrier_means_df.selectExpr(
        "sum(mean * flights) / sum(flights)"
    ).scalar()

    test_df = filter_test_rows(split_df)
    can_broadcast = fits_broadcast(means_df)
    for name, keys in keys_by_segment.items():
        lookup_df = means_df.dropna(subset=keys).selectExpr(*keys, f"mean AS {name}")
        test_df = join_lookup(test_df, lookup_df, keys, "left", can_broadcast)
    predictors = {
        "on_time": F.lit(0.0),
        "depdelay": F.col("depdelay"),
        "overall_mean": F.col("overall"),
        "carrier_mean": F.coalesce("carrier", "overall"),
        "route_mean": F.coalesce("route", "overall"),
    }
    errors = {
        name: prediction - F.col("arrdelay") for name, prediction in predictors.items()
    }
    metrics_df = test_df.withColumn("overall", overall_mean).agg(
        F.count("*").alias("test_rows"),
        *(
            F.struct(rmse(error).alias("rmse"), mae(error).alias("mae")).alias(name)
            for name, error in errors.items()
        ),
    )
    by_predictor_df = metrics_df.unpivot(
        "test_rows", list(predictors), "predictor", "score"
    )
    return by_predictor_df.select("predictor", "test_rows", "score.*")
