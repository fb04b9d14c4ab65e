"""Data profiling for the label and features. Inputs come from `clean_flights` unless noted."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.constants import typed_literal
from airlag.functions.schedule import flight_date
from airlag.operators.joins import join_lookup
from airlag.operators.moments import compute_moments
from airlag.operators.preparation import drop_unlabelled
from airlag.operators.running_totals import add_running_totals
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# Distinct counts use HyperLogLog sketches of 2 ** 15 buckets, with a standard error of about 0.6%.
_SKETCH_BITS = 15

_CODE_COLUMNS = {
    "uniquecarrier": ["uniquecarrier"],
    "flightnum": ["flightnum"],
    "tailnum": ["tailnum"],
    "origin": ["origin"],
    "dest": ["dest"],
    "route": ["origin", "dest"],
}


def compute_label_stddev(clean_df: DataFrame, label: str = "arrdelay") -> DataFrame:
    """Return the label's sample standard deviation, the baseline error of predicting the mean."""
    return clean_df.agg(
        F.count("*").alias("row_count"), F.stddev_samp(label).alias("baseline")
    )


def summarize_delay_by_category(
    clean_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return the mean and standard deviation of the arrival delay over a cube of `categories`."""
    return clean_df.cube(*categories).agg(
        F.count("*").alias("row_count"),
        F.avg("arrdelay").alias("mean_delay"),
        F.stddev_samp("arrdelay").alias("stddev_delay"),
    )


def summarize_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each column per group."""
    summaries = (
        F.expr(
            f"struct(avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,"
            f" min({name}) AS min_value, max({name}) AS max_value) AS {name}"
        )
        for name in columns
    )
    wide_df = df.groupBy(group_column).agg(F.count("*").alias("row_count"), *summaries)
    long_df = wide_df.unpivot(
        [group_column, "row_count"], list(columns), "column_name", "summary"
    )
    return long_df.select(group_column, "column_name", "row_count", "summary.*")


def approx_quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    """Build an approximate quantile aggregate. It uses little state and returns observed values."""
    return F.percentile_approx(
        column, typed_literal(probabilities, "array<double>"), QUANTILE_ACCURACY
    )


def compute_carrier_quantiles(
    clean_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return arrival delay quantiles per carrier and overall. Overall rows have a null carrier."""
    rollup_df = clean_df.rollup("uniquecarrier").agg(
        F.count("*").alias("row_count"),
        approx_quantiles("arrdelay", probabilities).alias("delay"),
    )
    return (
        rollup_df.withColumn(
            "probability", typed_literal(probabilities, "array<double>")
        )
        .select(
            "uniquecarrier", "row_count", F.inline(F.arrays_zip("probability", "delay"))
        )
        .select("uniquecarrier", "probability", "row_count", "delay")
    )


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the inner edges of each feature's equal-frequency bins, keeping duplicate edges."""
    probabilities = [edge / num_bins for edge in range(1, num_bins)]
    edges = (approx_quantiles(name, probabilities).alias(name) for name in features)
    return (
        df.agg(F.count("*").alias("row_count"), *edges)
        .unpivot("row_count", list(features), "feature", "edges")
        .selectExpr("feature", "row_count", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS edge_no", "row_count", "edge")
    )


def estimate_code_cardinality(flights: DataFrame) -> DataFrame:
    """Estimate the number of distinct codes in raw labelled flights, per year and overall."""

    def build_sketch_agg(name: str) -> Column:
        not_null = " AND ".join(f"{field} IS NOT NULL" for field in _CODE_COLUMNS[name])
        code_hash = f"if({not_null}, xxhash64({', '.join(_CODE_COLUMNS[name])}), NULL)"
        sketch = f"hll_sketch_agg({code_hash}, {_SKETCH_BITS})"
        return F.expr(
            f"struct(count_if({not_null}) AS filled, {sketch} AS sketch) AS {name}"
        )

    yearly_sketches = (
        drop_unlabelled(flights)
        .withColumn("flight_year", F.year(flight_date()))
        .groupBy("flight_year")
        .agg(
            F.count("flight_year").alias("dated_rows"),
            *map(build_sketch_agg, _CODE_COLUMNS),
        )
        .filter("dated_rows > 0")
        .unpivot("flight_year", list(_CODE_COLUMNS), "field_name", "tally")
    )
    grouping_sets = [["flight_year", "field_name"], ["field_name"]]
    return yearly_sketches.groupingSets(grouping_sets, "flight_year", "field_name").agg(
        F.sum("tally.filled").alias("filled_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tally.sketch")).alias(
            "distinct_estimate"
        ),
    )


def compute_correlations(
    clean_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Return Pearson correlations for all column pairs and Spearman for feature-label pairs."""
    columns = sorted([label, *features])
    df = materialize(clean_df.select(*columns))
    moments = compute_moments(df, columns)

    def compute_pearson(a: int, b: int) -> float | None:
        scale = moments.stddev[a] * moments.stddev[b] if moments.count else 0
        return max(-1.0, min(1.0, moments.covariance[a, b] / scale)) if scale else None

    spearman_by_pair = {
        frozenset([label, feature]): spearman
        for feature, spearman in compute_rank_correlations(
            df, label, features
        ).collect()
    }
    pairs = [
        (
            name_a,
            name_b,
            compute_pearson(a, b),
            spearman_by_pair.get(frozenset([name_a, name_b])),
        )
        for (a, name_a), (b, name_b) in combinations(enumerate(columns), 2)
    ]
    schema = "column_a string, column_b string, pearson double, spearman double"
    return create_local_dataframe(clean_df.sparkSession, pairs, schema)


def compute_rank_correlations(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Return each feature's exact Spearman correlation with the label, averaging tied ranks.

    Only distinct values are sorted. Label ranks are summed per feature value, which avoids joining
    the feature ranks back to the input rows.
    """
    centred_rank = F.expr("count_before + (count - count_total) / 2")
    label_ranks = add_running_totals(df.groupBy(label).count(), [], [label], ["count"])
    label_ranks = materialize(
        label_ranks.select(label, centred_rank.alias("label_rank"))
    )
    value_stats = (
        join_lookup(df, label_ranks, [label])
        .unpivot("label_rank", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("sum(label_rank) AS label_ranks"),
            F.expr("sum(label_rank * label_rank) AS label_squares"),
        )
    )
    ranked_df = add_running_totals(value_stats, ["feature"], ["value"], ["count"])
    ranked_df = ranked_df.withColumn("rank", centred_rank)
    denominator = "sqrt(sum(count * rank * rank) * sum(label_squares))"
    return ranked_df.groupBy("feature").agg(
        F.expr(f"try_divide(sum(rank * label_ranks), {denominator}) AS spearman")
    )


def compute_population_stability(
    history_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's population stability index (PSI), binned by exact historical deciles.

    Bin counts in both datasets are smoothed by adding 0.5 to avoid log(0) for empty bins.
    """
    populations = ("history", "new")
    combined_df = history_df.select(*features, F.lit(False).alias("is_new")).union(
        new_df.select(*features, F.lit(True))
    )
    value_counts = (
        combined_df.unpivot("is_new", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(NOT is_new) AS history"), F.expr("count_if(is_new) AS new")
        )
    )
    # A value exceeds decile k if and only if at least k/10 of the historical rows are below it.
    deciles_below = F.expr(
        "least(10 * history_before div history_total, 9) AS deciles_below"
    )
    bins = (
        add_running_totals(value_counts, ["feature"], ["value"], populations)
        .filter("history_total > 0 AND new_total > 0")
        .groupBy("feature", "history_total", "new_total", deciles_below)
        .agg(
            *(F.sum(name).alias(name) for name in populations),
            *(F.expr(f"sum({name} * value) AS {name}_sum") for name in populations),
        )
    )
    # Bins include their upper edge, so only the bin above the last decile can be empty.
    feature_window = Window.partitionBy("feature")
    is_top_bin_empty = (F.max("deciles_below").over(feature_window) < 9).cast("int")
    bin_stats = bins.withColumns(
        {
            "empty_bins": is_top_bin_empty,
            "bin_count": F.count("*").over(feature_window) + is_top_bin_empty,
        }
    )

    def build_psi_term(history_count: str, new_count: str) -> str:
        expected = f"(({history_count} + 0.5D) / (history_total + 0.5D * bin_count))"
        actual = f"(({new_count} + 0.5D) / (new_total + 0.5D * bin_count))"
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    return bin_stats.groupBy("feature").agg(
        F.expr("int(max(bin_count)) AS bin_count"),
        *(
            F.expr(f"sum({name}_sum) / sum({name}) AS {name}_mean")
            for name in populations
        ),
        F.expr(
            f"sum({build_psi_term(*populations)}) + max(empty_bins * {build_psi_term('0', '0')}) AS psi"
        ),
    )
