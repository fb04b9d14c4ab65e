"""Tests for query plans needed at scale and fallbacks for tables too large to broadcast."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlag.operators import carriers, joins
from airlag.operators.running_totals import add_running_max, add_running_totals
from airlag.plans.catalog import QUERIES, get_equivalent_sql
from airlag.plans.inputs import load_indexed_history
from tests.support.compare import assert_same_rows, run_sql
from tests.support.flights import append_parquet_files
from tests.support.session import configured, get_query_plan

# The JVM does not JIT-compile methods larger than this.
JIT_LIMIT_BYTES = 8000

MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_preparation_uses_single_pruned_scan_without_shuffle(spark, awkward_dir):
    plan = get_query_plan(load_indexed_history(spark, awkward_dir).rows)
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 3
    assert not re.search(r"\) (Exchange|Sort|\w*Python)", plan)
    assert "Not(EqualTo(arrdelay,NA))" in plan
    assert "tailnum" not in plan and "airtime" not in plan
    assert (
        plan.count("RLIKE(distance") == 2
    ), "each field is parsed in one expression only"


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_funnel",
        "clock_mode_differences",
        "code_cardinalities",
        "errors_by_segment",
        "labelled_flights",
        "missing_values_by_year",
        "paired_model_comparison",
        "rmse_bootstrap_interval",
        "schedule_seconds_lenient",
        "worst_misses",
    ],
)
def test_generated_code_stays_below_jit_limit(spark, awkward_dir, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(QUERIES[name](spark, awkward_dir), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < JIT_LIMIT_BYTES
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", code)


def test_worst_misses_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(QUERIES["worst_misses"](spark, awkward_dir), "simple")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_fits_broadcast_accounts_for_row_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    assert joins.fits_broadcast(spark.range(1000).selectExpr("repeat('x', 10)"))
    assert not joins.fits_broadcast(spark.range(1000).selectExpr("repeat('x', 1000)"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_avoids_skew_and_matches_plain_join(spark, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(8000).selectExpr("id div 2 AS key", "id AS listing")
    with configured(spark, MANY_TASKS_SETTINGS):
        joined_df = joins.join_lookup(df, lookup_df, ["key"], how, small=False)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 5, 2) AS grp", "id", "id % 7 AS amount"
    )
    with configured(spark, MANY_TASKS_SETTINGS):
        result = add_running_totals(df, ["grp"], [-F.col("id")], ["amount"]).collect()
    total_by_group = Counter()
    for row in sorted(result, key=lambda row: -row.id):
        assert row.amount_before == total_by_group[row.grp]
        total_by_group[row.grp] += row.amount
    assert len(result) == 3000
    assert all(row.amount_total == total_by_group[row.grp] for row in result)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_modelling_table",
        "paired_model_comparison",
        "stream_running_baseline",
        "stream_score_departures",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(carriers, "MAX_CARRIERS_IN_MEMORY", 1)
    with configured(spark, MANY_TASKS_SETTINGS):
        expected = run_sql(get_equivalent_sql(name), awkward_dir)
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected, 1e-8)


def test_running_max_distributes_skewed_group_with_single_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 30 * (id % 2), 0) grp", "id", "hash(id) value"
    )
    with configured(spark, MANY_TASKS_SETTINGS):
        running_max_df = add_running_max(df, ["grp"], ["id"], "value")
        result = running_max_df.withColumn("task", F.spark_partition_id()).collect()
        probe_side_plan = get_query_plan(running_max_df, "simple").split(
            "BroadcastExchange"
        )[0]
    assert probe_side_plan.count("Exchange") == 1
    assert max(Counter(row.task for row in result).values()) < 0.4 * len(result)
    max_by_group = {}
    for row in sorted(result, key=lambda row: row.id):
        assert row.value_before == max_by_group.get(row.grp)
        max_by_group[row.grp] = max(row.value, max_by_group.get(row.grp, row.value))


def test_many_stored_models_are_scored_without_shuffling_flights(
    spark, tables, tmp_path
):
    weights = [
        row | {"model_name": f"m{i}", "weight": row["weight"] + i / 100}
        for i in range(200)
        for row in tables["model_weights"]
        if row["model_name"] == "all_inputs" and row["term"] != "crsdeptime"
    ]
    overrides = {"model_weights": weights, "flights": tables["flights"][:100]}
    data_dir = append_parquet_files(tmp_path, tables | overrides)
    metrics_df = QUERIES["stored_model_metrics"](spark, data_dir)
    (exchange_child,) = re.findall(
        r"- Exchange.*\n(.*)", get_query_plan(metrics_df, "simple")
    )
    assert "partial_count" in exchange_child
    assert_same_rows(
        metrics_df, run_sql(get_equivalent_sql("stored_model_metrics"), data_dir), 1e-8
    )
