"""Tests for tree model accuracy on held-out data and consistency of derived outputs."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from airlag.columns import ARRIVAL_DELAY
from airlag.models.portable import as_pipeline
from airlag.models.training import (
    BOOSTED,
    FOREST,
    LINEAR,
    TREE_MODEL_NAMES,
    Trainer,
    load_model,
    add_model_predictions,
    train_models,
)
from airlag.models.tree_structure import with_depth_predictions
from airlag.models.trees import TreeTrainer
from airlag.operators.modelling import materialize_modelling_table
from airlag.plans import sql
from airlag.plans.catalog import QUERIES
from airlag.plans.inputs import load_training_history
from airlag.reports import tree_studies
from airlag.reports.comparison import (
    compute_errors_by_carrier,
    compute_partial_dependence,
)
from airlag.settings import LEGACY, Settings
from airlag.sources.store import TableStore
from tests.support.compare import assert_same_rows, run_sql
from tests.support.flights import (
    append_parquet_files,
    make_flight,
    make_dataframe,
    random_flight,
)


@pytest.fixture(scope="module")
def table(spark, tables, tmp_path_factory):
    """Load synthetic edge-case flights with low weekday cardinality and no unexplained label outliers."""
    rng = random.Random(11)
    flights = [
        record
        for record in tables["flights"]
        if record["dayofweek"] in set("01234567")
        and record["arrdelay"] not in ("1275", "2400", "2401")
    ]
    flights += [random_flight(rng, flight_id) for flight_id in range(100_000, 110_000)]
    data_dir = append_parquet_files(
        tmp_path_factory.mktemp("trees"), tables | {"flights": flights}
    )
    return load_training_history(spark, data_dir)


@pytest.fixture(scope="module")
def models(table):
    return train_models(table, TREE_MODEL_NAMES)


@pytest.fixture(scope="module")
def scored(table, models):
    return add_model_predictions(table.rows, models).toPandas()


@pytest.fixture(scope="module")
def held_out(scored):
    return scored[scored.split_name == "test"]


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def predict_tree(tree, flight):
    """Return an exported tree's weighted contribution to a flight's prediction."""
    nodes = {node.node_no: node for node in tree.nodes}
    node_no = 1
    while (node := nodes[node_no]).leaf_value is None:
        value = flight[node.feature]
        go_left = (
            value <= node.threshold
            if node.left_values is None
            else value in node.left_values
        )
        node_no = 2 * node_no + (not go_left)
    return tree.tree_weight * node.leaf_value


@pytest.mark.parametrize("name", TREE_MODEL_NAMES)
def test_models_outperform_training_mean_baseline(scored, held_out, name):
    baseline_errors = (
        held_out.arrdelay - scored.arrdelay[scored.split_name == "train"].mean()
    )
    errors = held_out[name] - held_out.arrdelay
    assert rmse(errors) < 0.7 * rmse(baseline_errors)
    assert errors.abs().mean() < 0.7 * baseline_errors.abs().mean()


@pytest.mark.parametrize("query", ["forest_predictions", "boosted_predictions"])
def test_held_out_accuracy_on_sample_tables(spark, sample_dir, query):
    flights = run_sql(f"SELECT * FROM {sql.SPLIT}", sample_dir).to_pandas()
    predictions = QUERIES[query](spark, sample_dir).toPandas()
    assert sorted(predictions.flight_id) == sorted(flights.flight_id[~flights.trains])
    baseline_errors = predictions.arrdelay - flights.arrdelay[flights.trains].mean()
    errors = predictions.prediction - predictions.arrdelay
    assert rmse(errors) < 0.7 * rmse(baseline_errors)
    assert errors.abs().mean() < 0.7 * baseline_errors.abs().mean()


def test_calendar_and_carrier_features_stay_categorical_when_carriers_exceed_max_bins(
    table, models
):
    assert len(table.carriers) > table.settings.max_bins
    assert set(models[FOREST].features.categories) == {
        "month",
        "dayofweek",
        "uniquecarrierint",
    }


def test_exported_trees_match_model_predictions(spark, table, models):
    trees = tree_studies.build_tree_table(spark, models).collect()
    assert [tree.tree_weight for tree in trees] == [0.05] * 20 + [1.0] + [0.1] * 9
    assert max(node.node_no for tree in trees for node in tree.nodes) <= 63

    sample_df = table.test.where("flight_id % 60 = 0")
    categorical = models[FOREST].features.categories
    unseen_df = sample_df.withColumns(
        {name: sample_df[name] + 0.5 for name in categorical}
    )
    for flight in add_model_predictions(sample_df.union(unseen_df), models).collect():
        for name in models:
            prediction = sum(
                predict_tree(tree, flight) for tree in trees if tree.model == name
            )
            assert prediction == approx(flight[name])


def test_one_hot_carrier_splits_are_exported_as_categorical_splits(spark, table):
    # Synthetic delays depend only on the carrier, so the trees split on its one-hot features.
    df = table.rows.withColumn("arrdelay", F.expr("uniquecarrierint % 3"))
    forest = Trainer(replace(table, rows=df, settings=LEGACY)).train(FOREST)
    trees = tree_studies.build_tree_table(spark, {FOREST: forest}).collect()
    for flight in forest.score(table.test.dropDuplicates(["uniquecarrier"])).collect():
        assert sum(predict_tree(tree, flight) for tree in trees) == approx(
            flight.prediction
        )


def test_base_value_and_feature_contributions_sum_to_prediction(
    table, models, held_out
):
    explanations = tree_studies.explain_predictions(table.test, models).toPandas()
    contributions = explanations[
        [f"{name}_contribution" for name in ARRIVAL_DELAY.features]
    ]
    assert len(explanations) == 2 * len(held_out)
    np.testing.assert_allclose(
        explanations.base_value + contributions.sum(axis=1),
        explanations.prediction,
        atol=1e-9,
    )
    assert set(
        contributions.abs().groupby(explanations.model).mean().idxmax(axis=1)
    ) == {"depdelay_contribution"}


@pytest.mark.parametrize("name", TREE_MODEL_NAMES)
def test_feature_importances_are_ranked_and_normalized(spark, models, name):
    rows = tree_studies.compute_feature_importances(
        spark, {name: models[name]}
    ).collect()
    ranked = sorted(rows, key=lambda row: (-row.importance, row.slot))
    assert [row.importance_rank for row in ranked] == list(range(1, 14))
    assert sum(row.importance for row in ranked) == approx(1)
    assert ranked[0].feature == "depdelay"


def test_training_error_decreases_with_each_boosting_round(
    table, models, scored, held_out
):
    rows = sorted(
        tree_studies.compute_errors_by_tree_count(table, models[BOOSTED]).collect()
    )
    train = scored[scored.split_name == "train"]
    rmse_curve = [rows[0].train_stddev, *(row.train_rmse for row in rows)]
    assert rmse_curve == sorted(rmse_curve, reverse=True)
    errors = (rmse(split[BOOSTED] - split.arrdelay) for split in (train, held_out))
    assert rows[-1] == approx(
        (10, len(train), len(held_out), train.arrdelay.std(ddof=0), *errors)
    )


def test_errors_by_carrier(table, models):
    models = models | train_models(table, [LINEAR])
    held_out = add_model_predictions(table.test, models).toPandas()
    rows = {
        row[:2]: row
        for row in compute_errors_by_carrier(table.test, models, "arrdelay").collect()
    }
    assert len(rows) == 3 * held_out.uniquecarrier.nunique()
    for carrier, flights in held_out.groupby("uniquecarrier"):
        errors = {name: flights[name] - flights.arrdelay for name in models}
        carrier_stats = len(flights), flights.arrdelay.mean()
        for rank, name in enumerate(
            sorted(errors, key=lambda key: rmse(errors[key])), start=1
        ):
            model_metrics = rmse(errors[name]), errors[name].mean(), rank
            assert rows[name, carrier][2:] == approx((*carrier_stats, *model_metrics))


def test_partial_dependence_matches_rescoring_with_fixed_feature_value(
    table, models, held_out
):
    rows = compute_partial_dependence(
        table.test, models, probabilities=(0.0, 1.0)
    ).collect()
    assert len(rows) == 8
    for row in rows:
        assert row.value in (held_out[row.feature].min(), held_out[row.feature].max())
        rescored_df = models[row.model].score(
            table.test.withColumn(row.feature, F.lit(row.value))
        )
        assert row.mean_prediction == approx(
            rescored_df.agg(F.avg("prediction")).first()[0]
        )


def test_save_and_load_preserves_predictions(spark, table, models, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(**{name: model.save(store) for name, model in models.items()})
    reopened = TableStore(spark, str(tmp_path))
    loaded = {name: load_model(reopened, reopened.notes[name]) for name in models}
    assert_same_rows(
        add_model_predictions(table.test, loaded),
        add_model_predictions(table.test, models),
        0,
    )


def test_forest_is_reproducible_with_same_seed(table, models):
    retrained = Trainer(table).train(FOREST)
    assert_same_rows(retrained.score(table.test), models[FOREST].score(table.test))


def test_held_out_labels_do_not_leak_into_training(spark, table, models):
    df = table.rows.withColumn(
        "arrdelay", F.expr("if(split_name = 'test', 999, arrdelay)")
    )
    retrained = train_models(replace(table, rows=df), TREE_MODEL_NAMES)
    assert_same_rows(
        add_model_predictions(table.test, retrained),
        add_model_predictions(table.test, models),
    )


@pytest.mark.parametrize(
    ("complete", "codes", "incomplete"),
    [(300, 20, 400), (40, 40, 0), (9000, 3000, 0)],
    ids=["codes without training rows", "a code for each row", "thousands of codes"],
)
def test_carrier_feature_stays_categorical(spark, tables, complete, codes, incomplete):
    # Synthetic delays depend only on the carrier.
    flights = [
        make_flight(n, uniquecarrier=f"C{n % codes}", arrdelay=str(n % codes * 37 % 11))
        for n in range(complete)
    ]
    flights += [
        make_flight(-n, uniquecarrier=f"X{n}", taxiout="NA")
        for n in range(1, incomplete + 1)
    ]
    inputs = make_dataframe(spark, "flights", flights), make_dataframe(
        spark, "airports", tables["airports"]
    )
    table = materialize_modelling_table(
        *inputs, Settings(forest_trees=9, boosted_trees=2)
    )
    models = train_models(table, TREE_MODEL_NAMES)
    trees = tree_studies.build_tree_table(spark, models).collect()
    splits = [
        node
        for tree in trees
        for node in tree.nodes
        if node.feature == "uniquecarrierint"
    ]
    assert splits and all(
        node.left_values and node.threshold is None for node in splits
    )

    sample_df = table.rows.where("flight_id < 30")
    df = sample_df.union(sample_df.withColumn("uniquecarrierint", F.lit(1e6)))
    explanations = tree_studies.explain_predictions(df, models).toPandas()
    reconstructed = explanations.base_value + explanations.uniquecarrierint_contribution
    np.testing.assert_allclose(reconstructed, explanations.prediction, atol=1e-9)
    for row in add_model_predictions(df, models).collect():
        for name in models:
            assert sum(
                predict_tree(tree, row) for tree in trees if tree.model == name
            ) == approx(row[name])


def test_saved_pipelines_match_model_predictions_from_raw_carrier_codes(
    table, models, tmp_path
):
    sample_df = table.test.where("flight_id % 20 = 0")
    unseen_values = {
        "uniquecarrier": F.lit("NEW"),
        "uniquecarrierint": F.lit(1e6),
        "month": F.lit(0.5),
    }
    df = sample_df.union(sample_df.withColumns(unseen_values)).select(
        "uniquecarrier", *ARRIVAL_DELAY.features
    )
    for name, model in (models | train_models(table, [LINEAR])).items():
        as_pipeline(model, table.carriers).save(str(tmp_path / name))
        loaded = PipelineModel.load(str(tmp_path / name))
        assert all(
            type(stage).__module__.startswith("pyspark.ml") for stage in loaded.stages
        )
        expected_df = model.score(df).drop("uniquecarrierint")
        assert_same_rows(loaded.transform(df.drop("uniquecarrierint")), expected_df)


def test_truncated_forest_matches_forest_trained_to_same_depth(table, models):
    shallow_forest = TreeTrainer(table).forest(max_depth=2)
    df = with_depth_predictions(
        shallow_forest.score(table.test, "shallow"), models[FOREST], [2, 5]
    )
    predictions = df.toPandas()
    np.testing.assert_allclose(predictions.depth_2, predictions.shallow, atol=1e-9)
    np.testing.assert_allclose(predictions.depth_5, predictions.prediction, atol=1e-9)


def test_deeper_forests_have_lower_cross_validation_rmse(table, scored, held_out):
    shallow, medium, deep = sorted(tree_studies.search_depths(table).collect())
    assert deep.cv_rmse < medium.cv_rmse < shallow.cv_rmse
    assert [row.chosen for row in (shallow, medium, deep)] == [False, False, True]
    assert shallow.test_rmse is None and deep.test_rmse < 0.7 * held_out.arrdelay.std()
    assert deep.train_rows == len(scored) - len(held_out)


@pytest.mark.parametrize("count", [0, 3, 9])
def test_training_with_fewer_rows_than_categories(spark, tables, count):
    flights_df = make_dataframe(spark, "flights", tables["flights"][:count])
    settings = Settings(max_depth=2, forest_trees=2, boosted_trees=1)
    airports_df = make_dataframe(spark, "airports", tables["airports"])
    small_table = materialize_modelling_table(flights_df, airports_df, settings)
    if not count:
        with pytest.raises(ValueError, match="no training rows"):
            train_models(small_table)
        return
    models = train_models(small_table)
    assert np.isfinite(
        add_model_predictions(small_table.rows, models).select(*models).collect()
    ).all()
