"""Tests that streaming output is independent of ordering, batch boundaries, stops and restarts."""

from __future__ import annotations

import os
import random
from functools import partial

import pytest
from pytest import approx

from airlag.columns import FLIGHT_FIELDS
from airlag.models.deployed import load_live_model
from airlag.plans import sql
from airlag.plans.catalog import QUERIES, get_equivalent_sql
from airlag.settings import Settings
from airlag.sources.store import TableStore
from airlag.sources.tables import read_table, stream_table
from airlag.streaming.files import (
    PREPARED_FLIGHTS,
    REJECTED_FILES,
    prepare_arriving_files,
)
from airlag.streaming.job import StreamJob
from airlag.streaming.retraining import (
    CONTESTS,
    HISTORY,
    PromotionPolicy,
    retrain_and_promote,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.flights import (
    FEED_START,
    append_parquet_files,
    make_flight,
    random_flight,
    write_files,
)
from tests.support.stops import stop_at_commit

FEEDS = {
    "stream_score_departures": ["departures"],
    "stream_input_monitor": ["departures"],
    "stream_label_departures": ["departures", "arrivals"],
    "stream_daily_model_error": ["departures", "arrivals"],
    "stream_running_baseline": ["flights"],
    "stream_refit_ridge": ["flights"],
}


@pytest.mark.parametrize("name", FEEDS)
def test_output_is_correct_after_out_of_order_batches_and_crashes(
    spark, tables, awkward_dir, tmp_path, name
):
    data_dir = append_parquet_files(
        tmp_path / "data", {key: tables[key] for key in tables.keys() - FEEDS[name]}
    )
    run_job = partial(QUERIES[name], spark, data_dir, str(tmp_path / "job"))

    def append_batch(offset):
        append_parquet_files(
            data_dir, {feed: tables[feed][offset::3] for feed in FEEDS[name]}
        )

    append_batch(2)
    with stop_at_commit(committed=True):
        run_job()
    append_batch(0)
    with stop_at_commit():
        run_job()
    append_batch(1)

    statement = get_equivalent_sql(name)
    expected = (
        run_sql(statement, awkward_dir)
        if statement
        else QUERIES[name](spark, awkward_dir)
    )
    assert_same_rows(run_job(), expected)
    assert TableStore(spark, str(tmp_path / "job")).version == 3


def test_each_landed_file_is_processed_exactly_once(
    spark, tables, awkward_dir, tmp_path
):
    files = {}
    for line in sorted(tables["flight_lines"], key=lambda line: line["line_no"]):
        files.setdefault(line["file_name"], []).append(line["line_text"])
    file_names = list(files)
    landing_dir = tmp_path / "landing"
    airports_df = read_table(spark, awkward_dir, "airports")
    job = prepare_arriving_files(
        write_files(landing_dir, {}), airports_df, str(tmp_path / "job")
    )
    assert job.catch_up().read(PREPARED_FLIGHTS).isEmpty()

    write_files(landing_dir, {name: files[name] for name in file_names[::2]})
    with stop_at_commit(committed=True):
        job.catch_up()
    write_files(landing_dir, {name: files[name] for name in file_names[1::2]})
    os.utime(landing_dir / file_names[1], (1e9, 1e9))
    store = job.catch_up()

    prepared_df = store.read(PREPARED_FLIGHTS)
    clean_sql = sql.select_clean(
        sql.select_csv_rows("flight_lines", FLIGHT_FIELDS), keep="file_name"
    )
    statement = f"SELECT {', '.join(prepared_df.columns)} FROM {clean_sql}"
    assert_same_rows(prepared_df, run_sql(statement, awkward_dir))
    rejected_files = sorted(
        row.file_name for row in store.read(REJECTED_FILES).collect()
    )
    assert rejected_files == ["headless.csv", "narrow.csv"]


def test_running_job_picks_up_new_files_and_requires_checkpoint_to_resume(
    spark, tables, tmp_path
):
    data_dir = append_parquet_files(
        tmp_path / "data", {"arrivals": tables["arrivals"][:5]}
    )

    def count_rows(store, batch_df):
        store.notes["rows"] = store.notes.get("rows", 0) + batch_df.count()

    stream_df = stream_table(spark, data_dir, "arrivals")
    query = StreamJob(stream_df, str(tmp_path / "job"), count_rows).start(
        "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_parquet_files(data_dir, {"arrivals": tables["arrivals"][:7]})
        query.processAllAvailable()
    finally:
        query.stop()
    assert TableStore(spark, str(tmp_path / "job")).notes == {"rows": 12, "batch": 1}

    TableStore(spark, str(tmp_path / "copy")).commit(rows=12, batch=1)
    with pytest.raises(FileNotFoundError, match="counted twice"):
        StreamJob(stream_df, str(tmp_path / "copy"), count_rows).catch_up()


def test_model_retrained_on_new_carrier_is_promoted(spark, tables, tmp_path):
    rng = random.Random(3)
    job_dir = str(tmp_path / "job")
    static_tables = {"flights": tables["flights"][:600], "airports": tables["airports"]}
    data_dir = append_parquet_files(tmp_path / "data", static_tables)

    def append_flight_events(flight_ids):
        """Append synthetic departures and arrivals for a new carrier with 40 minutes of extra delay."""
        overrides = {
            "uniquecarrier": "SLOW",
            "takeoff_at": FEED_START,
            "reported_at": FEED_START,
        }
        departures = [
            random_flight(rng, flight_id, FEED_START.date()) | overrides
            for flight_id in flight_ids
        ]
        arrivals = [
            flight
            | {
                "message_id": flight["flight_id"],
                "arrdelay": str(int(flight["arrdelay"]) + 40),
            }
            for flight in departures
        ]
        append_parquet_files(
            data_dir, events := {"departures": departures, "arrivals": arrivals}
        )
        return events

    def run_retraining():
        stream_dfs = (
            stream_table(spark, data_dir, name) for name in ("departures", "arrivals")
        )
        static_dfs = (read_table(spark, data_dir, name) for name in static_tables)
        settings = Settings(forest_trees=3, boosted_trees=1, max_depth=3)
        policy = PromotionPolicy(min_improvement=0.2)
        store = retrain_and_promote(
            *stream_dfs, *static_dfs, job_dir, settings, policy
        ).catch_up()
        winners = sorted(store.read(CONTESTS).filter("goes_live").collect())
        return [row.role for row in winners], load_live_model(store)

    append_flight_events(range(10_000, 10_020))
    winners, first_model = run_retraining()
    assert winners == ["challenger"] and "SLOW" not in first_model.carriers

    messages = append_flight_events(range(20_000, 20_200))
    winners, second_model = run_retraining()
    assert winners == ["challenger", "challenger"] and "SLOW" in second_model.carriers

    append_parquet_files(data_dir, messages)
    assert run_retraining() == (
        winners,
        second_model,
    ), "messages that are sent again start no training"

    append_flight_events(range(30_000, 30_200))
    winners, third_model = run_retraining()
    assert (
        winners == ["challenger", "challenger", "incumbent"]
        and third_model == second_model
    )
    assert len(list((tmp_path / "job" / "_versions" / HISTORY).iterdir())) == 1


def test_retracted_label_is_fully_removed_from_daily_errors(spark, tables, tmp_path):
    weights = [{"model_name": "zero", "term": "intercept", "weight": 0.0}]
    flights = [
        make_flight(n) | {"takeoff_at": FEED_START, "reported_at": FEED_START}
        for n in (1, 2)
    ]
    initial_tables = {
        "airports": tables["airports"],
        "model_weights": weights,
        "departures": flights,
    }
    data_dir = append_parquet_files(tmp_path / "data", initial_tables)
    job_dir = str(tmp_path / "job")

    def process_arrivals(*labels):
        arrivals = [
            {
                "flight_id": flight_id,
                "message_id": message_id,
                "reported_at": FEED_START,
                "arrdelay": delay,
            }
            for flight_id, message_id, delay in labels
        ]
        append_parquet_files(data_dir, {"arrivals": arrivals})
        (row,) = QUERIES["stream_daily_model_error"](spark, data_dir, job_dir).collect()
        return row[2:]

    assert process_arrivals((1, 1, "1e30"), (2, 2, "7")) == approx(
        (2, 2, 1e30 / 2**0.5, -5e29)
    )
    assert process_arrivals((1, 3, "1")) == (2, 2, 5.0, -4.0)
    assert process_arrivals((1, 4, "NA"), (2, 0, "99")) == (2, 1, 7.0, -7.0)
