"""Predict flight delays with Spark: load files, compare models, score flights and run reports."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airlag.columns import OUTCOME_COLUMNS
from airlag.jobs import compare, history, ingest, scoring
from airlag.jobs.resumable import ResumableComparison, SettingsMismatchError
from airlag.plans.catalog import QUERIES
from airlag.plans.inputs import read_flights_and_airports
from airlag.reports.data_quality import check_files
from airlag.settings import LEGACY, STANDARD, Settings
from airlag.sources.csv_files import MissingColumnsError, read_airport_file, read_lines
from airlag.sources.store import NotStoredError, TableStore
from airlag.sources.tables import read_table
from airlag.streaming.files import prepare_arriving_files

Command = Callable[[Namespace], None]

_ARGUMENTS = {
    "flights": {"help": "folder or glob of headed flight CSV files"},
    "airports": {"help": "headed airport CSV file"},
    "data_dir": {"help": "folder of the raw Parquet tables"},
    "folder": {"help": "folder in which the job keeps its tables"},
    "model_folder": {"help": "folder of the stored model"},
    "parquet": {"help": "Parquet file or folder of a table of your own"},
    "key": {"help": "column by which the rows are split"},
    "label": {"help": "column to predict"},
    "table": {"help": "name of a stored table"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the queries command"},
    "--label": {
        "choices": OUTCOME_COLUMNS,
        "default": STANDARD.label,
        "help": "what to predict",
    },
    "--seed": {
        "type": int,
        "default": STANDARD.seed,
        "help": "seed of the split and the trees",
    },
    "--legacy": {
        "action": "store_true",
        "help": "lenient clocks and the wider tree features",
    },
    "--skip-rejected": {
        "action": "store_true",
        "help": "leave out files that lack a column",
    },
    "--exported": {
        "action": "store_true",
        "help": "quoted fields may be empty or span lines",
    },
    "--resume-in": {
        "metavar": "FOLDER",
        "help": "store finished stages here and reuse them",
    },
    "--folder": {"help": "where a storing or streaming query keeps its tables"},
    "--weights": {
        "metavar": "FOLDER",
        "help": "score with the weights published to this folder",
    },
    "--numeric": {"nargs": "+", "default": (), "help": "numeric feature columns"},
    "--categories": {
        "nargs": "+",
        "default": (),
        "help": "categorical feature columns",
    },
    "--interval": {"help": "keep watching at this interval, such as '1 minute'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}
_SETTINGS = ("--label", "--seed", "--legacy")
_RESULT = ("--output", "--rows")


def _spark() -> SparkSession:
    return (
        SparkSession.builder.appName("airlag")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _settings(args: Namespace) -> Settings:
    return replace(
        LEGACY if args.legacy else STANDARD, label=args.label, seed=args.seed
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _compare(args: Namespace) -> None:
    """Train three models on CSV files and print their errors beside the baseline."""
    spark, settings = _spark(), _settings(args)
    paths = (args.flights, args.airports)
    options = (args.skip_rejected, args.exported)
    if not args.resume_in:
        compare.compare_files(spark, *paths, settings, *options)
        return
    job = ResumableComparison(spark, args.resume_in, settings)
    inputs = () if job.is_prepared else compare.read_files(spark, *paths, *options)
    job.run(*inputs).show()


def _compare_columns(args: Namespace) -> None:
    """Train and compare the three models on a table, a label and features of your own."""
    settings = Settings(args.label, args.numeric, args.categories, seed=args.seed)
    df = _spark().read.parquet(args.parquet)
    print(compare.compare_columns(df, args.key, settings).to_text())


def _check_files(args: Namespace) -> None:
    """Check the name, the header and the line shapes of every file in a flight folder."""
    _output_result(check_files(read_lines(_spark(), args.flights), "file_path"), args)


def _load_flights(args: Namespace) -> None:
    """Load flight CSV files into a stored, typed table."""
    print(
        f"{ingest.load_flights(_spark(), args.flights, args.folder).count()} flights stored"
    )


def _load_airports(args: Namespace) -> None:
    """Load the airport CSV file into a stored table of coordinates."""
    print(
        f"{ingest.load_airports(_spark(), args.airports, args.folder).count()} airports stored"
    )


def _watch(args: Namespace) -> None:
    """Prepare the flight CSV files that have landed since the last run."""
    airports = read_airport_file(_spark(), args.airports)
    job = prepare_arriving_files(args.flights, airports, args.folder)
    if args.interval:
        job.start(args.interval).awaitTermination()
    else:
        job.catch_up()


def _prepare(args: Namespace) -> None:
    """Store the flight history, its modelling table and its carrier index."""
    flights, airports = read_flights_and_airports(_spark(), args.data_dir)
    history.store_flights(flights, args.folder)
    history.store_modelling_table(flights, airports, args.folder, _settings(args))


def _correct(args: Namespace) -> None:
    """Apply the corrections to what prepare has stored."""
    corrections = read_table(_spark(), args.data_dir, "flight_corrections")
    airports = read_table(_spark(), args.data_dir, "airports")
    history.correct_flights(corrections, args.folder)
    history.correct_modelling_table(corrections, airports, args.folder)


def _train(args: Namespace) -> None:
    """Compare the three models and store the best one."""
    flights, airports = read_flights_and_airports(_spark(), args.data_dir)
    comparison = scoring.deploy_best_model(
        flights, airports, args.model_folder, _settings(args)
    )
    print(comparison.to_text())


def _score(args: Namespace) -> None:
    """Store the stored model's predictions for the departures."""
    departures = read_table(_spark(), args.data_dir, "departures")
    airports = read_table(_spark(), args.data_dir, "airports")
    scored = scoring.score_with_live_model(
        departures, airports, args.model_folder, args.folder
    )
    print(f"{scored.count()} predictions stored")


def _show(args: Namespace) -> None:
    """Show or export a stored table."""
    _output_result(TableStore(_spark(), args.folder).read(args.table), args)


def _query(args: Namespace) -> None:
    """Run a named query."""
    query = QUERIES[args.name]
    options = {
        name: value for name in ("folder", "weights") if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"airlag: {args.name} takes no --{name}")
    _output_result(query(_spark(), args.data_dir, **options), args)


def _queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "compare": (
        _compare,
        (
            "flights",
            "airports",
            *_SETTINGS,
            "--skip-rejected",
            "--exported",
            "--resume-in",
        ),
    ),
    "compare-columns": (
        _compare_columns,
        ("parquet", "key", "label", "--numeric", "--categories", "--seed"),
    ),
    "check-files": (_check_files, ("flights", *_RESULT)),
    "load-flights": (_load_flights, ("flights", "folder")),
    "load-airports": (_load_airports, ("airports", "folder")),
    "watch": (_watch, ("flights", "airports", "folder", "--interval")),
    "prepare": (_prepare, ("data_dir", "folder", *_SETTINGS)),
    "correct": (_correct, ("data_dir", "folder")),
    "train": (_train, ("data_dir", "model_folder", *_SETTINGS)),
    "score": (_score, ("data_dir", "model_folder", "folder")),
    "show": (_show, ("folder", "table", *_RESULT)),
    "query": (_query, ("name", "data_dir", "--folder", "--weights", *_RESULT)),
    "queries": (_queries, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="airlag", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (MissingColumnsError, NotStoredError, SettingsMismatchError) as exc:
        raise SystemExit(f"airlag: {exc}") from exc
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"airlag: {exc.getMessage()}") from exc
