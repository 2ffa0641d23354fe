"""Load flight and weather files into a store, build features from them, and train delay models."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from gatecast.ml.backtest import backtest_by_month
from gatecast.ml.logistic import Logistic
from gatecast.ml.persistence import load_model
from gatecast.ml.tuning import FULL_FOREST_GRID, SMALL_FOREST_GRID
from gatecast.plans import (
    features,
    loading,
    preparation,
    profile,
    scoring,
    setup,
    study,
    training,
    updates,
    weather,
)
from gatecast.plans.database import export_to_training_set, feeds_to_database
from gatecast.schemas import (
    DEFAULT_MONTH,
    DEFAULT_ORIGIN,
    DEFAULT_SEED,
    FEATURES,
    FLIGHT_FEED,
    FLIGHTS,
    STORE_TABLES,
    WEATHER,
    WEATHER_FEED,
    WEATHER_FEED_FIELDS,
)
from gatecast.session import build_session, checkpoint_rows
from gatecast.sources.archives import read_flight_feed
from gatecast.sources.csv_files import read_csv, stage_csv_files
from gatecast.sources.database import Database, options_from_environment
from gatecast.sources.staging import Staging
from gatecast.sources.store import Store
from gatecast.sources.tables import stream_files
from gatecast.streaming import flights as flight_streams
from gatecast.streaming import weather as weather_streams
from gatecast.streaming.matching import match_flights_to_weather
from gatecast.streaming.scoring import score_flights

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
# A command operates on a store and may return a small DataFrame to display.
Command = Callable[[Store, Arguments], DataFrame | None]

_DEFAULT_SHOW_ROWS = 100
_MAIN_TABLES = {table.name: table for table in STORE_TABLES}
_FOREST_GRIDS = {"small": SMALL_FOREST_GRID, "full": FULL_FOREST_GRID}
_SINGLE_INPUT_STREAMS = {
    "clean-weather": (weather_streams.clean_reports, WEATHER_FEED),
    "hourly-weather": (weather_streams.track_hourly_weather, WEATHER),
    "load-flights": (flight_streams.load_deliveries, FLIGHT_FEED),
    "diversion-rates": (flight_streams.track_diversion_rates, FLIGHTS),
}


def _parse_or_all(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    return lambda text: None if text == "all" else parse(text)


_OPTIONS: dict[str, dict[str, Any]] = {
    "flights": {"required": True, "help": "file, folder or glob of flight files"},
    "reports": {
        "required": True,
        "help": "file, folder or glob of raw station CSV files",
    },
    "weather": {"required": True, "help": "file, folder or glob of cleaned weather"},
    "source": {"required": True, "help": "folder in which Parquet files arrive"},
    "features": {
        "help": "Parquet folder, 'csv:' and an export's folder, or 'database' (default: the store)"
    },
    "export": {
        "help": "folder of a CSV export (default: export the database's feature table)"
    },
    "from-database": {
        "action": "store_true",
        "help": "read flights and weather from the database",
    },
    "refresh": {
        "action": "store_true",
        "help": "also bring the feature table up to date",
    },
    "tables": {"required": True, "nargs": "+", "choices": _MAIN_TABLES},
    "origin": {
        "type": _parse_or_all(str),
        "default": DEFAULT_ORIGIN,
        "help": "airport code, or 'all'",
    },
    "month": {
        "type": _parse_or_all(int),
        "default": DEFAULT_MONTH,
        "help": "1 to 12, or 'all'",
    },
    "station": {"help": "name to give to the reporting station"},
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields; files cannot be split",
    },
    "seed": {"type": int, "default": DEFAULT_SEED},
    "complete-only": {
        "action": "store_true",
        "help": "leave out rows with a null feature",
    },
    "encoded-only": {
        "action": "store_true",
        "help": "do not spell out the design matrix",
    },
    "search": {"required": True, "choices": study.SEARCHES},
    "forest-grid": {"choices": _FOREST_GRIDS, "default": "full"},
    "model": {"default": "logistic", "help": "name of a model in the store"},
    "table": {"required": True, "help": "name of a table in the store"},
    "job": {"required": True, "choices": _SINGLE_INPUT_STREAMS},
    "every": {
        "help": "trigger interval such as '1 minute' (default: stop when caught up)"
    },
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _get_database(store: Store) -> Database:
    if "url" not in (options := options_from_environment()):
        raise SystemExit("Set GATECAST_JDBC_URL to the database")
    return Database(store.spark, options)


def _read_features(store: Store, args: Arguments) -> DataFrame:
    if not args.features:
        return store.read(FEATURES.name)
    # Jobs make several passes, so checkpoint to avoid re-querying the database or re-parsing the CSV.
    if args.features == "database":
        return checkpoint_rows(_get_database(store).read_table(FEATURES))
    if args.features.startswith("csv:"):
        return checkpoint_rows(
            read_csv(store.spark, args.features.removeprefix("csv:"), FEATURES.schema)
        )
    return store.spark.read.parquet(args.features)


def _build_study(args: Arguments, **kwargs: Any) -> study.Study:
    return study.Study(
        args.flights,
        args.reports,
        args.origin,
        args.month,
        args.station,
        args.multiline,
        **kwargs,
    )


@_register_command("setup")
def _setup(store: Store, args: Arguments) -> DataFrame:
    """Create any missing tables in the store."""
    return setup.ensure_tables(store)


@_register_command("clean-weather", "reports", "month", "station", "multiline")
def _clean_weather(store: Store, args: Arguments) -> None:
    """Parse station reports into a cleaned weather file and print the output directory."""
    print(
        weather.clean_weather(
            args.reports, store, args.month, args.station, args.multiline
        )
    )
    if undated_count := store.read(weather.UNDATED_REPORTS).count():
        log.warning(
            "%d reports have no readable date; see %s",
            undated_count,
            weather.UNDATED_REPORTS.name,
        )


@_register_command("load", "flights", "weather", "origin", "multiline")
def _load(store: Store, args: Arguments) -> DataFrame:
    """Load flight files and cleaned weather atomically, and show rejected row counts by reason."""
    loading.load_raw_tables(
        store, args.flights, args.weather, args.origin, args.multiline
    )
    return store.read(loading.SET_ASIDE).groupBy("reason").count()


@_register_command("publish-files", "flights")
def _publish_files(store: Store, args: Arguments) -> DataFrame:
    """Publish flight files with no invalid rows, and show the files that were not published."""
    feed = read_flight_feed(store.spark, args.flights)
    return loading.publish_validated_files(store, feed).where("NOT published")


@_register_command("merge-corrections", "flights", "refresh")
def _merge_corrections(store: Store, args: Arguments) -> DataFrame:
    """Upsert the latest version of each flight into the store."""
    merge = updates.apply_flight_delivery if args.refresh else loading.merge_corrections
    merge(store, read_flight_feed(store.spark, args.flights))
    return store.read(loading.LAST_MERGE).groupBy("outcome").count()


@_register_command("append-weather", "reports", "multiline", "refresh")
def _append_weather(store: Store, args: Arguments) -> None:
    """Append station reports that are not already in the store."""
    append = (
        updates.apply_weather_delivery
        if args.refresh
        else weather.append_new_observations
    )
    with Staging(store.spark) as staging:
        append(
            store,
            stage_csv_files(staging, args.reports, WEATHER_FEED_FIELDS, args.multiline),
        )


@_register_command("build-features", "origin", "from-database")
def _build_features(store: Store, args: Arguments) -> None:
    """Rebuild the feature table."""
    if args.from_database:
        raw_dfs = [
            checkpoint_rows(_get_database(store).read_table(table))
            for table in (FLIGHTS, WEATHER)
        ]
        features.publish_features(store, *raw_dfs, args.origin)
    else:
        features.build_feature_table(store, args.origin)


@_register_command("refresh-features")
def _refresh_features(store: Store, args: Arguments) -> None:
    """Recompute features for the days whose flights or weather have changed."""
    features.refresh_feature_table(store)


@_register_command("export-features", "features")
def _export_features(store: Store, args: Arguments) -> None:
    """Export the feature table as CSV and print the output directory."""
    features.export_features(_read_features(store, args), store)
    print(store.export(features.FEATURE_EXPORT).path)


@_register_command("to-database", "tables")
def _to_database(store: Store, args: Arguments) -> None:
    """Atomically insert the selected main tables into the database at GATECAST_JDBC_URL."""
    snapshot = store.snapshot()
    tables = map(_MAIN_TABLES.get, args.tables)
    print(
        *_get_database(store).write_together(
            *[(table, snapshot.read(table)) for table in tables]
        )
    )


@_register_command(
    "ingest-database", "flights", "reports", "origin", "month", "station", "multiline"
)
def _ingest_database(store: Store, args: Arguments) -> DataFrame:
    """Run the pipeline from raw files to the database's feature table, and show control totals."""
    return feeds_to_database(store, _build_study(args), _get_database(store))


@_register_command("explore", "export", "seed")
def _explore(store: Store, args: Arguments) -> DataFrame:
    """Profile, split and preprocess a CSV export, exporting from the database if none is given."""
    export_to_training_set(args.export or _get_database(store), store, args.seed)
    return store.read(preparation.SPLIT_REPORT)


@_register_command("profile", "features")
def _profile(store: Store, args: Arguments) -> DataFrame:
    """Write data profiling reports for a feature table."""
    return profile.profile_features(_read_features(store, args), store)


@_register_command("prepare", "features", "seed", "complete-only", "encoded-only")
def _prepare(store: Store, args: Arguments) -> DataFrame:
    """Split, encode and scale a feature table."""
    features_df = _read_features(store, args)
    dense = not args.encoded_only
    preparation.prepare_training_set(
        features_df, store, args.seed, args.complete_only, dense
    )
    return store.read(preparation.SPLIT_REPORT)


@_register_command("export-splits")
def _export_splits(store: Store, args: Arguments) -> None:
    """Export each prepared split's features, design matrix and labels as CSV, and print the directory."""
    preparation.export_prepared_splits(store, store)
    print(store.export(preparation.SPLIT_EXPORT).path)


@_register_command("train", "seed")
def _train(store: Store, args: Arguments) -> DataFrame:
    """Fit and evaluate the logistic regression and random forest models on the prepared splits."""
    return training.train_and_evaluate(store, store, args.seed)


@_register_command("tune", "search", "forest-grid", "seed")
def _tune(store: Store, args: Arguments) -> DataFrame:
    """Run a grid search on the prepared splits and save the best model under the search name."""
    splits = training.Splits.load(store)
    study.run_search(
        args.search, splits, store, args.seed, _FOREST_GRIDS[args.forest_grid]
    )
    results = store.read(f"{args.search}_results")
    *_, score_col, is_best_col = results.columns
    return results.orderBy([is_best_col, score_col], ascending=False)


@_register_command("backtest", "features")
def _backtest(store: Store, args: Arguments) -> DataFrame:
    """Backtest logistic regression by month, training on all flights before each month."""
    store.publish(
        {"backtest": backtest_by_month(_read_features(store, args), Logistic())}
    )
    return store.read("backtest").orderBy("month_start", ascending=False)


@_register_command("train-per-origin", "features")
def _train_per_origin(store: Store, args: Arguments) -> DataFrame:
    """Fit one logistic regression model per origin airport."""
    return training.train_per_origin(_read_features(store, args), store)


@_register_command("explain", "features")
def _explain(store: Store, args: Arguments) -> DataFrame:
    """Explain the trained random forest's prediction for each flight."""
    forest = load_model(store.spark, store.location("forest"))
    return training.explain_forest(forest, _read_features(store, args), store)


@_register_command("score", "model", "features")
def _score(store: Store, args: Arguments) -> DataFrame:
    """Score flights with a saved model and append the results to the prediction log."""
    predictions = scoring.write_predictions(
        store, store.location(args.model), _read_features(store, args)
    )
    return predictions.groupBy("predicted_label").count()


@_register_command(
    "ingest", "flights", "reports", "origin", "month", "station", "multiline"
)
def _ingest(store: Store, args: Arguments) -> None:
    """Run the pipeline from raw files to the feature table."""
    study.feeds_to_features(store, _build_study(args))


@_register_command(
    "ingest-score",
    "flights",
    "reports",
    "origin",
    "month",
    "station",
    "multiline",
    "model",
)
def _ingest_and_score(store: Store, args: Arguments) -> DataFrame:
    """Run the pipeline from raw files to the prediction log, and show flight counts by status."""
    statuses = study.feeds_to_predictions(
        store, _build_study(args), store.location(args.model)
    )
    return statuses.groupBy("status").count()


@_register_command(
    "study",
    "flights",
    "reports",
    "origin",
    "month",
    "station",
    "multiline",
    "seed",
    "forest-grid",
)
def _run_study(store: Store, args: Arguments) -> DataFrame:
    """Run the pipeline from raw files to tuned models."""
    config = _build_study(
        args, seed=args.seed, forest_grid=_FOREST_GRIDS[args.forest_grid]
    )
    return study.feeds_to_tuned_models(store, config)


@_register_command("stream", "job", "source", "every")
def _stream(store: Store, args: Arguments) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    start_query, table = _SINGLE_INPUT_STREAMS[args.job]
    start_query(
        store, stream_files(store.spark, args.source, table), args.every
    ).awaitTermination()


@_register_command("stream-matches", "flights", "weather", "every")
def _stream_matches(store: Store, args: Arguments) -> None:
    """Join streaming flights to streaming weather observations, both read from Parquet files."""
    flights = stream_files(store.spark, args.flights, FLIGHTS)
    observations = stream_files(store.spark, args.weather, WEATHER)
    match_flights_to_weather(
        store, flights, observations, args.every
    ).awaitTermination()


@_register_command("stream-scores", "model", "source", "every")
def _stream_scores(store: Store, args: Arguments) -> None:
    """Score a stream of feature rows."""
    feature_stream = stream_files(store.spark, args.source, FEATURES)
    score_flights(
        store, store.location(args.model), feature_stream, args.every
    ).awaitTermination()


@_register_command("show", "table")
def _show(store: Store, args: Arguments) -> DataFrame:
    """Preview the rows of a table or report."""
    return store.read(args.table)


@_register_command("tables")
def _list_tables(store: Store, args: Arguments) -> None:
    """List the store's tables and reports."""
    print(*sorted(store.snapshot().tables), sep="\n")


@_register_command("compact", "table")
def _compact(store: Store, args: Arguments) -> None:
    """Compact the small files in a table with frequent appends."""
    setup.compact(store, args.table)


@_register_command("unused-folders")
def _list_unused_folders(store: Store, args: Arguments) -> None:
    """List orphaned directories that are no longer referenced by any table."""
    print(*store.unused_folders(), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gatecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("store", help="root folder of the store")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatecast").setLevel(logging.INFO)
    report = args.run(Store(build_session(), args.store), args)
    if report is not None:
        report.show(_DEFAULT_SHOW_ROWS, truncate=False)
