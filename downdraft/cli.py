"""The command line: ``python -m downdraft <job> ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import CLASSIFICATION, column_names
from downdraft.jobs import ingest, maintenance, two_stage
from downdraft.jobs.classification import run_classification_stage
from downdraft.jobs.regression import run_regression_stage
from downdraft.jobs.runs import RunFolder, RunSettings
from downdraft.jobs.stored_models import forecast_with_best_models
from downdraft.models.base import ModelOptions
from downdraft.models.registry import load_saved_models
from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.datasets import DatasetOptions
from downdraft.operators.indicators import add_indicators
from downdraft.session import build_session
from downdraft.sources import plain_csv
from downdraft.sources.feature_files import read_feature_files
from downdraft.sources.price_files import ALL, RESERVED_NAMES, ExtraNumericColumns
from downdraft.sources.stored_table import StoredTable
from downdraft.sources.tables import SCHEMAS
from downdraft.sources.versions import VersionLog, find_unused_folders
from downdraft.streaming.base import read_landing_stream
from downdraft.streaming.classifier_monitor import ClassifierMonitor
from downdraft.streaming.clean_bars import CleanBars
from downdraft.streaming.drop_alerts import DropAlerts
from downdraft.streaming.drop_labels import DropLabels
from downdraft.streaming.latest_indicators import LatestIndicators

STREAMS = {
    "clean": CleanBars,
    "board": LatestIndicators,
    "labels": DropLabels,
    "alerts": DropAlerts,
    "monitor": ClassifierMonitor,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Options = TypeVar("Options", RunSettings, DatasetOptions, ModelOptions)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV price files and show the first clean bars."""
    prices = ingest.load_prices(spark, args.input, _parse_extra_columns(args))
    if args.output:
        prices.publish(args.output)
    return prices.preview


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV price files into CSV feature files."""
    ingest.build_feature_files(
        spark, args.input, args.output, _parse_extra_columns(args)
    )


def classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the feature table, compare drop classifiers and publish the best one's flags."""
    settings = _resolve_settings(args)
    folder = RunFolder(spark, args.output)
    folder.features.replace(_load_features(spark, args))
    return run_classification_stage(folder, settings)


def regress(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare drop-size regressors on flagged bars. Features, flags and settings default to those of `classify`."""
    folder = RunFolder(spark, args.output)
    settings = _resolve_settings(args, folder.settings())
    candidates = None
    if args.candidates:
        candidates = plain_csv.import_candidates(spark, dict(args.candidates))
        settings = replace(settings, horizons=list(dict(args.candidates)))
    if args.features:
        folder.features.replace(_read_features(spark, args.features))
    return run_regression_stage(folder, settings, candidates)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run both stages, carrying on from an interrupted run."""
    return two_stage.run_both_stages(
        _read_bars(spark, args), args.output, _resolve_settings(args)
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each horizon's candidates as plain CSV, and print the folders."""
    folder = RunFolder(spark, args.run)
    for horizon in args.horizons or folder.settings().horizons:
        print(
            plain_csv.export_candidates(
                folder.candidates.read(horizon), horizon, args.output
            )
        )


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag and size drops with the best models and the settings of a finished run, and publish them."""
    folder = RunFolder(spark, args.run)
    settings = folder.settings()
    rows = _load_features(spark, args)
    drops = forecast_with_best_models(
        rows, folder.models, args.horizons or settings.horizons, settings.cutoffs
    )
    print(
        f"published {StoredTable(spark, args.output).replace(drops).count()} forecasts at {args.output}"
    )


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a price or feature table that `update` keeps current."""
    start = maintenance.store_features if args.features else maintenance.store_prices
    start(_read_bars(spark, args), args.output)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of new and corrected bars into a table that `store` started."""
    merge = (
        maintenance.refresh_features
        if args.features
        else maintenance.merge_price_updates
    )
    merge(spark.read.schema(SCHEMAS["bar_updates"]).parquet(args.input), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    options = {}
    if args.kind == "alerts":
        options["classifiers"] = load_saved_models(
            spark.read.parquet(args.saved_models), CLASSIFICATION, "network"
        )
    schema = SCHEMAS["classifier_scores" if args.kind == "monitor" else "price_bars"]
    STREAMS[args.kind](spark, args.output, **options).run(
        read_landing_stream(spark, args.input, schema), args.interval
    )


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders under a path that newer versions have superseded. They are safe to remove."""
    for folder in find_unused_folders(spark, args.path):
        print(folder)


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="downdraft", description="Find and size short-term price falls."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        job.set_defaults(command=command)
        for path in paths:
            job.add_argument(path)
        return job

    job = add(load, "input")
    job.add_argument(
        "--output",
        help="where to store the audit of every file, the missing values and the clean bars",
    )
    _add_extra_column_args(job)

    _add_extra_column_args(add(features, "input", "output"))

    job = add(classify, "input", "output")
    _add_feature_format_args(job)
    _add_settings_args(job)

    job = add(regress, "output")
    job.add_argument(
        "--features",
        metavar="PATH",
        help="feature files to use as the run's feature table",
    )
    job.add_argument(
        "--candidates",
        type=_horizon_and_path,
        nargs="+",
        metavar="HORIZON=PATH",
        help="CSV candidates",
    )
    _add_settings_args(job)

    job = add(run, "input", "output")
    _add_bar_format_args(job)
    _add_settings_args(job)

    add(export, "run", "output").add_argument(
        "--horizons", type=int, nargs="+", help="by default, all of the run's"
    )

    job = add(forecast, "input", "run", "output")
    job.add_argument(
        "--horizons", type=int, nargs="+", help="by default, all of the run's"
    )
    _add_feature_format_args(job)

    job = add(store, "input", "output")
    job.add_argument("--features", action="store_true", help="keep the indicators too")
    _add_bar_format_args(job)

    job = add(update, "input", "output")
    job.add_argument(
        "--features", action="store_true", help="the table was stored with --features"
    )

    job = add(stream, "input", "output")
    job.add_argument("--kind", choices=STREAMS, required=True)
    job.add_argument(
        "--interval",
        help='such as "1 minute"; without it the job stops once it has caught up',
    )
    job.add_argument(
        "--saved-models", help="the Parquet table of models for --kind alerts"
    )

    add(unused, "path")

    args = parser.parse_args(arguments)
    if args.command is stream and args.kind == "alerts" and not args.saved_models:
        parser.error("--kind alerts needs --saved-models")
    return args


def main(arguments: Sequence[str] | None = None) -> None:
    args = parse_arguments(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("downdraft").setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if result is not None:
        result.show(result.count(), truncate=40)


def _add_extra_column_args(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--extra",
        nargs="+",
        default=[],
        metavar="HEADER",
        help="further numeric CSV columns to keep",
    )
    job.add_argument(
        "--all-extra",
        action="store_true",
        help="keep every further CSV column that holds numbers",
    )


def _add_bar_format_args(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--csv",
        action="store_true",
        help="the input is CSV price files, not a Parquet table of bars",
    )
    _add_extra_column_args(job)


def _add_feature_format_args(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--features",
        action="store_true",
        help="the input is CSV features, from `features` or any tool",
    )
    _add_bar_format_args(job)


def _add_settings_args(job: argparse.ArgumentParser) -> None:
    """Options that are left out keep their defaults, or the values stored with the run."""
    group = job.add_argument_group("settings", argument_default=argparse.SUPPRESS)
    for name, kind in {
        "--horizons": int,
        "--learning-rates": float,
        "--batch-sizes": int,
    }.items():
        group.add_argument(name, type=kind, nargs="+")
    for name in (
        "--seed",
        "--epochs",
        "--block-rows",
        "--trees",
        "--max-depth",
        "--max-bins",
        "--kernel-features",
    ):
        group.add_argument(name, type=int)
    for name in "--drop-pct", "--train-fraction":
        group.add_argument(name, type=float)
    group.add_argument("--split-by", choices=["position", "time"])
    group.add_argument("--scale-on", choices=["all", "train"])
    group.add_argument("--weighting", choices=["uniform", "positive"])
    group.add_argument("--drops-only", action="store_true")
    group.add_argument("--target-follows-horizon", action="store_true")


def _resolve_settings(
    args: argparse.Namespace, defaults: RunSettings = RunSettings()
) -> RunSettings:
    def overridden(options: Options) -> Options:
        given = {
            field.name: getattr(args, field.name)
            for field in fields(options)
            if field.name in args
        }
        return replace(options, **given)

    return replace(
        overridden(defaults),
        dataset=overridden(defaults.dataset),
        models=overridden(defaults.models),
    )


def _horizon_and_path(text: str) -> tuple[int, str]:
    horizon, path = text.split("=", 1)
    return int(horizon), path


def _parse_extra_columns(args: argparse.Namespace) -> ExtraNumericColumns:
    return ALL if args.all_extra else column_names(args.extra, RESERVED_NAMES)


def _read_features(spark: SparkSession, path: str) -> DataFrame:
    if VersionLog(spark, path).count():
        return read_feature_files(spark, path).withColumnRenamed("bar_no", "bar_id")
    return plain_csv.read_feature_csv(spark, path)


def _load_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _read_features(spark, args.input)
        if args.features
        else add_indicators(drop_incomplete(_read_bars(spark, args)))
    )


def _read_bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return ingest.load_prices(
            spark, args.input, _parse_extra_columns(args)
        ).numbered_bars()
    return spark.read.parquet(args.input)
