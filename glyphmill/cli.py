"""Command-line interface with one subcommand per job. Each prints its result as a single line of JSON."""

from __future__ import annotations

import argparse
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.errors import GlyphmillError
from glyphmill.functions.common import nan_to_null
from glyphmill.plans import classify, history, prepare, promote, retrain, train
from glyphmill.plans.drift_check import check_drift
from glyphmill.session import build_session
from glyphmill.settings import Settings
from glyphmill.sources.tables import SCHEMAS
from glyphmill.sources.trees import list_folder, read_folder
from glyphmill.sources.workspace import Workspace
from glyphmill.streaming.drift import DriftMonitor
from glyphmill.streaming.replay import file_stream
from glyphmill.streaming.requests import RequestServer
from glyphmill.streaming.retrain import AutoRetrain

Arguments = argparse.Namespace


def _read_table(workspace: Workspace, path: str, table_name: str) -> DataFrame:
    return workspace.spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _read_stream(workspace: Workspace, path: str, table_name: str) -> DataFrame:
    return file_stream(
        workspace.spark,
        path,
        SCHEMAS[table_name],
        workspace.settings.streams.files_per_batch,
    )


def _dataset_summary(workspace: Workspace) -> dict:
    return {
        "n_images": workspace.dataset.read().count(),
        "baseline": workspace.dataset.baseline_path,
    }


def _run_summary(run: train.TrainedRun) -> dict:
    return {
        "run_id": run.run_id,
        "best_accuracy": run.best.test_accuracy,
        "last_epoch": asdict(run.reports[-1]),
    }


def _prepare(workspace: Workspace, args: Arguments) -> dict:
    """Overwrite the dataset and its baseline."""
    if args.idx:
        prepare.prepare_dataset_from_idx(
            workspace, list_folder(workspace.spark, args.idx)
        )
    else:
        prepare.prepare_dataset(
            workspace, _read_table(workspace, args.images, "digit_images")
        )
    return _dataset_summary(workspace)


def _add_deliveries(workspace: Workspace, args: Arguments) -> dict:
    """Upsert or append delivered images into the dataset."""
    write_deliveries = (
        prepare.append_deliveries if args.keep_duplicates else prepare.upsert_deliveries
    )
    write_deliveries(
        workspace, _read_table(workspace, args.deliveries, "delivery_rows")
    )
    return _dataset_summary(workspace)


def _check_drift(workspace: Workspace, args: Arguments) -> dict:
    """Compare the label distribution of new data with the baseline."""
    new_data = (
        workspace.dataset.read(args.split)
        if args.split
        else workspace.spark.read.parquet(args.new_data)
    )
    return asdict(
        check_drift(workspace, new_data, args.split or "new_data", args.baseline)
    )


def _train(workspace: Workspace, args: Arguments) -> dict:
    """Train on the dataset or on directories of prepared data, and record the run and its model."""
    if args.prepared:
        return {
            "last_epoch": train.train_from_prepared(
                workspace, *args.prepared, args.run_id
            )
            .tail(1)[0]
            .asDict()
        }
    return _run_summary(train.train_on_dataset(workspace, args.run_id))


def _compare_runs(workspace: Workspace, args: Arguments) -> dict:
    """Write a table comparing all recorded runs by duration, size and loss, and report the most accurate run."""
    comparison = history.compare_recorded_runs(workspace)
    best = comparison.orderBy(F.desc(nan_to_null("accuracy")), "run_id").first()
    return {
        "table": workspace.path(history.COMPARISON_TABLE),
        "n_runs": comparison.count(),
        "best": best and best.asDict(),
    }


def _promote(workspace: Workspace, args: Arguments) -> dict:
    """Register and stage the experiment's best run."""
    return {"version_no": promote.promote_best(workspace)}


def _retrain(workspace: Workspace, args: Arguments) -> dict:
    """Prepare the dataset, train a model and promote the best run."""
    raw_images = _read_table(workspace, args.images, "digit_images")
    summary = {}
    if args.if_drifted:
        drift, result = retrain.retrain_on_drift(
            workspace,
            raw_images,
            _read_table(workspace, args.if_drifted, "delivery_rows"),
        )
        summary = asdict(drift)
    else:
        result = retrain.retrain(workspace, raw_images)
    return summary | (
        {**_run_summary(result.run), "version_no": result.version_no} if result else {}
    )


def _classify(workspace: Workspace, args: Arguments) -> dict:
    """Score logged requests with the serving model."""
    responses = classify.classify_requests(
        workspace, _read_table(workspace, args.requests, "predict_requests")
    )
    return {"n_responses": responses.count()}


def _store_nested_images(workspace: Workspace, args: Arguments) -> dict:
    """Flatten and store the request images that were sent as nested arrays."""
    stored = prepare.store_nested_images(
        workspace, _read_table(workspace, args.requests, "predict_requests")
    )
    return {"n_images": stored.count()}


def _import_tracking(workspace: Workspace, args: Arguments) -> dict:
    """Import a tracking directory into the run history and the model registry."""
    files = read_folder(workspace.spark, args.folder)
    if not args.promote:
        return {"n_runs": history.import_tracking_store(workspace, files).count()}
    versions = promote.promote_from_tracking_folder(workspace, files)
    new_version = versions.where("is_new").first()
    return {
        "n_versions": versions.count(),
        "new_version": new_version and new_version.asDict(),
    }


def _serve(workspace: Workspace, args: Arguments) -> dict:
    """Score requests as their files arrive in a directory."""
    server = RequestServer(workspace)
    server.start(
        _read_stream(workspace, args.folder, "predict_requests"), every=args.every
    ).awaitTermination()
    return {"n_responses": server.responses().count()}


def _watch_drift(workspace: Workspace, args: Arguments) -> dict:
    """Check each delivery for drift as its files arrive in a directory."""
    monitor = DriftMonitor(workspace, "delivery_id", "long")
    monitor.start(
        _read_stream(workspace, args.folder, "delivery_rows"), args.every
    ).awaitTermination()
    return {"n_alerts": monitor.alerts().count()}


def _auto_retrain(workspace: Workspace, args: Arguments) -> dict:
    """Ingest incoming deliveries into the dataset, and retrain after each period in which drift is detected."""
    job = AutoRetrain(workspace)
    interval_seconds = args.every and pd.Timedelta(args.every).total_seconds()
    while True:
        job.catch_up(_read_stream(workspace, args.folder, "delivery_rows"))
        if not args.every:
            return {"n_retrainings": job.log().dropna(subset="version_no").count()}
        time.sleep(interval_seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="glyphmill", description=__doc__)
    parser.add_argument(
        "--workspace",
        required=True,
        help="root folder of everything that the jobs keep",
    )
    parser.add_argument("--settings", help="YAML file of settings")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Workspace, Arguments], dict]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    prepare_source = add_command("prepare", _prepare).add_mutually_exclusive_group(
        required=True
    )
    prepare_source.add_argument("--images", help="Parquet table of raw labelled images")
    prepare_source.add_argument("--idx", help="folder of IDX pairs")

    deliveries_parser = add_command("add-deliveries", _add_deliveries)
    deliveries_parser.add_argument("deliveries", help="Parquet table of delivered rows")
    deliveries_parser.add_argument(
        "--keep-duplicates",
        action="store_true",
        help="append every row instead of merging by id",
    )

    drift_parser = add_command("check-drift", _check_drift)
    drift_parser.add_argument(
        "--baseline", help="JSON file of label shares; by default the dataset's"
    )
    drift_source = drift_parser.add_mutually_exclusive_group(required=True)
    drift_source.add_argument(
        "--new-data", help="any Parquet table with a label column"
    )
    drift_source.add_argument("--split", help="a split of the dataset")

    train_parser = add_command("train", _train)
    train_parser.add_argument(
        "--run-id", help="id for the run; a stopped run of that id carries on"
    )
    train_parser.add_argument(
        "--prepared",
        nargs=2,
        metavar=("TRAIN", "TEST"),
        help="Parquet folders of standardised rows",
    )

    add_command("compare-runs", _compare_runs)
    add_command("promote", _promote)

    retrain_parser = add_command("retrain", _retrain)
    retrain_parser.add_argument("images", help="Parquet table of raw labelled images")
    retrain_parser.add_argument(
        "--if-drifted",
        metavar="DELIVERIES",
        help="only if these drifted, and then with them",
    )

    add_command("classify", _classify).add_argument(
        "requests", help="Parquet table of requests"
    )
    add_command("store-nested", _store_nested_images).add_argument(
        "requests", help="Parquet table of requests"
    )

    import_parser = add_command("import-tracking", _import_tracking)
    import_parser.add_argument("folder")
    import_parser.add_argument(
        "--promote", action="store_true", help="then register the experiment's best run"
    )

    for name, job in {
        "serve": _serve,
        "watch-drift": _watch_drift,
        "auto-retrain": _auto_retrain,
    }.items():
        stream_parser = add_command(name, job)
        stream_parser.add_argument("folder", help="where the Parquet files arrive")
        stream_parser.add_argument(
            "--every", help='keep running at an interval, such as "1 minute"'
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("glyphmill").setLevel(logging.INFO)
    try:
        settings = Settings.from_yaml(args.settings) if args.settings else Settings()
        print(
            json.dumps(
                args.job(Workspace(build_session(), args.workspace, settings), args)
            )
        )
    except (GlyphmillError, AnalysisException, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
