"""Command-line interface for scheduled jobs. Run with ``python -m safetylake <command>`` or via spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from safetylake.analytics.dashboard import build_panels
from safetylake.analytics.selection import Selection
from safetylake.errors import SafetyLakeError
from safetylake.model import serving
from safetylake.model.preparation import MIN_CATEGORY_ROWS
from safetylake.model.registry import ModelRegistry
from safetylake.model.splits import (
    DEFAULT_WINDOWS,
    RECENT_AFTER,
    TimeWindows,
    filter_rows_after,
)
from safetylake.monitoring.history import ReportStore
from safetylake.plans import retraining
from safetylake.plans.refresh import (
    LAYOUTS,
    STEPS,
    DataFolder,
    RefreshPipeline,
    RefreshSettings,
)
from safetylake.plans.training import TrainingSettings, train_model_version, utc_now
from safetylake.session import build_session
from safetylake.sources.prediction_log import read_lines
from safetylake.storage import Folder
from safetylake.streaming import jobs
from safetylake.warehouse.schema import MODEL_TABLE
from safetylake.warehouse.store import Warehouse

Options = TypeVar("Options")

_STREAMS = {
    "intake": jobs.RequestIntake,
    "score": jobs.RequestScoring,
    "metrics": jobs.HourlyServiceMetrics,
    "latency": jobs.DailyLatency,
}

_log = logging.getLogger(__name__)


def _get_registry(lake: Folder) -> ModelRegistry:
    return ModelRegistry(lake / "registry")


def _get_reports_folder(lake: Folder) -> Folder:
    return lake / "monitoring"


def _read_labelled_table(lake: Folder, args: argparse.Namespace) -> DataFrame:
    return (
        lake.spark.read.parquet(args.table)
        if args.table
        else Warehouse(lake).latest().read(MODEL_TABLE)
    )


def _read_prediction_log(lake: Folder, args: argparse.Namespace) -> DataFrame | None:
    return (
        read_lines(Folder(lake.spark, args.prediction_log))
        if args.prediction_log
        else None
    )


def _training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        TimeWindows(args.valid_from, args.test_from),
        min_category_rows=args.min_category_rows,
    )


def _apply_overrides(options: Options, args: argparse.Namespace) -> Options:
    """Return a copy of the dataclass with fields overridden by any values given on the command line."""
    return replace(
        options,
        **{
            name: value
            for name in asdict(options)
            if (value := getattr(args, name)) is not None
        },
    )


def _refresh(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    run_id = args.run_id or f"{utc_now():%Y%m%dT%H%M%SZ}"
    data_folder, settings = (
        _apply_overrides(config_cls.of_run(lake, run_id), args)
        for config_cls in (DataFolder, RefreshSettings)
    )
    pipeline = RefreshPipeline(lake, run_id, data_folder, settings, args.database)
    pipeline.run(pipeline.remaining_steps() if args.resume else args.step or STEPS)
    return {
        "run_id": pipeline.run_id,
        "published_run": pipeline.warehouse.published_run(),
        "database": pipeline.warehouse.database,
    }


def _dashboard(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    panels_df = build_panels(
        Warehouse(lake), {"chosen": _apply_overrides(Selection(), args)}
    ).drop("selection")
    result_df = (
        Folder(lake.spark, args.output).write_table(panels_df)
        if args.output
        else panels_df
    )
    return result_df.filter("panel = 'total'").drop("panel", "level").first().asDict()


def _train(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    metadata = train_model_version(
        _read_labelled_table(lake, args), _get_registry(lake), _training_settings(args)
    ).metadata
    return metadata["decision"] | {"metrics": metadata["metrics"]}


def _retrain(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    result = retraining.retrain_if_needed(
        _read_labelled_table(lake, args),
        _get_registry(lake),
        _get_reports_folder(lake),
        _read_prediction_log(lake, args),
        force=args.force,
        settings=_training_settings(args),
    )
    return {
        "check": result.report and result.report.verdict(),
        "training": result.trained and result.trained.metadata["decision"],
    }


def _monitor(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    batch_df = filter_rows_after(_read_labelled_table(lake, args), args.after)
    report = retraining.check_labelled_batch(
        batch_df, _get_registry(lake).champion(), _read_prediction_log(lake, args)
    )
    ReportStore(_get_reports_folder(lake)).add(report, "labelled_batch")
    return report.verdict()


def _monitor_log(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    baseline = retraining.load_baseline(_get_registry(lake).champion())
    report = retraining.check_prediction_log(
        _read_prediction_log(lake, args), baseline, utc_now()
    )
    ReportStore(_get_reports_folder(lake)).add(report, "prediction_log")
    return report.verdict()


def _score(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    champion = _get_registry(lake).champion()
    scored_df = Folder(lake.spark, args.output).write_table(
        champion.score(_read_labelled_table(lake, args))
    )
    return {"model_version": champion.version, "rows": scored_df.count()}


def _answer_requests(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    champion = _get_registry(lake).champion()
    log_folder = Folder(lake.spark, args.prediction_log)
    serving.score_and_log_requests(
        lake.spark.read.parquet(args.requests), champion, log_folder
    )
    return {
        "model_version": champion.version,
        "log_lines": read_lines(log_folder).count(),
    }


def _stream(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    folders = Folder(lake.spark, args.inbox), lake / "streams" / args.kind
    model_args = [_get_registry(lake).champion()] if args.kind == "score" else []
    job = _STREAMS[args.kind](*folders, *model_args)
    job.start(args.interval).awaitTermination()
    return {"stored_rows": job.result().count()}


def _roll_back(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    return asdict(_get_registry(lake).roll_back(args.version))


def _show(lake: Folder, args: argparse.Namespace) -> dict[str, Any]:
    if args.subject == "champion":
        return _get_registry(lake).champion().metadata
    store = ReportStore(_get_reports_folder(lake))
    return (
        store.read(args.number)
        if args.subject == "report"
        else {"reports": store.summaries()}
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="safetylake", description="Run one job on a lake folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    table_options, training_options, log_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    table_options.add_argument(
        "--table",
        help="Parquet table of collisions; default: the lake's published model table",
    )
    training_options.add_argument(
        "--valid-from", type=datetime.fromisoformat, default=DEFAULT_WINDOWS.valid_from
    )
    training_options.add_argument(
        "--test-from", type=datetime.fromisoformat, default=DEFAULT_WINDOWS.test_from
    )
    training_options.add_argument(
        "--min-category-rows",
        type=int,
        default=MIN_CATEGORY_ROWS,
        help="that make a value frequent",
    )
    log_options.add_argument(
        "--prediction-log",
        help="JSON lines of the scoring service, for its error rate and latency",
    )

    def add_command(
        name: str, job: Any, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.add_argument(
            "lake",
            help="shared folder that holds the layers, the warehouse and the registry",
        )
        subparser.set_defaults(job=job)
        return subparser

    refresh = add_command("refresh", _refresh, "refresh the warehouse from raw data")
    refresh.add_argument(
        "path",
        metavar="data",
        nargs="?",
        help="folder with the input; an existing run knows its own",
    )
    refresh.add_argument(
        "--source", dest="layout", choices=LAYOUTS, help="default: tables"
    )
    refresh.add_argument("--run-id", help="default: the current time")
    step_group = refresh.add_mutually_exclusive_group()
    step_group.add_argument(
        "--step",
        choices=STEPS,
        action="append",
        help="run only this step of an existing run",
    )
    step_group.add_argument(
        "--resume",
        action="store_true",
        help="run the steps that the run has not finished",
    )
    refresh.add_argument("--skip-weather", action=argparse.BooleanOptionalAction)
    refresh.add_argument(
        "--force-weather",
        action=argparse.BooleanOptionalAction,
        help="reuse no earlier run's files",
    )
    refresh.add_argument(
        "--years", type=int, nargs="+", help="reject collisions of other years"
    )
    refresh.add_argument(
        "--max-reject-rate", type=float, help="share of collisions that may be rejected"
    )
    refresh.add_argument("--weather-grid", type=float, help="in degrees")
    refresh.add_argument("--hotspot-grid", type=float, help="in degrees")
    refresh.add_argument(
        "--max-collisions", type=int, help="make a trial run on a sample of this size"
    )
    refresh.add_argument(
        "--database",
        help="catalog database of the warehouse; default: named after the lake",
    )

    dashboard = add_command(
        "dashboard",
        _dashboard,
        "print the headline figures of a selection of the published warehouse",
    )
    dashboard.add_argument("--years", type=int, nargs="+")
    for name in ("nations", "areas", "forces", "severities"):
        dashboard.add_argument(f"--{name}", nargs="+")
    dashboard.add_argument(
        "--output", help="also write all panels to this new Parquet table"
    )

    add_command(
        "train",
        _train,
        "train and register a model, and promote it if it is better",
        table_options,
        training_options,
    )
    retrain = add_command(
        "retrain",
        _retrain,
        "check the champion and train if the policy says so",
        table_options,
        training_options,
        log_options,
    )
    retrain.add_argument(
        "--force", action="store_true", help="train whatever the check finds"
    )
    monitor = add_command(
        "monitor",
        _monitor,
        "check the champion on recent labelled collisions",
        table_options,
        log_options,
    )
    monitor.add_argument("--after", type=datetime.fromisoformat, default=RECENT_AFTER)
    add_command(
        "monitor-log", _monitor_log, "check the unlabelled requests of a log"
    ).add_argument("prediction_log")
    add_command(
        "score", _score, "score a table with the champion", table_options
    ).add_argument("output")
    answer = add_command(
        "answer",
        _answer_requests,
        "score a table of requests, and log each outcome with its latency",
    )
    answer.add_argument("requests")
    answer.add_argument("prediction_log")
    stream = add_command(
        "stream", _stream, "process the files that have arrived since the job last ran"
    )
    stream.add_argument("kind", choices=_STREAMS)
    stream.add_argument(
        "inbox",
        help="Parquet files of requests for intake and score; else the prediction log",
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    add_command(
        "rollback", _roll_back, "make an earlier version champion"
    ).add_argument("version", type=int)
    show = add_command(
        "show",
        _show,
        "print the champion's model card, a monitoring report, or the list of reports",
    )
    show.add_argument("subject", choices=("champion", "report", "history"))
    show.add_argument("--number", type=int, help="of the report; default: the latest")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command and print its result as JSON. Return 1 if the job fails because of its data or stored state."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job is _refresh and (args.step or args.resume) and not args.run_id:
        parser.error("--step and --resume need the --run-id of an existing run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("safetylake").setLevel(logging.INFO)
    try:
        result = args.job(Folder(spark or build_session(), args.lake), args)
    except SafetyLakeError as exc:
        _log.error("%s", exc)
        return 1
    print(json.dumps(result, indent=2, default=str))
    return 0
