"""Queries that run a model job on a data directory with a fresh registry and return its results."""

from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from safetylake.functions.sql import add_columns, literal
from safetylake.model import metrics, serving
from safetylake.model.registry import ModelBundle, ModelRegistry
from safetylake.model.splits import (
    DEFAULT_WINDOWS,
    RECENT_AFTER,
    TEST,
    TRAIN,
    TimeWindows,
    filter_rows_after,
)
from safetylake.monitoring.history import ReportStore
from safetylake.monitoring.policy import REASON
from safetylake.operators.frames import create_local_df, repartition_small_input
from safetylake.plans.refresh import UNGATED_REFRESH, RefreshPipeline, RefreshInputs
from safetylake.plans.retraining import (
    load_baseline,
    check_labelled_batch,
    check_prediction_log,
    retrain_if_needed,
)
from safetylake.plans.training import TrainingSettings, train_model_version, utc_now
from safetylake.session import create_scratch_folder
from safetylake.sources.prediction_log import (
    OUTCOME_FIELDS,
    parse_log_records,
    read_lines,
)
from safetylake.sources.tables import read_table
from safetylake.warehouse.schema import MODEL_TABLE
from safetylake.warehouse.store import FIRST_RUN_ID

TOP_IMPORTANCES = 25
CHECK_INTERVAL = timedelta(days=7)
SHORT_HISTORY = TrainingSettings(TimeWindows(valid_from=datetime(2023, 7, 1)))
CYCLE_DAYS = (0, 7, 200)


def _read_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision_features")


def first_champion(table: DataFrame) -> ModelBundle:
    """Train a model in an empty registry and return the champion bundle, which reloads the saved model."""
    registry = ModelRegistry(create_scratch_folder(table.sparkSession, "registry"))
    train_model_version(table, registry)
    return registry.champion()


def _held_out_results(version: ModelBundle) -> DataFrame:
    metadata = version.metadata
    f1_scores = {
        (row["split"], row["true_class"]): row["f1"] for row in metadata["class_report"]
    }
    version_info = {
        "model_version": version.version,
        "promoted": metadata["decision"]["promoted"],
    }
    rows = (
        row
        | metadata["metrics"][row["split"]]
        | version_info
        | {"f1": f1_scores[row["split"], row["true_class"]]}
        for row in metadata["confusion_matrix"]
    )
    return create_local_df(
        version.folder.spark,
        rows,
        """split string, true_class string, support bigint, pred_fatal bigint, pred_serious bigint, pred_slight bigint,
        f1 double, macro_f1 double, ksi_false_negative_rate double, model_version int, promoted boolean""",
    )


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the first champion and return its confusion matrices and metrics for the validation and test splits."""
    return _held_out_results(first_champion(_read_labelled_table(spark, data_dir)))


def raw_files_to_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse from raw data and train the first champion on the published model table."""
    pipeline = RefreshPipeline(
        create_scratch_folder(spark, "lake"),
        FIRST_RUN_ID,
        RefreshInputs.from_data_dir(spark, data_dir),
        UNGATED_REFRESH,
    )
    pipeline.run()
    results_df = _held_out_results(
        first_champion(pipeline.warehouse.latest().read(MODEL_TABLE))
    )
    return add_columns(
        results_df, source_run=literal(pipeline.warehouse.published_run())
    )


def champion_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 15 of the champion's stored metrics for the validation and test splits."""
    champion = first_champion(_read_labelled_table(spark, data_dir))
    rows = (
        {
            "model_version": champion.version,
            "split": split,
            "metric": metric,
            "metric_value": value,
        }
        for split, split_metrics in champion.metadata["metrics"].items()
        for metric, value in split_metrics.items()
    )
    return create_local_df(
        spark,
        rows,
        "model_version int, split string, metric string, metric_value double",
    )


def top_feature_importances(
    spark: SparkSession, data_dir: str, count: int = TOP_IMPORTANCES
) -> DataFrame:
    """Return the champion's top ``count`` encoded features by importance."""
    return first_champion(_read_labelled_table(spark, data_dir)).model.top_importances(
        count
    )


def challenger_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-month champion and a full-history challenger, then roll back. Return one row per event."""
    labelled_df = _read_labelled_table(spark, data_dir)
    registry = ModelRegistry(create_scratch_folder(spark, "registry"))

    def build_event_row(version: ModelBundle, event: dict) -> dict:
        splits = version.metadata["splits"]
        split_sizes = {
            "train_rows": splits[TRAIN]["row_count"],
            "test_rows": splits[TEST]["row_count"],
        }
        return event | split_sizes | {"versions_kept": len(registry.versions())}

    def train(settings: TrainingSettings) -> dict:
        version = train_model_version(labelled_df, registry, settings)
        return build_event_row(version, version.metadata["decision"])

    def roll_back(version: int) -> dict:
        event = asdict(registry.roll_back(version))
        champion = registry.champion()
        test_metrics = metrics.compute_overall_metrics(
            champion.score(DEFAULT_WINDOWS.test_rows(labelled_df))
        )
        return build_event_row(champion, event | {"macro_f1": test_metrics["macro_f1"]})

    first_event = train(SHORT_HISTORY)
    return create_local_df(
        spark,
        [first_event, train(TrainingSettings()), roll_back(first_event["version"])],
        """event_no int, action string, version int, train_rows bigint, test_rows bigint, macro_f1 double,
        delta double, promoted boolean, champion_version int, versions_kept int""",
    )


def batch_score_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved champion's predicted class and probabilities for every collision in the labelled table."""
    labelled_df = _read_labelled_table(spark, data_dir)
    scored_df = first_champion(labelled_df).score(
        DEFAULT_WINDOWS.with_split(
            repartition_small_input(labelled_df, "collision_index")
        )
    )
    return scored_df.select(
        "collision_index", "split", "severity_label", *serving.SCORE_COLUMNS
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score all requests, append the results to a prediction log, and return the logged records."""
    champion = first_champion(_read_labelled_table(spark, data_dir))
    log_folder = create_scratch_folder(spark, "prediction_log")
    serving.score_and_log_requests(
        read_table(spark, data_dir, "scoring_requests"), champion, log_folder
    )
    return serving.read_logged_predictions(log_folder).drop("received_at")


def score_and_monitor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log all requests, then check the log for drift, errors and latency as of a week after training."""
    champion = first_champion(_read_labelled_table(spark, data_dir))
    service_folder = create_scratch_folder(spark, "service")
    serving.score_and_log_requests(
        read_table(spark, data_dir, "scoring_requests"),
        champion,
        service_folder / "log",
    )
    log_lines_df = read_lines(service_folder / "log")
    report = check_prediction_log(
        log_lines_df, load_baseline(champion), champion.trained_at + CHECK_INTERVAL
    )
    ReportStore(service_folder / "reports").add(report, "prediction_log")
    valid_latency_df = parse_log_records(log_lines_df, OUTCOME_FIELDS).filter(
        "latency_ms >= 0 AND latency_ms < double('inf')"
    )
    observed_values = {
        check.check_name: check.observed for check in report.decision.checks
    }
    return create_local_df(
        spark,
        [
            observed_values
            | report.service
            | report.verdict()
            | {"batch_rows": report.batch_rows, "timed_rows": valid_latency_df.count()}
        ],
        """requests bigint, errors bigint, error_rate double, batch_rows bigint, timed_rows bigint,
        latency_p50_ms double, latency_p95_ms double, latency_max_ms double, drifted_key_features int,
        location_psi double, missing_rate_increase double, class_psi double, reasons array<string>,
        warnings array<string>, retrain_required boolean""",
    )


def monitor_labelled_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the champion on recent labelled collisions a week after training. Return one row per policy check."""
    labelled_df = _read_labelled_table(spark, data_dir)
    champion = first_champion(labelled_df)
    log_lines_df = read_table(spark, data_dir, "prediction_log")
    now = champion.trained_at + CHECK_INTERVAL
    report = check_labelled_batch(
        filter_rows_after(labelled_df, RECENT_AFTER), champion, log_lines_df, now
    )
    ReportStore(create_scratch_folder(spark, "reports")).add(report, "labelled_batch")
    return report.checks_frame(spark)


def retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining job as of days 0, 7 and 200. Return one row per run."""
    labelled_df = _read_labelled_table(spark, data_dir)
    log_lines_df = read_table(spark, data_dir, "prediction_log")
    folder = create_scratch_folder(spark, "lifecycle")
    start_time = utc_now()

    def run_retraining(day_offset: int) -> dict:
        registry = ModelRegistry(folder / "registry")
        now = start_time + timedelta(days=day_offset)
        result = retrain_if_needed(
            labelled_df, registry, folder / "reports", log_lines_df, now=now
        )
        report, bundle = result.report, result.trained
        return {
            "day_no": day_offset,
            "monitored": report is not None,
            "batch_rows": report and report.batch_rows,
            "reasons": report and report.decision.triggered(REASON),
            "trained": bundle is not None,
            "new_version": bundle and bundle.version,
            "promoted": bundle and bundle.metadata["decision"]["promoted"],
            "champion_version": registry.champion_version(),
        }

    return create_local_df(
        spark,
        map(run_retraining, CYCLE_DAYS),
        """day_no int, monitored boolean, batch_rows bigint, reasons array<string>, trained boolean, new_version int,
        promoted boolean, champion_version int""",
    )
