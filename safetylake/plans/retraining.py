"""Monitoring of the champion on recent data, and the recurring job that retrains when the policy requires it."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from safetylake.domain import RAW_FEATURES
from safetylake.functions.sql import add_columns, literal
from safetylake.model import metrics
from safetylake.model.registry import ModelBundle, ModelRegistry
from safetylake.model.splits import TEST
from safetylake.monitoring.history import ReportStore
from safetylake.monitoring.policy import DEFAULT_POLICY, RetrainingPolicy
from safetylake.monitoring.report import (
    Baseline,
    MonitoringReport,
    build_monitoring_report,
)
from safetylake.operators.frames import repartition_small_input
from safetylake.plans.training import (
    DEFAULT_TRAINING,
    TrainingSettings,
    train_model_version,
    utc_now,
)
from safetylake.session import materialize
from safetylake.sources.prediction_log import IS_OK, OUTCOME_FIELDS, parse_log_records
from safetylake.storage import Folder


def load_baseline(bundle: ModelBundle) -> Baseline:
    """Load a model version's monitoring baseline: its profile, test metrics and training timestamp."""
    return Baseline.load(
        bundle.profile_folder, bundle.trained_at, bundle.metadata["metrics"][TEST]
    )


def check_labelled_batch(
    batch_df: DataFrame,
    champion: ModelBundle,
    log_lines_df: DataFrame | None = None,
    now: datetime | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> MonitoringReport:
    """Score a batch of labelled collisions and report on drift, model performance and service health."""
    scored_df = materialize(
        champion.score(
            repartition_small_input(batch_df, "collision_index").select(
                *RAW_FEATURES, "severity"
            )
        )
    )
    records_df = (
        None
        if log_lines_df is None
        else parse_log_records(log_lines_df, OUTCOME_FIELDS)
    )
    return build_monitoring_report(
        scored_df,
        load_baseline(champion),
        now or utc_now(),
        metrics.compute_overall_metrics(scored_df),
        records_df,
        policy,
    )


def check_prediction_log(
    log_lines_df: DataFrame,
    baseline: Baseline,
    now: datetime | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> MonitoringReport:
    """Build a monitoring report from logged inputs and predictions, which have no ground-truth labels.

    ``now`` defaults to the time of the last successful request, so reports on historical logs are reproducible.
    """
    return _check_records(
        materialize(parse_log_records(log_lines_df)), baseline, now, policy
    )


def check_log_by_month(
    log_lines_df: DataFrame,
    baseline: Baseline,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> Iterator[tuple[date, MonitoringReport]]:
    """Yield ``(month_start, report)`` for each UTC month with successful requests, oldest first.

    The log is parsed once, sorted by month within partitions and materialized, so each report reads only its own month.
    """
    with_month_df = add_columns(
        parse_log_records(log_lines_df), month_start="trunc(date(logged_at), 'MONTH')"
    )
    records_df = materialize(with_month_df.sortWithinPartitions("month_start"))
    for (month,) in sorted(
        records_df.filter(IS_OK).select("month_start").dropna().distinct().collect()
    ):
        yield month, _check_records(
            records_df.filter(f"month_start = {literal(month)}"), baseline, None, policy
        )


def _check_records(
    records_df: DataFrame,
    baseline: Baseline,
    now: datetime | None,
    policy: RetrainingPolicy,
) -> MonitoringReport:
    successful_df = records_df.filter(IS_OK)
    checked_at = (
        now or successful_df.selectExpr("max(logged_at)").first()[0] or utc_now()
    )
    return build_monitoring_report(
        successful_df, baseline, checked_at, log_records=records_df, policy=policy
    )


@dataclass(frozen=True)
class RetrainingResult:
    """The monitoring report (``None`` if there was no champion) and the new model version, if one was trained."""

    report: MonitoringReport | None
    trained: ModelBundle | None


def retrain_if_needed(
    labelled_df: DataFrame,
    registry: ModelRegistry,
    reports_folder: Folder,
    log_lines_df: DataFrame | None = None,
    *,
    force: bool = False,
    now: datetime | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> RetrainingResult:
    """Train a new version if there is no champion, the policy requires it, or ``force`` is set.

    An existing champion is first evaluated on all rows from the start of its test window onward.
    """
    if registry.champion_version() is None:
        return RetrainingResult(
            None, train_model_version(labelled_df, registry, settings, now)
        )
    champion = registry.champion()
    test_from = datetime.fromisoformat(
        champion.metadata["settings"]["windows"]["test_from"]
    )
    batch_df = labelled_df.filter(f"collision_datetime >= {literal(test_from)}")
    report = check_labelled_batch(batch_df, champion, log_lines_df, now, policy)
    ReportStore(reports_folder).add(report, "retraining_check")
    should_retrain = force or report.decision.retrain_required
    return RetrainingResult(
        report,
        (
            train_model_version(labelled_df, registry, settings, now)
            if should_retrain
            else None
        ),
    )
