"""Monitoring report with the metrics and retraining decision for one batch, rendered as JSON or Markdown."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from safetylake.functions.sql import add_columns
from safetylake.model.metrics import METRIC_DECIMALS
from safetylake.monitoring import drift
from safetylake.monitoring.policy import (
    DEFAULT_POLICY,
    REASON,
    WARNING,
    RetrainingDecision,
    RetrainingPolicy,
)
from safetylake.monitoring.profile import FeatureProfile, Overview
from safetylake.monitoring.service import service_summary
from safetylake.operators.frames import create_local_df, collect_summary
from safetylake.session import run_in_parallel
from safetylake.storage import Folder

TOP_DRIFTED_FEATURES = 15

Metrics = Mapping[str, Any]


@dataclass(frozen=True)
class Baseline:
    """Reference statistics recorded at training time. ``metrics`` holds the model card metrics on held-out data."""

    features: FeatureProfile
    overview: Overview
    trained_at: datetime
    metrics: Metrics | None

    @classmethod
    def load(
        cls,
        profile_folder: Folder,
        trained_at: datetime,
        metrics: Metrics | None = None,
    ) -> "Baseline":
        return cls(
            FeatureProfile.load(profile_folder),
            Overview.load(profile_folder),
            trained_at,
            metrics,
        )

    @classmethod
    def record(
        cls,
        train_df: DataFrame,
        scored_test_df: DataFrame,
        profile_folder: Folder,
        trained_at: datetime,
        metrics: Metrics | None = None,
    ) -> "Baseline":
        """Compute and save a baseline profile for an externally trained model so that it can be monitored."""
        run_in_parallel(
            profile_folder.spark,
            lambda: FeatureProfile.fit(train_df, profile_folder),
            lambda: Overview.at_training(train_df, scored_test_df).save(profile_folder),
        )
        return cls.load(profile_folder, trained_at, metrics)


@dataclass(frozen=True)
class MonitoringReport:
    """Aggregated monitoring results for one batch. No section has more rows than there are features."""

    checked_at: datetime
    batch_rows: int
    model_age_days: int | None
    feature_drift: Sequence[Metrics]
    input_quality: Sequence[Metrics]
    class_drift: Sequence[Metrics]
    location_drift: Metrics
    baseline_metrics: Metrics | None
    batch_metrics: Metrics | None
    service: Metrics | None
    policy: RetrainingPolicy

    @cached_property
    def decision(self) -> RetrainingDecision:
        """The retraining decision. Class drift uses actual severities if the batch is labelled, else predictions."""
        key_feature_psis = [
            row["psi"]
            for row in self.feature_drift
            if row["key_feature"] and row["psi"] is not None
        ]
        class_psi = {row["distribution"]: row["psi"] for row in self.class_drift}
        policy_metrics = {
            "drifted_key_features": sum(
                psi > self.policy.key_feature_psi for psi in key_feature_psis
            ),
            "class_psi": class_psi.get("actual", class_psi.get("predicted")),
            "location_psi": self.location_drift["police_force_psi"],
            "model_age_days": self.model_age_days,
            "missing_rate_increase": max(
                row["missing_rate_increase"] for row in self.input_quality
            ),
        }
        if self.baseline_metrics and self.batch_metrics:
            baseline = self.baseline_metrics
            current = self.batch_metrics
            policy_metrics["macro_f1_drop"] = _metric_delta(
                baseline, current, "macro_f1"
            )
            policy_metrics["ksi_fnr_increase"] = _metric_delta(
                current, baseline, "ksi_false_negative_rate"
            )
        if self.service:
            policy_metrics |= {
                name: self.service[name] for name in ("error_rate", "latency_p95_ms")
            }
        return self.policy.decide(policy_metrics)

    def checks_frame(self, spark: SparkSession) -> DataFrame:
        return add_columns(
            self.decision.to_frame(spark), batch_rows=f"bigint({self.batch_rows})"
        )

    def verdict(self) -> dict[str, Any]:
        return {
            "retrain_required": self.decision.retrain_required,
            "reasons": self.decision.triggered(REASON),
            "warnings": self.decision.triggered(WARNING),
        }

    def to_json(self) -> dict[str, Any]:
        return self.verdict() | asdict(self.decision) | asdict(self)

    def to_markdown(self) -> str:
        performance = [
            {
                "metric": name,
                "at training": (self.baseline_metrics or {}).get(name),
                "on this batch": value,
            }
            for name, value in (self.batch_metrics or {}).items()
        ]
        sections = {
            "Policy checks": [asdict(check) for check in self.decision.checks],
            f"The {TOP_DRIFTED_FEATURES} most drifted features": self.feature_drift[
                :TOP_DRIFTED_FEATURES
            ],
            "Class mix": self.class_drift,
            "Places": [self.location_drift],
            "Performance": performance,
            "Input quality": self.input_quality,
            "Scoring service": [self.service] if self.service else [],
        }
        verdict = (
            "The model should be retrained."
            if self.decision.retrain_required
            else "The model can stay."
        )
        heading = f"# Severity model check of {self.checked_at:%Y-%m-%d %H:%M} UTC"
        parts = [heading, f"**{verdict}** The batch has {self.batch_rows:,} rows."]
        parts += [
            f"## {title}\n\n{_markdown_table(rows)}"
            for title, rows in sections.items()
            if rows
        ]
        return "\n\n".join(parts) + "\n"


def _metric_delta(left: Metrics, right: Metrics, metric: str) -> float | None:
    if left[metric] is None or right[metric] is None:
        return None
    return round(left[metric] - right[metric], METRIC_DECIMALS)


def _markdown_table(rows: Sequence[Metrics]) -> str:
    def format_cell(value: Any) -> str:
        return (
            ""
            if value is None
            else f"{value:.6g}" if isinstance(value, float) else str(value)
        )

    def format_row(cells: Iterable[Any]) -> str:
        return f"| {' | '.join(map(format_cell, cells))} |"

    return "\n".join(
        [
            format_row(rows[0]),
            format_row("---" for _ in rows[0]),
            *(format_row(row.values()) for row in rows),
        ]
    )


def build_monitoring_report(
    batch_df: DataFrame,
    baseline: Baseline,
    now: datetime,
    batch_metrics: Metrics | None = None,
    log_records: DataFrame | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> MonitoringReport:
    """Build a report that compares a materialized batch with the baseline.

    ``batch_df`` holds the raw features and ``predicted_severity``, plus ``severity`` if it is labelled.
    """
    spark = batch_df.sparkSession

    def compare_to_baseline() -> DataFrame:
        per_feature_df = drift.compare_features(batch_df, baseline.features)
        return create_local_df(
            spark, collect_summary(per_feature_df), per_feature_df.schema
        )

    batch_overview, comparison_df, service_metrics = run_in_parallel(
        spark,
        lambda: Overview.of(batch_df, "the batch"),
        compare_to_baseline,
        lambda: (
            None
            if log_records is None
            else collect_summary(service_summary(log_records))[0]
        ),
    )
    section_dfs = (
        drift.rank_features_by_drift(comparison_df),
        drift.input_quality(comparison_df),
        drift.class_drift(spark, baseline.overview, batch_overview),
        drift.location_drift(comparison_df, baseline.overview, batch_overview),
    )
    feature_drift, input_quality, class_drift, (location_drift,) = map(
        collect_summary, section_dfs
    )
    return MonitoringReport(
        checked_at=now,
        batch_rows=batch_overview.rows,
        model_age_days=(now - baseline.trained_at).days,
        feature_drift=sorted(feature_drift, key=lambda row: row["position"]),
        input_quality=sorted(
            input_quality,
            key=lambda row: (-row["missing_rate_increase"], row["feature"]),
        ),
        class_drift=class_drift,
        location_drift=location_drift,
        baseline_metrics=baseline.metrics,
        batch_metrics=batch_metrics,
        service=service_metrics,
        policy=policy,
    )
