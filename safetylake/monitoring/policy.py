"""Retraining policy that defines which checks trigger retraining and which only produce warnings."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from safetylake.operators.frames import create_local_df

REASON, WARNING = "reason", "warning"

_DECISION_SCHEMA = """check_name string, kind string, observed double, threshold double, triggered boolean,
    retrain_required boolean"""


@dataclass(frozen=True)
class PolicyCheck:
    check_name: str
    kind: str
    observed: float | None
    threshold: float
    triggered: bool


@dataclass(frozen=True)
class RetrainingDecision:
    checks: tuple[PolicyCheck, ...]

    def triggered(self, kind: str) -> list[str]:
        return sorted(
            check.check_name
            for check in self.checks
            if check.triggered and check.kind == kind
        )

    @property
    def retrain_required(self) -> bool:
        """Whether a retraining check triggered. Warnings are ignored, as retraining cannot fix bad data or a slow service."""
        return bool(self.triggered(REASON))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        decision = {"retrain_required": self.retrain_required}
        return create_local_df(
            spark, (asdict(check) | decision for check in self.checks), _DECISION_SCHEMA
        )


@dataclass(frozen=True)
class RetrainingPolicy:
    """Maximum acceptable value for each monitored metric."""

    key_feature_psi: float = 0.2
    drifted_key_features: int = 3
    class_psi: float = 0.1
    location_psi: float = 0.2
    macro_f1_drop: float = 0.05
    ksi_fnr_increase: float = 0.05
    model_age_days: int = 180
    missing_rate_increase: float = 0.1
    error_rate: float = 0.02
    latency_p95_ms: float = 300.0

    def decide(self, metrics: Mapping[str, float | None]) -> RetrainingDecision:
        """Check the given metrics against their thresholds. A None value is reported but never triggers a check."""

        def run_checks(kind: str, *names: str) -> list[PolicyCheck]:
            check_inputs = (
                (name, metrics[name], getattr(self, name))
                for name in names
                if name in metrics
            )
            return [
                PolicyCheck(
                    name,
                    kind,
                    value,
                    threshold,
                    value is not None and value > threshold,
                )
                for name, value, threshold in check_inputs
            ]

        num_drifted = metrics["drifted_key_features"]
        return RetrainingDecision(
            (
                *run_checks(
                    REASON, "drifted_key_features", "class_psi", "location_psi"
                ),
                *run_checks(
                    REASON, "macro_f1_drop", "ksi_fnr_increase", "model_age_days"
                ),
                PolicyCheck(
                    "some_key_features_drifted",
                    WARNING,
                    num_drifted,
                    0,
                    0 < num_drifted <= self.drifted_key_features,
                ),
                *run_checks(
                    WARNING, "missing_rate_increase", "error_rate", "latency_p95_ms"
                ),
            )
        )


DEFAULT_POLICY = RetrainingPolicy()
