"""Scoring service health metrics, computed from prediction log records."""

from pyspark.sql import DataFrame

from safetylake.domain import SEVERITIES
from safetylake.functions.calendar import hour_start
from safetylake.functions.numbers import round_half_even, ratio_or_zero
from safetylake.functions.sql import literal, literal_array, named_columns, fill_null
from safetylake.operators.quantiles import Distribution
from safetylake.session import materialize
from safetylake.sources.prediction_log import IS_OK

LATENCY_PERCENTS = (50, 95, 99)
# The relative rank error of the approximate (streaming) percentiles is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_LATENCY_EXPR = f"IF({IS_OK}, latency_ms, NULL)"
_VOLUME_EXPRS = {"requests": "count(*)", "errors": f"count_if(NOT {IS_OK})"}
_ERROR_RATE_EXPR = ratio_or_zero(_VOLUME_EXPRS["errors"], _VOLUME_EXPRS["requests"])
_PREDICTION_COUNT_EXPRS = {
    f"predicted_{name.lower()}": f"count_if({IS_OK} AND predicted_severity = '{name}')"
    for name in SEVERITIES
}


def service_summary(records_df: DataFrame) -> DataFrame:
    """Return one row with request volume, error rate, latency, time range and predicted class counts.

    Latency covers successful requests only, and its percentiles are exact.
    """
    requests_df = materialize(
        records_df.select(
            "logged_at",
            "status",
            "predicted_severity",
            *named_columns(latency_ms=_LATENCY_EXPR),
        )
    )
    percentiles_df = Distribution(requests_df, ["latency_ms"]).percentiles(
        LATENCY_PERCENTS
    )
    latencies = dict(percentiles_df.select("percent", "value").collect())
    return requests_df.agg(
        *named_columns(
            **_VOLUME_EXPRS,
            error_rate=round_half_even(_ERROR_RATE_EXPR, 4),
            **{
                f"latency_p{percent}_ms": f"double({literal(latencies.get(percent))})"
                for percent in LATENCY_PERCENTS
            },
            latency_max_ms="max(latency_ms)",
            first_request="min(logged_at)",
            last_request="max(logged_at)",
            **_PREDICTION_COUNT_EXPRS,
        )
    )


def hourly_metrics(records_df: DataFrame) -> DataFrame:
    """Aggregate volume, errors, latency and class counts by UTC hour and model version (batch or streaming)."""
    group_columns = named_columns(
        hour_start=hour_start("logged_at"),
        model_version=fill_null("model_version", "none"),
    )
    latency_exprs = {
        "mean_latency_ms": f"avg({_LATENCY_EXPR})",
        "max_latency_ms": f"max({_LATENCY_EXPR})",
    }
    timestamped_df = records_df.filter("logged_at IS NOT NULL")
    return timestamped_df.groupBy(*group_columns).agg(
        *named_columns(
            **_VOLUME_EXPRS,
            error_rate=_ERROR_RATE_EXPR,
            **latency_exprs,
            **_PREDICTION_COUNT_EXPRS,
        )
    )


def daily_latency(records_df: DataFrame, max_p95_ms: float) -> DataFrame:
    """Estimate latency percentiles per UTC day using sketches of near-constant size (batch or streaming)."""
    successful_df = records_df.filter(
        f"logged_at IS NOT NULL AND {_LATENCY_EXPR} IS NOT NULL"
    )
    probabilities = literal_array(percent / 100 for percent in LATENCY_PERCENTS)
    daily_df = successful_df.groupBy(*named_columns(log_date="date(logged_at)")).agg(
        *named_columns(
            value_count="count(*)",
            estimates=f"percentile_approx(latency_ms, {probabilities}, {SKETCH_ACCURACY})",
            latency_max_ms="max(latency_ms)",
        )
    )
    percentile_exprs = {
        f"latency_p{percent}_ms": f"estimates[{i}]"
        for i, percent in enumerate(LATENCY_PERCENTS)
    }
    exceeds_threshold = f"{percentile_exprs['latency_p95_ms']} > {literal(max_p95_ms)}"
    return daily_df.select(
        "log_date",
        "value_count",
        *named_columns(**percentile_exprs),
        "latency_max_ms",
        *named_columns(too_slow=exceeds_threshold),
    )
