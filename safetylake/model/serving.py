"""Request scoring with the champion model, using the same query plan for batch and streaming input."""

import time

from pyspark.sql import DataFrame

from safetylake.functions.sql import add_columns
from safetylake.model.registry import ModelBundle
from safetylake.session import Scratch
from safetylake.sources import prediction_log
from safetylake.sources.prediction_log import IS_OK, PROBABILITY_COLUMNS
from safetylake.sources.requests import request_outcomes
from safetylake.storage import Folder

SCORE_COLUMNS = (
    "predicted_severity",
    *PROBABILITY_COLUMNS.values(),
    "ksi_probability",
    "model_version",
)


def _score_outcomes(outcomes_df: DataFrame, champion: ModelBundle) -> DataFrame:
    """Score all rows, then null out the scores of rejected requests, which pass through the model as empty rows.

    This is cheaper than a separate branch, which would parse and validate every request body twice.
    """
    return add_columns(
        champion.score(outcomes_df),
        **{name: f"IF({IS_OK}, {name}, NULL)" for name in SCORE_COLUMNS},
    )


def build_prediction_log(requests_df: DataFrame, champion: ModelBundle) -> DataFrame:
    """Build one prediction log line per accepted record, with its scores, and one per rejected request.

    The result is a single lazy plan so that it works for streaming, which means latency is not measured.
    """
    return prediction_log.log_lines(
        _score_outcomes(request_outcomes(requests_df), champion)
    )


def score_and_log_requests(
    requests_df: DataFrame, champion: ModelBundle, log_folder: Folder
) -> None:
    """Append the same lines as :func:`build_prediction_log` to ``log_folder``, with ``latency_ms`` for accepted records.

    Latency is the scoring job's elapsed time divided by the number of accepted records.
    """
    with Scratch() as scratch:
        outcomes_df = scratch.store(request_outcomes(requests_df))
        lazy_scored_df = _score_outcomes(outcomes_df, champion)
        start_time = time.perf_counter()
        scored_df = scratch.store(lazy_scored_df)
        elapsed_ms = 1_000 * (time.perf_counter() - start_time)
        latency_ms = round(elapsed_ms / max(outcomes_df.filter(IS_OK).count(), 1), 2)
        prediction_log.log_lines(scored_df, latency_ms).write.mode("append").text(
            log_folder.path
        )


def read_logged_predictions(log_folder: Folder) -> DataFrame:
    """Read the request ID, record number, received time, status and scores from a prediction log."""
    records_df = prediction_log.parse_log_records(
        prediction_log.read_lines(log_folder), prediction_log.SCORE_FIELDS
    )
    return records_df.selectExpr(
        "request_id", "record_no", "logged_at AS received_at", "status", *SCORE_COLUMNS
    )
