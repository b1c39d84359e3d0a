"""Queries that backfill the streaming jobs from the log and request tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from safetylake.plans.model_queries import first_champion
from safetylake.session import create_scratch_folder
from safetylake.sources.tables import read_table
from safetylake.storage import Folder
from safetylake.streaming import jobs
from safetylake.streaming.backfill import backfill


def _create_stream_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    folder = create_scratch_folder(spark, "stream")
    return folder / "inbox", folder


def stream_hourly_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the stored hourly service metrics."""
    job = jobs.HourlyServiceMetrics(*_create_stream_folders(spark))
    return backfill(job, read_table(spark, data_dir, "prediction_log"), "line_no")


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the stored daily latency percentiles."""
    job = jobs.DailyLatency(*_create_stream_folders(spark))
    return backfill(job, read_table(spark, data_dir, "prediction_log"), "line_no")


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scoring requests and return the stored accepted records."""
    job = jobs.RequestIntake(*_create_stream_folders(spark))
    return backfill(job, read_table(spark, data_dir, "scoring_requests"), "request_id")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a champion model, score all requests as a stream, and return the logged predictions."""
    champion = first_champion(read_table(spark, data_dir, "collision_features"))
    job = jobs.RequestScoring(*_create_stream_folders(spark), champion)
    return backfill(job, read_table(spark, data_dir, "scoring_requests"), "request_id")
