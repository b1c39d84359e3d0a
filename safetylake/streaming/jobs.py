"""Streaming jobs. Each reads new files from an input folder and keeps its output and checkpoint in its own folder.

By default a job processes the available data and stops, to be restarted by a scheduler. With an ``interval``
it keeps running. In both modes it can be stopped at any time without losing or duplicating rows.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from safetylake.domain import RAW_FEATURES
from safetylake.functions.sql import add_columns
from safetylake.model import serving
from safetylake.model.registry import ModelBundle
from safetylake.monitoring import service
from safetylake.monitoring.policy import DEFAULT_POLICY
from safetylake.operators.duplicates import deduplicate
from safetylake.session import clone_session
from safetylake.sources.prediction_log import IS_OK, OUTCOME_FIELDS, parse_log_records
from safetylake.sources.requests import request_outcomes
from safetylake.storage import Folder

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, is_batch boolean, body string"
)
# Partial aggregation reduces the log to a row per hour or day before the shuffle, so few state partitions are needed.
STATE_PARTITIONS = 4
# Split a large backlog into several micro-batches, so that a failure reprocesses only one of them.
MAX_BATCH_BYTES = 256 << 30


class StreamJob(ABC):
    """Base class for jobs that stream files from ``inbox`` to an output folder."""

    def __init__(self, inbox: Folder, folder: Folder) -> None:
        self.inbox = inbox
        self._output = folder / "output"
        self._progress = folder / "progress"

    @abstractmethod
    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to ``inbox`` in this job's input format."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _session(self) -> SparkSession:
        return self.inbox.spark

    def _reader(self) -> DataStreamReader:
        return self._session().readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)

    def start(self, interval: str | None = None) -> StreamingQuery:
        self.inbox.create()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", self._progress.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start().awaitTermination()


class LogAggregation(StreamJob):
    """A streaming aggregation of the prediction log, stored as a changelog of the rows each micro-batch updated.

    There is no watermark, because late records must always count towards their event-time period. State grows by
    a row per period, regardless of traffic. Replays are idempotent, as each batch overwrites its own output.
    """

    key: tuple[str, ...]

    @abstractmethod
    def _aggregate(self, records: DataFrame) -> DataFrame:
        """Aggregate log records to one row per ``key``."""

    def deliver(self, df: DataFrame) -> None:
        # JSON treats a carriage return like a line feed, but the reader does not split on it. The leading space
        # stops the reader from stripping a byte order mark from whichever line comes first in a file.
        df.selectExpr(r"concat(' ', replace(line, '\n', '\r'))").write.mode(
            "append"
        ).text(self.inbox.path)

    def _session(self) -> SparkSession:
        return clone_session(
            self.inbox.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        )

    @cached_property
    def _changes(self) -> DataFrame:
        lines = self._reader().text(self.inbox.path, lineSep="\n").toDF("line")
        return self._aggregate(parse_log_records(lines, OUTCOME_FIELDS))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.of_run(f"batch-{batch_id}").write_table(
            add_columns(batch_df, batch=f"{batch_id}L")
        )

    def _writer(self) -> DataStreamWriter:
        return self._changes.writeStream.outputMode("update").foreachBatch(self._store)

    def start(self, interval: str | None = None) -> StreamingQuery:
        self._output.create()
        return super().start(interval)

    def result(self) -> DataFrame:
        changes = self._output.read_table(
            add_columns(self._changes, batch="0L").schema, recursiveFileLookup=True
        )
        return deduplicate(changes, self.key, order=[desc("batch")]).drop("batch")


class HourlyServiceMetrics(LogAggregation):
    """Aggregates requests, errors, latency and predicted classes by hour and model version."""

    key = ("hour_start", "model_version")

    def _aggregate(self, records: DataFrame) -> DataFrame:
        return service.hourly_metrics(records)


class DailyLatency(LogAggregation):
    """Computes daily latency percentiles and flags days that breach the p95 threshold."""

    key = ("log_date",)

    def __init__(
        self,
        inbox: Folder,
        folder: Folder,
        max_p95_ms: float = DEFAULT_POLICY.latency_p95_ms,
    ) -> None:
        super().__init__(inbox, folder)
        self._max_p95_ms = max_p95_ms

    def _aggregate(self, records: DataFrame) -> DataFrame:
        return service.daily_latency(records, self._max_p95_ms)


class RequestJob(StreamJob):
    """A stateless job over incoming requests. Spark's file sink commits each micro-batch exactly once."""

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.inbox.path, mode="append")

    @cached_property
    def _requests(self) -> DataFrame:
        return self._reader().schema(REQUEST_SCHEMA).parquet(self.inbox.path)


class RequestIntake(RequestJob):
    """Writes accepted records (typed, with defaults filled) and rejected requests to two partitions of one table."""

    @cached_property
    def _outcomes(self) -> DataFrame:
        return request_outcomes(self._requests)

    def _writer(self) -> DataStreamWriter:
        return (
            self._outcomes.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._output.path)
        )

    def result(self) -> DataFrame:
        accepted = self._output.read_table(self._outcomes.schema).filter(IS_OK)
        return accepted.select("request_id", "record_no", "received_at", *RAW_FEATURES)

    def refused(self) -> DataFrame:
        rejected = self._output.read_table(self._outcomes.schema).filter(f"NOT {IS_OK}")
        return rejected.select("request_id", "received_at", "bad_fields")


class RequestScoring(RequestJob):
    """Scores requests with the champion model and appends to a prediction log that the monitoring jobs can read."""

    def __init__(self, inbox: Folder, folder: Folder, champion: ModelBundle) -> None:
        super().__init__(inbox, folder)
        self._champion = champion

    @cached_property
    def _lines(self) -> DataFrame:
        return serving.build_prediction_log(self._requests, self._champion)

    def _writer(self) -> DataStreamWriter:
        return self._lines.writeStream.format("text").option("path", self._output.path)

    def result(self) -> DataFrame:
        return serving.read_logged_predictions(self._output)
