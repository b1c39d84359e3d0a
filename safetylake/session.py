"""Spark session setup, shared scratch storage, and concurrent execution of independent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from safetylake.errors import SafetyLakeError
from safetylake.storage import Folder

K = TypeVar("K")
V = TypeVar("V")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Whole-stage codegen emits one method per stage. For wide rows it is JIT-compiled late, or not at all above 8000 bytes.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "24",
}

# Results do not depend on these settings, so the library also works with a caller-provided session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles hundreds of distinct stages, and the JVM never JIT-compiles a method above 8000 bytes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("safetylake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides. Queries in the original session are not affected."""
    cloned = spark.newSession()
    # A builder can set core Spark configs on a single session, such as the checkpoint directory.
    cloned.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited = dict(spark.conf.getAll.items() - cloned.conf.getAll.items())
    for name, value in (inherited | dict(overrides)).items():
        cloned.conf.set(name, value)
    return cloned


def with_wide_row_settings(folder: Folder) -> Folder:
    """Return ``folder`` bound to a session with :data:`WIDE_ROW_SETTINGS`, cloning its session if needed."""
    if all(
        folder.spark.conf.get(name) == value
        for name, value in WIDE_ROW_SETTINGS.items()
    ):
        return folder
    return replace(folder, spark=clone_session(folder.spark, WIDE_ROW_SETTINGS))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise SafetyLakeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="safetylake-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder in the cluster's shared scratch space."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{prefix}_{uuid.uuid4().hex}"


class Scratch:
    """Storage for intermediate tables that survive executor loss. As a context manager, deletes its tables on exit."""

    def __init__(self) -> None:
        self._made: list[Folder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._made:
            folder.file_system.delete(folder.hadoop_path, True)

    def store(self, frame: DataFrame, **options: Any) -> DataFrame:
        """Materialize ``frame`` to a new scratch folder and return a DataFrame that reads from it.

        Unlike a cache or an RDD checkpoint, the table supports column and row group pruning in downstream reads.
        """
        folder = create_scratch_folder(frame.sparkSession, "intermediate")
        stored = folder.write_table(frame, **options)
        folder.file_system.deleteOnExit(folder.hadoop_path)
        self._made.append(folder)
        return stored


def materialize(frame: DataFrame, **options: Any) -> DataFrame:
    """Materialize ``frame`` to a scratch table that is deleted when the application exits."""
    return Scratch().store(frame, **options)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to a reliable checkpoint. Cheaper than a table if consumers read all rows and columns."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` for each key concurrently and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_in_parallel(spark, *(partial(action, key) for key in keys)),
            strict=True,
        )
    )
