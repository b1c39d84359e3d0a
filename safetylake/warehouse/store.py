"""Storage for each refresh run's data layers and the warehouse they are loaded into."""

import hashlib
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from safetylake.errors import NotPublishedError
from safetylake.functions.sql import ddl, literal
from safetylake.session import parallel_map
from safetylake.storage import Folder
from safetylake.warehouse.audit import AuditTables, LogFiles, utc_now
from safetylake.warehouse.quality import CLEANED_TYPES
from safetylake.warehouse.schema import ANALYTICS_TABLES, AUDIT_TABLES, FACTS
from safetylake.warehouse.staging import STAGED_TYPES

FIRST_RUN_ID = "run1"

_ANALYTICS_TYPES = {name: table.types for name, table in ANALYTICS_TABLES.items()}
_LATEST_MARKER = "latest.json"


@dataclass(frozen=True)
class Layer:
    """A folder of Parquet tables with declared schemas. Writing a table overwrites any previous version."""

    folder: Folder
    types: Mapping[str, Mapping[str, str]]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` with the declared column order and types, and return the stored table."""
        cast_exprs = (
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in self.types[name].items()
        )
        return (self.folder / name).write_table(df.selectExpr(*cast_exprs))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return parallel_map(
            self.folder.spark, tables, lambda name: self.write(name, tables[name])
        )

    def read(self, name: str) -> DataFrame:
        table_folder = self.folder / name
        if not table_folder.exists():
            raise NotPublishedError(
                f"{table_folder.path} has not been written; run the step that makes it first"
            )
        return table_folder.read_table(ddl(self.types[name]))

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        return parallel_map(self.folder.spark, names or self.types, self.read)


class RunFolders:
    """The layers and logs of one run, each under ``<lake>/<layer>/run-<id>``."""

    def __init__(self, lake: Folder, run_id: str) -> None:
        self._lake = lake
        self.run_id = run_id
        self.raw = (lake / "raw").of_run(run_id)
        self.raw_releases = self.raw / "releases"
        self.raw_weather = self.raw / "weather"
        self.raw_code_labels = self.raw / "code_labels"
        self.staging = Layer((lake / "staging").of_run(run_id), STAGED_TYPES)
        self.cleaned = Layer((lake / "cleaned").of_run(run_id), CLEANED_TYPES)
        self.analytics = Layer((lake / "analytics").of_run(run_id), _ANALYTICS_TYPES)
        self.reports = (lake / "reports").of_run(run_id)
        self.logs = LogFiles((lake / "logs").of_run(run_id))

    def others(self) -> list["RunFolders"]:
        """Return the folders of all other runs found in the raw layer."""
        return [
            RunFolders(self._lake, run_id)
            for run_id in (self._lake / "raw").run_ids()
            if run_id != self.run_id
        ]


class Warehouse:
    """Manages the catalog database of 16 analytics tables, the published snapshot, and the audit tables.

    Each load copies a run's tables into a new immutable snapshot. The catalog tables and the "latest" marker
    are updated only once the snapshot is complete, so a failed load leaves the last good snapshot available and
    in-flight queries can still read their files. Old snapshots are left to the owner's retention policy.
    The database name is derived from the lake URI unless ``database`` is set, in which case all callers must pass it.
    """

    def __init__(self, lake: Folder, database: str | None = None) -> None:
        self._spark = lake.spark
        self._folder = lake / "warehouse"
        self.database = (
            database
            or f"safetylake_{hashlib.sha256(lake.uri.encode()).hexdigest()[:12]}"
        )
        self.audit = AuditTables(self._folder / "audit")

    def load(self, run_id: str, tables: Mapping[str, DataFrame]) -> None:
        """Replace all analytics tables with a run's output and publish that run as the latest.

        Fact tables are sorted by date so that date-filtered queries can skip files using their statistics.
        """
        snapshot_id = uuid.uuid4().hex
        sorted_facts = {
            name: tables[name].orderBy("date_key", *FACTS[name].key) for name in FACTS
        }
        self._snapshot(snapshot_id).write_all(
            {name: tables[name] for name in ANALYTICS_TABLES} | sorted_facts
        )
        self._folder.write_json(
            _LATEST_MARKER,
            {"run_id": run_id, "snapshot": snapshot_id, "loaded_at": utc_now()},
        )
        self._follow_marker()

    def published_run(self) -> str | None:
        """Return the published run ID, or None before the first load."""
        marker = self._folder.read_json(_LATEST_MARKER)
        return marker and marker["run_id"]

    def published(self) -> tuple[str, Layer]:
        """Return the published run ID and its snapshot as a consistent pair, unaffected by later loads."""
        marker = self._folder.read_json(_LATEST_MARKER)
        if marker is None:
            raise NotPublishedError(f"no run has been loaded into {self._folder.path}")
        return marker["run_id"], self._snapshot(marker["snapshot"])

    def latest(self) -> Layer:
        """Return the published snapshot, for readers with file access but no catalog access."""
        return self.published()[1]

    def tables(self) -> dict[str, DataFrame]:
        """Read the published analytics tables through the catalog, regardless of which process loaded them."""

        def refresh_and_read(name: str) -> DataFrame:
            self._spark.catalog.refreshTable(self._qualified(name))
            return self._spark.table(self._qualified(name))

        self._follow_marker()
        return parallel_map(self._spark, ANALYTICS_TABLES, refresh_and_read)

    def all_tables(self) -> dict[str, DataFrame]:
        return self.tables() | {name: self.audit.table(name) for name in AUDIT_TABLES}

    def create_views(self) -> None:
        """Register the current state of the analytics and audit tables as temp views with unqualified names."""
        for name, df in self.all_tables().items():
            df.createOrReplaceTempView(name)

    def _snapshot(self, snapshot_id: str) -> Layer:
        return Layer(self._folder / "snapshots" / snapshot_id, _ANALYTICS_TYPES)

    def _qualified(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def _follow_marker(self) -> None:
        """Point the catalog at the published snapshot, unless the database comment shows it is already in sync."""
        snapshot = self.latest()
        catalog = self._spark.catalog
        database_comment = f"Serves {snapshot.folder.uri}"
        if (
            catalog.databaseExists(self.database)
            and catalog.getDatabase(self.database).description == database_comment
        ):
            return

        def build_location_clause(folder: Folder) -> str:
            return f"LOCATION {literal(folder.uri)}"

        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {build_location_clause(self._folder / 'database')}"
        )
        for name, spec in ANALYTICS_TABLES.items():
            qualified_name = self._qualified(name)
            location = build_location_clause(snapshot.folder / name)
            if catalog.tableExists(qualified_name):
                self._spark.sql(f"ALTER TABLE {qualified_name} SET {location}")
            else:
                comment = literal(spec.comment)
                self._spark.sql(
                    f"CREATE TABLE {qualified_name} ({spec.ddl}) USING parquet COMMENT {comment} {location}"
                )
        self._spark.sql(
            f"COMMENT ON DATABASE `{self.database}` IS {literal(database_comment)}"
        )
