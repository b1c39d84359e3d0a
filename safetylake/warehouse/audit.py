"""Audit trail for refresh runs: CSV logs, the audit tables that mirror them, and reports on the latest run."""

import csv
import io
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.functions.parsing import parse_finite_double, parse_bigint
from safetylake.functions.sql import ddl, literal, named_columns, fill_null
from safetylake.operators.frames import select_or_null, create_local_df, union_all
from safetylake.session import parallel_map
from safetylake.storage import Folder
from safetylake.warehouse.schema import AUDIT_TABLES

STEP_LOG = "etl_run_log"
INGESTION_LOG = "etl_ingestion_log"
REJECT_LOG = "dq_rejected_records"
MAX_REJECT_EXAMPLES = 200


def utc_now() -> str:
    return datetime.now(UTC).replace(microsecond=0).isoformat()


def cast_log_columns(rows: DataFrame, table: str) -> DataFrame:
    """Cast string log columns to the audit table's schema. Empty strings and unparseable numbers become null."""
    parsers = {
        "string": lambda expr: f"nullif({expr}, '')",
        "bigint": parse_bigint,
        "double": parse_finite_double,
    }
    column_types = AUDIT_TABLES[table].types.items()
    return rows.select(
        *named_columns(
            **{name: parsers[dtype](f"string({name})") for name, dtype in column_types}
        )
    )


@dataclass(frozen=True)
class LogFiles:
    """The step, ingestion and reject logs, each stored as a folder of CSV files with headers."""

    folder: Folder

    def present(self) -> list[str]:
        return [table for table in self.folder.names() if table in AUDIT_TABLES]

    def read(self, table: str) -> DataFrame:
        """Read a log with all columns as strings."""
        return (
            (self.folder / table)
            .read_csv(ddl(dict.fromkeys(AUDIT_TABLES[table].columns, "string")))
            .fillna("")
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a log, leaving missing columns empty."""
        (self.folder / table).write_csv(
            select_or_null(rows, AUDIT_TABLES[table].columns), append=True
        )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a run's log, as when a step is rerun, and read it back."""
        (self.folder / table).write_csv(
            select_or_null(rows, AUDIT_TABLES[table].columns)
        )
        return self.read(table)

    def append_step(self, **attempt: Any) -> None:
        """Log one step attempt. This runs no Spark job, so it still works when Spark itself caused the failure."""
        log_dir = self.folder / STEP_LOG
        line_no = len(log_dir.names()) + 1
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, AUDIT_TABLES[STEP_LOG].columns, lineterminator="\n"
        )
        writer.writeheader()
        writer.writerow({"line_no": line_no, **attempt})
        log_dir.write_text(f"attempt-{line_no:06d}.csv", buffer.getvalue())

    def step_attempts(self) -> list[Mapping[str, str]]:
        """Return the attempts logged by :meth:`append_step`, oldest first."""
        log_dir = self.folder / STEP_LOG
        return [
            row
            for name in log_dir.names()
            for row in csv.DictReader(io.StringIO(log_dir.read_text(name)))
        ]


@dataclass(frozen=True)
class AuditTables:
    """Typed audit tables holding the logs of all runs.

    Each published run has its own folder in each table, so republishing overwrites only that run's files.
    Logs that predate the warehouse are bulk-imported to avoid one tiny folder per run. If an imported run
    is later published, its published rows supersede the imported ones.
    """

    folder: Folder

    def _parts(self, table: str) -> tuple[Folder, Folder]:
        return self.folder / table / "published", self.folder / table / "imported"

    def create(self) -> None:
        for table in AUDIT_TABLES:
            for subfolder in self._parts(table):
                subfolder.create()

    def import_history(self, logs: LogFiles) -> None:
        """Bulk-import the logs of historical runs."""

        def import_log(table: str) -> None:
            _, imported = self._parts(table)
            cast_log_columns(logs.read(table), table).write.parquet(
                imported.path, mode="append"
            )

        self.create()
        parallel_map(self.folder.spark, logs.present(), import_log)

    def publish(self, run_id: str, logs: LogFiles) -> None:
        """Overwrite the run's rows in each audit table with its rows from the log. Missing logs are skipped."""

        def publish_log(table: str) -> None:
            published, _ = self._parts(table)
            published.of_run(run_id).write_table(
                cast_log_columns(of_run(logs.read(table), run_id), table)
            )

        self.create()
        parallel_map(self.folder.spark, logs.present(), publish_log)

    def table(self, table: str) -> DataFrame:
        published, imported = self._parts(table)
        schema = AUDIT_TABLES[table].ddl
        superseded = create_local_df(
            self.folder.spark,
            ({"_run": run_id} for run_id in published.run_ids()),
            "_run string",
        )
        history = imported.read_table(schema).join(
            superseded, F.expr(f"{fill_null('run_id', '')} = _run"), "left_anti"
        )
        return published.read_table(schema, recursiveFileLookup=True).unionByName(
            history
        )

    def totals_by_run(self) -> DataFrame:
        """Return the log entry count and the total rows, bytes and seconds for each audit table and run."""
        defaults = {
            "total_rows": "bigint(NULL)",
            "total_bytes": "bigint(NULL)",
            "total_duration_s": "double(NULL)",
        }
        aggs_by_table = {
            STEP_LOG: defaults
            | {"total_rows": "sum(rows_out)", "total_duration_s": "sum(duration_s)"},
            INGESTION_LOG: defaults
            | {"total_rows": "sum(row_count)", "total_bytes": "sum(bytes)"},
            REJECT_LOG: defaults,
        }
        return union_all(
            self.table(table)
            .groupBy(*named_columns(table_name=literal(table)), "run_id")
            .agg(*named_columns(records="count(*)", **aggs))
            for table, aggs in aggs_by_table.items()
        )


def with_attempt_numbers(step_log: DataFrame) -> DataFrame:
    """Add row numbers per run (``position``) and per run and step (``attempt``)."""
    return step_log.select(
        "*",
        *named_columns(
            position="row_number() OVER (PARTITION BY run_id ORDER BY line_no)",
            attempt="row_number() OVER (PARTITION BY run_id, step ORDER BY line_no)",
        ),
    )


def of_run(log: DataFrame, run_id: str | None) -> DataFrame:
    return log.filter(f"run_id = {literal(run_id)}")


def get_latest_run_id(step_log: DataFrame) -> str | None:
    """Return the ID of the run that most recently started a step. IDs are free text and do not sort by time."""
    return step_log.selectExpr(
        "max_by(run_id, struct(started_at_utc, line_no))"
    ).first()[0]


def summarize_ingestion_status(ingestion_log: DataFrame) -> DataFrame:
    """Count files and requests by run, source and status."""
    return ingestion_log.groupBy("run_id", "source", "status").agg(
        *named_columns(requests="count(*)")
    )


def rule_hits(reject_log: DataFrame) -> DataFrame:
    """Count data quality violations by run and rule."""
    by_rule = reject_log.groupBy(
        "run_id", "table_name", "rule_id", "action", "description"
    )
    return by_rule.agg(*named_columns(records="count(*)"))


def sample_rejects(
    reject_log: DataFrame, limit: int = MAX_REJECT_EXAMPLES
) -> DataFrame:
    """Return a deterministic sample of violations, ordered by hash to spread it across rules and files."""
    columns = AUDIT_TABLES[REJECT_LOG].columns
    return reject_log.orderBy(
        *named_columns(mixed=f"xxhash64({', '.join(columns)})"), *columns
    ).limit(limit)
