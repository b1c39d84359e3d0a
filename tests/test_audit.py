from pathlib import Path

from safetylake.warehouse import audit
from safetylake.warehouse.audit import (
    INGESTION_LOG,
    REJECT_LOG,
    STEP_LOG,
    AuditTables,
    LogFiles,
)
from tests.support import rows

STEP_LOG_SCHEMA = "run_id string, step string, rows_out string, message string"


def test_publish_overwrites_only_the_target_run(table, folder):
    logs = LogFiles(folder / "logs")
    tables = AuditTables(folder / "audit")
    logs.append(
        STEP_LOG,
        table(
            STEP_LOG_SCHEMA,
            [("old", "a", "12.0", "")] * 2 + [("a/b", "a", "n/a", "NULL")],
        ),
    )
    tables.import_history(logs)
    logs.append(
        STEP_LOG,
        table(
            STEP_LOG_SCHEMA,
            [("a/b", "b", "1.5", 'two\n"lines"'), ("other", "a", "1", None)],
        ),
    )
    tables.publish("other", logs)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(folder.path).rglob("*.parquet")
    }

    for _ in range(2):
        tables.publish("a/b", logs)
    assert rows(tables.table(STEP_LOG), "run_id", "step", "rows_out", "message") == [
        ("a/b", "a", None, "NULL"),
        ("a/b", "b", None, 'two\n"lines"'),
        ("old", "a", 12, None),
        ("old", "a", 12, None),
        ("other", "a", 1, None),
    ]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }
    assert tables.table(INGESTION_LOG).isEmpty()
    assert ("etl_run_log", "old", 2, 24, None, None) in rows(tables.totals_by_run())


def test_republishing_run_without_rejects_removes_stale_rows(table, folder):
    logs = LogFiles(folder.of_run("run"))
    tables = AuditTables(folder / "audit")
    for rejects in (["run"], []):
        logs.replace(REJECT_LOG, table("run_id string", rejects))
        tables.publish("run", logs)
        assert tables.table(REJECT_LOG).count() == len(rejects)


def test_latest_run_is_selected_by_most_recent_step_start(table):
    schema = "line_no bigint, run_id string, started_at_utc string"
    steps = [(1, "b", "2025-03-02"), (2, "a", "2025-03-02"), (3, "z", "2025-03-01")]
    assert audit.get_latest_run_id(table(schema, steps)) == "a"
    assert audit.of_run(
        table(schema, steps), audit.get_latest_run_id(table(schema, []))
    ).isEmpty()


def test_reject_sample_is_an_order_independent_subset_of_the_log(spark, small_data):
    rejects_df = spark.read.parquet(f"{small_data}/reject_history.parquet")
    examples = rows(audit.sample_rejects(rejects_df))
    assert len(examples) == audit.MAX_REJECT_EXAMPLES
    assert set(examples) <= set(rows(rejects_df))
    assert rows(audit.sample_rejects(rejects_df.repartition(5))) == examples
