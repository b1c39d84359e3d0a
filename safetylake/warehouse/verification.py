"""Post-load validation and data dictionary generation for the warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from safetylake.errors import LoadMismatchError
from safetylake.functions.sql import literal, explode_structs, struct
from safetylake.operators.frames import count_rows, create_local_df, union_all
from safetylake.operators.integrity import count_rows_and_orphans
from safetylake.session import run_in_parallel
from safetylake.storage import Folder
from safetylake.warehouse.schema import ANALYTICS_TABLES, AUDIT_TABLES, FOREIGN_KEYS

_CHECKS_FILE = "load_checks.json"
_CHECK_SCHEMA = (
    "check_name string, subject string, expected bigint, actual bigint, passed boolean"
)


@dataclass(frozen=True)
class LoadCheck:
    check_name: str
    subject: str
    expected: int
    actual: int

    @property
    def passed(self) -> bool:
        return self.actual == self.expected


def check_load(
    run_output: Mapping[str, DataFrame], loaded_tables: Mapping[str, DataFrame]
) -> list[LoadCheck]:
    """Reconcile loaded row counts against the run's output and count orphan rows for each foreign key."""
    child_tables = {fk.table for fk in FOREIGN_KEYS}
    expected_counts, other_counts, (child_counts, orphan_counts) = run_in_parallel(
        loaded_tables["fact_accident"].sparkSession,
        lambda: count_rows(run_output),
        lambda: count_rows(
            {name: df for name, df in loaded_tables.items() if name not in child_tables}
        ),
        lambda: count_rows_and_orphans(loaded_tables, FOREIGN_KEYS),
    )
    actual_counts = other_counts | child_counts
    return [
        *(
            LoadCheck("row_count", name, expected_counts[name], actual_counts[name])
            for name in ANALYTICS_TABLES
        ),
        *(
            LoadCheck("orphans", f"{fk.table}.{fk.column}", 0, count)
            for fk, count in orphan_counts.items()
        ),
    ]


def assert_checks_passed(checks: Sequence[LoadCheck]) -> None:
    if failed := [check for check in checks if not check.passed]:
        details = (
            f"{check.check_name} of {check.subject} is {check.actual}, not {check.expected}"
            for check in failed
        )
        raise LoadMismatchError("; ".join(details))


def write_checks(checks: Sequence[LoadCheck], reports_folder: Folder) -> None:
    reports_folder.write_json(
        _CHECKS_FILE, [asdict(check) | {"passed": check.passed} for check in checks]
    )


def read_checks(reports_folder: Folder) -> DataFrame:
    """Read all check results, passed or failed, from a run's latest verification."""
    return create_local_df(
        reports_folder.spark, reports_folder.read_json(_CHECKS_FILE), _CHECK_SCHEMA
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the data dictionary: one row per stored column with its type, keys, comment, and row and null counts."""
    table_specs = ANALYTICS_TABLES | AUDIT_TABLES
    references = {
        (fk.table, fk.column): f"{fk.parent_table}.{fk.parent_column}"
        for fk in FOREIGN_KEYS
    }

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        counts_df = df.selectExpr(
            "count(*) AS _rows",
            *(f"count(`{column}`) AS `{column}`" for column in df.columns),
        )
        entries = (
            struct(
                table_name=literal(name),
                table_comment=literal(table_specs[name].comment),
                position=literal(position),
                column_name=literal(field.name),
                data_type=literal(field.dataType.simpleString()),
                is_key=literal(field.name in table_specs[name].key),
                refers_to=f"string({literal(references.get((name, field.name)))})",
                comment=f"string({literal(field.metadata.get('comment'))})",
                row_count="_rows",
                null_count=f"_rows - `{field.name}`",
            )
            for position, field in enumerate(df.schema, start=1)
        )
        return counts_df.selectExpr(explode_structs(entries))

    return union_all(describe_table(name, df) for name, df in tables.items())
