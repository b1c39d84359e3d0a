"""Storage for the full history of monitoring reports, so any report can be read without recomputing it."""

from collections.abc import Iterator
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from safetylake.errors import NotPublishedError
from safetylake.monitoring.report import MonitoringReport
from safetylake.operators.frames import create_local_df
from safetylake.storage import Folder

_QUALITY_METRICS = (
    "missing_rate",
    "reference_missing_rate",
    "missing_rate_increase",
    "out_of_range_rate",
    "unseen_category_rate",
)
_METRICS_SCHEMA = """position int, report_name string, month_start date, batch_rows bigint, retrain_required boolean,
    section string, item string, figure double, status string"""


class ReportStore:
    """Store of JSON and Markdown reports, numbered from 1 in write order. Concurrent writers are not supported."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._history = folder / "history"

    def add(
        self, report: MonitoringReport, name: str, month_start: date | None = None
    ) -> None:
        """Save the report under a new number, even if ``name`` is already used, and make it the latest."""
        number = max(self.numbers(), default=0) + 1
        document = {
            "number": number,
            "report_name": name,
            "month_start": month_start,
        } | report.to_json()
        for folder, stem in (
            (self._history, f"{number:06d}"),
            (self._folder, "latest"),
        ):
            folder.write_text(f"{stem}.md", report.to_markdown())
            folder.write_json(f"{stem}.json", document)

    def numbers(self) -> list[int]:
        """Return the stored report numbers, newest first."""
        return sorted(self._files(), reverse=True)

    def read(self, number: int | None = None) -> dict[str, Any]:
        """Read a full report, defaulting to the latest.

        It includes checks, feature, class and location drift, input quality and performance.
        """
        filenames = self._files()
        filename = filenames.get(
            max(filenames, default=None) if number is None else number
        )
        if filename is None:
            raise NotPublishedError(
                f"there is no monitoring report {number or 'yet'} in {self._folder.path}"
            )
        return self._history.read_json(filename)

    def summaries(self) -> list[dict[str, Any]]:
        """Return each report's metadata and retraining decision, newest first."""
        fields = (
            "number",
            "report_name",
            "month_start",
            "checked_at",
            "batch_rows",
            "retrain_required",
            "reasons",
        )
        return [
            {field: report.get(field) for field in fields}
            for report in self._newest_first()
        ]

    def figures(self) -> DataFrame:
        """Return one row per check, drift and input quality metric in each report; ``position`` 1 is the newest report."""
        rows = (
            report
            | metric
            | {
                "position": position,
                "month_start": _parse_date(report.get("month_start")),
            }
            for position, report in enumerate(self._newest_first(), start=1)
            for metric in _extract_metrics(report)
        )
        return create_local_df(self._folder.spark, rows, _METRICS_SCHEMA)

    def _files(self) -> dict[int, str]:
        json_files = (name for name in self._history.names() if name.endswith(".json"))
        return {
            int(name.removesuffix(".json").partition("-")[0]): name
            for name in json_files
        }

    def _newest_first(self) -> Iterator[dict[str, Any]]:
        return (
            self._history.read_json(filename)
            for _, filename in sorted(self._files().items(), reverse=True)
        )


def _parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def _extract_metrics(report: dict[str, Any]) -> Iterator[dict[str, Any]]:
    for check in report["checks"]:
        status = check["kind"] if check["triggered"] else "ok"
        yield {
            "section": "check",
            "item": check["check_name"],
            "figure": check["observed"],
            "status": status,
        }
    for row in report["feature_drift"]:
        yield {
            "section": "drift",
            "item": row["feature"],
            "figure": row["psi"],
            "status": row["status"],
        }
    for row in report["input_quality"]:
        yield from (
            {"section": name, "item": row["feature"], "figure": row[name]}
            for name in _QUALITY_METRICS
        )
