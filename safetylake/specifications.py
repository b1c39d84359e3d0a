"""The results of the queries stated a second time, as plain SQL for DuckDB, against which the tests check them.

Each ``sql/<name>.sql`` beside the code is one SELECT. It reads the input tables, and other results by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Specifications:
    """The library's SQL files, and those under any further folders."""

    def __init__(self, *further_roots: Path) -> None:
        files = (
            file
            for root in (Path(__file__).parent, *further_roots)
            for file in root.glob("*/sql/*.sql")
        )
        self._selects = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def query(self, name: str) -> str:
        """One statement that computes the result from the input tables alone."""
        needs: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            current = pending.pop()
            if current not in needs:
                needs[current] = [
                    table
                    for table in _TABLE_NAME.findall(self._selects[current])
                    if table in self
                ]
                pending += needs[current]
        order = TopologicalSorter(needs).static_order()
        steps = (f"{step} AS MATERIALIZED (\n{self._selects[step]})" for step in order)
        return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"
