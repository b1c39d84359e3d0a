"""Tests for the dashboard panels, using a synthetic warehouse of collisions that differ only by ID."""

import pytest

from safetylake.analytics import dashboard
from safetylake.analytics.selection import SELECT_ALL, Selection
from safetylake.operators.frames import stack_levels
from safetylake.warehouse.schema import ANALYTICS_TABLES, FACTS
from safetylake.warehouse.store import Warehouse
from tests.support import rows

NUM_COLLISIONS = 500
SQL_LITERALS_BY_TYPE = {
    "string": "'Fatal'",
    "date": "'2024-03-05'",
    "timestamp_ntz": "'2024-03-05'",
}


@pytest.fixture
def warehouse(spark, folder):
    def make_table(name, types):
        values = {
            column: SQL_LITERALS_BY_TYPE.get(dtype, "1")
            for column, dtype in types.items()
        } | {"collision_index": "id"}
        columns = (
            f"CAST({values[column]} AS {dtype}) AS {column}"
            for column, dtype in types.items()
        )
        return spark.range(0, NUM_COLLISIONS if name in FACTS else 1, 1, 1).selectExpr(
            *columns
        )

    store = Warehouse(folder)
    store.load(
        "run",
        {
            name: make_table(name, table.types)
            for name, table in ANALYTICS_TABLES.items()
        },
    )
    return store


def test_rows_are_aggregated_before_fan_out_to_selections_and_panels(
    warehouse, monkeypatch
):
    input_row_counts = []

    def spy_stack_levels(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return stack_levels(df, *args, **kwargs)

    monkeypatch.setattr(dashboard, "stack_levels", spy_stack_levels)
    selections = {
        "all": SELECT_ALL,
        "fatal": Selection(severities=["Fatal"]),
        "none": Selection(nations=[]),
    }
    panel_rows = rows(
        dashboard.build_panels(warehouse, selections),
        "selection",
        "fatal",
        "casualties",
    )
    expected_totals = [
        (name, NUM_COLLISIONS, NUM_COLLISIONS)
        for name in ("all", "fatal")
        for _ in range(18)
    ]
    assert panel_rows == [*expected_totals, ("none", 0, 0)]
    assert sorted(input_row_counts) == [2, 8]
