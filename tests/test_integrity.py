from safetylake.operators import lookup
from safetylake.operators.integrity import ForeignKey, count_rows_and_orphans
from tests.support import get_physical_plan


def test_foreign_keys_to_a_large_parent_share_one_scan(
    spark, table, folder, monkeypatch
):
    tables = {
        "large": (folder / "large").write_table(
            table("large_id int", [*range(100), 1, None])
        ),
        "small": table("id int", [1, 1]),
        "first": table(
            "a int, b int", [(1, 1), (1, 2), (200, 1), (200, 1), (None, None)]
        ),
        "second": table("a int", [5, 200]),
        "empty": table("a int", []),
    }
    foreign_keys = [
        ForeignKey(name, "a", "large", "large_id")
        for name in ("first", "second", "empty")
    ]
    foreign_keys.append(ForeignKey("first", "b", "small", "id"))
    plans, df_class = [], type(tables["large"])
    original_collect = df_class.collect

    def spy_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000)
    row_counts, orphan_counts = count_rows_and_orphans(tables, foreign_keys)
    assert row_counts == {"first": 5, "second": 2, "empty": 0}
    assert orphan_counts == dict(zip(foreign_keys, [3, 1, 0, 2], strict=True))
    # One scan measures the parent table's size, and one checks the foreign keys.
    assert "".join(plans).count("FileScan") == 2
