from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from safetylake.errors import SafetyLakeError
from safetylake.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    materialize,
    create_scratch_folder,
)
from tests.support import rows


def test_csv_round_trip_preserves_special_characters(table, folder):
    texts = [
        " padded\t",
        'say "no"',
        '"',
        "a,b",
        "two\nlines",
        "\r",
        "a\r\nb",
        "\n",
        "back\\",
        '\\"',
        "#x",
        "\ufeffŷ",
    ]
    df = table(
        "id int, text string, last string",
        [(i, text, text) for i, text in enumerate([*texts, None])],
    )
    folder.write_csv(df)
    assert rows(folder.read_csv(df.schema)) == rows(df)


def test_run_id_cannot_cause_path_traversal(folder):
    run_ids = ["..", "../other", "a/b", "", "_hidden", "12:00 *", "100%", "tŷ"]
    for run_id in run_ids:
        folder.of_run(run_id).write_text("note.txt", run_id)
    assert sorted(folder.run_ids()) == sorted(run_ids)
    assert {
        file.parent.parent for file in Path(folder.path).parent.rglob("note.txt")
    } == {Path(folder.path)}


def test_only_run_scoped_tables_can_be_overwritten(spark, folder):
    for row_count in (1, 2):
        assert (folder.of_run("run") / "table").write_table(
            spark.range(row_count)
        ).count() == row_count
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write_table(spark.range(1))


def test_write_json_replaces_whole_file_and_leaves_no_temp_file(folder):
    assert folder.read_json("marker.json") is None
    folder.write_json("marker.json", {"run": "a much longer first version"})
    folder.write_json("marker.json", {"run": "ŷ"})
    assert folder.read_json("marker.json") == {"run": "ŷ"}
    assert not list(Path(folder.path).glob("*draft*"))


def test_materialize_writes_to_session_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_folder_requires_shared_checkpoint_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SafetyLakeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "the test")
    assert run_in_parallel(
        spark, lambda: 1, lambda: context.getLocalProperty("owner")
    ) == [1, "the test"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
