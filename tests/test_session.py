from safetylake.plans.refresh import DataFolder, RefreshPipeline
from safetylake.session import WIDE_ROW_SETTINGS, with_wide_row_settings, clone_session
from safetylake.storage import Folder


def test_refresh_tunes_cloned_session_and_preserves_caller_settings(spark, folder):
    caller_conf = {
        "spark.sql.codegen.hugeMethodLimit": "65535",
        "spark.sql.shuffle.partitions": "3",
        "fs.store.region": "west",
    }
    caller_conf["spark.checkpoint.dir"] = folder.path
    caller_session = clone_session(spark, caller_conf)
    cleaned_folder = RefreshPipeline(
        Folder(caller_session, folder.path), "run", DataFolder()
    ).folders.cleaned.folder
    expected = caller_conf | WIDE_ROW_SETTINGS
    assert {key: cleaned_folder.spark.conf.get(key) for key in expected} == expected
    assert {key: caller_session.conf.get(key) for key in caller_conf} == caller_conf
    assert with_wide_row_settings(cleaned_folder) is cleaned_folder
