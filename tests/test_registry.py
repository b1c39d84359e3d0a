import pytest

from safetylake.errors import NotPublishedError
from safetylake.model.registry import ModelRegistry
from safetylake.storage import Folder
from tests.support import rows


def submit(folder: Folder, macro_f1: float):
    registry = ModelRegistry(folder)
    return registry.register(
        registry.new_bundle(),
        {"f1": macro_f1},
        macro_f1,
        lambda champion: champion.metadata["f1"],
    )


def test_promotion_requires_minimum_improvement_over_champion(folder):
    for macro_f1 in (0.285, 0.28999, 0.29, 0.1):
        submit(folder, macro_f1)
    assert rows(
        ModelRegistry(folder).history(),
        "version",
        "compared_with",
        "delta",
        "promoted",
        "champion_version",
    ) == [
        (1, None, None, True, 1),
        (2, 1, 0.00499, False, 1),
        (3, 1, 0.005, True, 3),
        (4, 3, -0.19, False, 3),
    ]
    assert ModelRegistry(folder).champion().metadata["f1"] == 0.29


def test_rollback_updates_champion_and_keeps_all_versions(folder):
    submit(folder, 0.3)
    submit(folder, 0.5)
    registry = ModelRegistry(folder)
    registry.roll_back(1)
    assert (registry.champion().version, registry.versions()) == (1, [1, 2])
    assert submit(folder, 0.4).promoted


def test_unregistered_bundle_is_not_published_and_its_version_is_not_reused(folder):
    registry = ModelRegistry(folder)
    unregistered_bundle = registry.new_bundle()
    with pytest.raises(NotPublishedError, match="no champion"):
        registry.champion()
    with pytest.raises(NotPublishedError, match="no version 1"):
        registry.roll_back(unregistered_bundle.version)
    assert submit(folder, 0.3).version == 2


def test_failed_export_leaves_champion_and_history_unchanged(folder, monkeypatch):
    def fail_during_copy(_, target: Folder) -> None:
        target.create()
        raise OSError("disk full")

    submit(folder, 0.3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Folder, "copy_to", fail_during_copy)
        submit(folder, 0.5)
    assert ModelRegistry(folder).champion_version() == 1
    assert rows(ModelRegistry(folder).history(), "champion_version") == [(1,)]
    submit(folder, 0.6)
    assert ModelRegistry(folder).champion().metadata["f1"] == 0.6
