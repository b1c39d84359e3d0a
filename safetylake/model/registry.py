"""Model registry that tracks versions, promotion and rollback history, and the champion used for serving."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from safetylake.errors import NotPublishedError
from safetylake.functions.sql import add_columns, literal
from safetylake.model.classifier import SeverityModel
from safetylake.model.metrics import METRIC_DECIMALS
from safetylake.operators.frames import create_local_df
from safetylake.storage import Folder

MIN_MACRO_F1_GAIN = 0.005

_METADATA_FILE = "metadata.json"
_POINTER_FILE = "current.json"
_EVENT_SCHEMA = """event_no int, action string, version int, macro_f1 double, compared_with int, delta double,
    promoted boolean, champion_version int"""


@dataclass(frozen=True)
class ModelBundle:
    """The artifact folder for one version, containing its model, metadata and training profile."""

    folder: Folder
    version: int

    @property
    def model_folder(self) -> Folder:
        return self.folder / "model"

    @property
    def profile_folder(self) -> Folder:
        return self.folder / "profile"

    @cached_property
    def metadata(self) -> dict[str, Any]:
        return self.folder.read_json(_METADATA_FILE)

    @property
    def trained_at(self) -> datetime:
        return datetime.fromisoformat(self.metadata["trained_at"])

    @cached_property
    def model(self) -> SeverityModel:
        return SeverityModel.load(self.model_folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the stored model's scores and its ``model_version``."""
        return add_columns(
            self.model.score(df), model_version=literal(str(self.version))
        )


@dataclass(frozen=True)
class RegistryEvent:
    """A registry history entry recording a promotion decision for a new version, or a rollback."""

    event_no: int
    action: str
    version: int
    champion_version: int
    macro_f1: float | None = None
    compared_with: int | None = None
    delta: float | None = None
    promoted: bool | None = None


class ModelRegistry:
    """Append-only store of model versions and events. Concurrent writers are not supported.

    The ``champion`` subfolder holds the exports and a pointer to the active one, and is all that a scoring
    job needs. The pointer is updated only after an export completes, so a failed export keeps the old champion.
    """

    def __init__(self, folder: Folder) -> None:
        self._versions = folder / "versions"
        self._events = folder / "events"
        self._champion = folder / "champion"

    def new_bundle(self) -> ModelBundle:
        """Reserve a folder for the next version. The version is not listed until it is registered."""
        bundle = self._bundle(max(map(int, self._versions.names()), default=0) + 1)
        bundle.folder.create()
        return bundle

    def versions(self) -> list[int]:
        return sorted(
            int(name)
            for name in self._versions.names()
            if (self._versions / name / _METADATA_FILE).exists()
        )

    def champion_version(self) -> int | None:
        pointer = self._champion.read_json(_POINTER_FILE)
        return pointer and pointer["version"]

    def champion(self) -> ModelBundle:
        """Return the current champion's exported bundle."""
        pointer = self._champion.read_json(_POINTER_FILE)
        if pointer is None:
            raise NotPublishedError(
                f"there is no champion in {self._champion.path}; train a model first"
            )
        return ModelBundle(self._champion / pointer["export"], pointer["version"])

    def register(
        self,
        bundle: ModelBundle,
        metadata: Mapping[str, Any],
        macro_f1: float,
        score_champion: Callable[[ModelBundle], float],
        min_gain: float = MIN_MACRO_F1_GAIN,
    ) -> RegistryEvent:
        """Register a version, and promote it if it is the first or beats the champion by at least ``min_gain``.

        ``score_champion`` must return the champion's macro-F1 on the same rows used for ``macro_f1``.
        """
        current_version = self.champion_version()
        delta = (
            None
            if current_version is None
            else round(macro_f1 - score_champion(self.champion()), METRIC_DECIMALS)
        )
        promoted = delta is None or delta >= min_gain
        champion_version = bundle.version if promoted else current_version
        event = RegistryEvent(
            self._next_event_no(),
            "train",
            bundle.version,
            champion_version,
            macro_f1,
            current_version,
            delta,
            promoted,
        )
        bundle.folder.write_json(
            _METADATA_FILE,
            {**metadata, "version": bundle.version, "decision": asdict(event)},
        )
        return self._record(event, export=promoted)

    def roll_back(self, version: int) -> RegistryEvent:
        """Restore an earlier version as the champion."""
        if version not in self.versions():
            raise NotPublishedError(
                f"there is no version {version} in {self._versions.path}"
            )
        return self._record(
            RegistryEvent(self._next_event_no(), "rollback", version, version),
            export=True,
        )

    def history(self) -> DataFrame:
        """Return all stored registry events."""
        return create_local_df(
            self._events.spark,
            map(self._events.read_json, self._events.names()),
            _EVENT_SCHEMA,
        )

    def _bundle(self, version: int) -> ModelBundle:
        return ModelBundle(self._versions / str(version), version)

    def _next_event_no(self) -> int:
        return len(self._events.names()) + 1

    def _record(self, event: RegistryEvent, *, export: bool) -> RegistryEvent:
        if export:
            export_name = f"export-{event.version}-{uuid.uuid4().hex}"
            self._bundle(event.version).folder.copy_to(self._champion / export_name)
            self._champion.write_json(
                _POINTER_FILE, {"version": event.version, "export": export_name}
            )
        self._events.write_json(f"{event.event_no:06d}.json", asdict(event))
        return event
