"""Build individual warehouse tables directly from raw data, without running a full refresh."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import WEATHER_MEASURES
from safetylake.operators.frames import repartition_small_input
from safetylake.operators.lookup import LookupTable
from safetylake.session import parallel_map, run_in_parallel, materialize
from safetylake.sources.releases import CASUALTIES, COLLISIONS, VEHICLES, Dataset
from safetylake.sources.tables import read_table
from safetylake.sources.weather import extract_hourly_readings
from safetylake.warehouse import enrichment, marts, quality, star
from safetylake.warehouse.staging import stage

_CHILD_DATASETS = (VEHICLES, CASUALTIES)


class RawData:
    """The raw tables in a data directory, and tables derived from them with the same transformations as a refresh.

    Inputs are read lazily, only when the requested table depends on them.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def staged(self, dataset: Dataset) -> DataFrame:
        return stage(
            repartition_small_input(self.table(f"raw_{dataset.table}"), "row_id"),
            dataset,
        )

    def staged_weather(self) -> DataFrame:
        return extract_hourly_readings(self.table("weather_files"))

    @cached_property
    def codes(self) -> enrichment.CodeBook:
        return enrichment.CodeBook(self.table("code_labels"))

    @cached_property
    def checked_collisions(self) -> quality.Checked:
        return quality.check_collisions(self.staged(COLLISIONS))

    @cached_property
    def _parent_rows(self) -> DataFrame:
        return materialize(
            quality.select_parent_columns(self.checked_collisions.clean())
        )

    @cached_property
    def _parents(self) -> LookupTable:
        return quality.build_parent_lookup(self._parent_rows)

    def checked_children(self, dataset: Dataset) -> quality.Checked:
        return quality.check_children(
            dataset.table, self.staged(dataset), self._parents
        )

    def checked_weather(self) -> quality.Checked:
        return quality.check_weather(self.staged_weather())

    def checked_tables(self) -> list[quality.Checked]:
        return [
            self.checked_collisions,
            *self._both_children(self._parents),
            self.checked_weather(),
        ]

    def _both_children(self, parent_lookup: LookupTable) -> list[quality.Checked]:
        def check_child(dataset: Dataset) -> quality.Checked:
            return quality.check_children(
                dataset.table, self.staged(dataset), parent_lookup
            )

        return list(parallel_map(self._spark, _CHILD_DATASETS, check_child).values())

    def _readings(
        self, measures: Collection[str] = tuple(WEATHER_MEASURES)
    ) -> LookupTable:
        checked = quality.check_weather(
            extract_hourly_readings(self.table("weather_files"), measures)
        )
        return enrichment.build_weather_lookup(materialize(checked.clean()))

    def collisions(
        self, *, labels: bool = False, weather: Collection[str] = ()
    ) -> DataFrame:
        """Return clean collisions with time, severity and weather keys, plus optional labels and weather measures.

        The collisions are not materialized, so column pruning limits parsing to the raw fields the caller uses.
        """
        df, codes, weather_lookup = run_in_parallel(
            self._spark,
            lambda: enrichment.with_weather_key(
                enrichment.with_time_and_severity(self.checked_collisions.clean())
            ),
            lambda: self.codes if labels else None,
            lambda: self._readings(weather) if weather else None,
        )
        if weather_lookup:
            df = enrichment.with_weather(
                df,
                weather_lookup,
                keys_of=enrichment.with_weather_key(self.staged(COLLISIONS)),
            )
        return enrichment.with_labels(df, codes) if codes else df

    def road_users(self) -> DataFrame:
        """Return clean collision identifiers with their vehicle and casualty aggregates."""
        vehicles, casualties = (
            checked.clean() for checked in self._both_children(self._parents)
        )
        return enrichment.with_road_users(
            self._parent_rows, vehicles, casualties, self.codes
        )

    def enriched_collisions(self) -> DataFrame:
        """Return fully enriched clean collisions, with the joins materialized."""

        def load_clean_tables() -> list[DataFrame]:
            collisions = materialize(
                enrichment.select_reporting_columns(self.checked_collisions.clean())
            )
            children = self._both_children(quality.build_parent_lookup(collisions))
            return [collisions, *(checked.clean() for checked in children)]

        tables, weather_lookup, codes = run_in_parallel(
            self._spark, load_clean_tables, self._readings, lambda: self.codes
        )
        return enrichment.enrich(*tables, weather_lookup, codes)

    def vehicle_fact(self) -> DataFrame:
        return star.vehicle_fact(self.checked_children(VEHICLES).clean(), self.codes)

    def casualty_fact(self) -> DataFrame:
        return star.casualty_fact(self.checked_children(CASUALTIES).clean(), self.codes)

    def casualties_with_vehicle_category(self) -> DataFrame:
        vehicles = materialize(
            self.vehicle_fact().select(*marts.VEHICLE_KEY, "vehicle_category")
        )
        return marts.with_vehicle_category(self.casualty_fact(), vehicles)
