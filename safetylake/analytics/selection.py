"""Dashboard filters."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from safetylake.functions.sql import between, is_in

# Filter-to-column mappings for the feature table and the joined star schema.
FEATURE_TABLE_COLUMNS = {
    "years": "year",
    "nations": "nation",
    "areas": "urban_or_rural",
    "forces": "police_force",
    "severities": "severity_label",
}
STAR_COLUMNS = FEATURE_TABLE_COLUMNS | {
    "areas": "urban_rural_label",
    "forces": "police_force_name",
}


@dataclass(frozen=True)
class Selection:
    """Allowed values for each filter. None disables the filter; an empty list matches no rows."""

    years: Sequence[int] | None = None
    nations: Sequence[str] | None = None
    areas: Sequence[str] | None = None
    forces: Sequence[str] | None = None
    severities: Sequence[str] | None = None

    def condition(self, columns: Mapping[str, str]) -> str:
        predicates = [
            is_in(columns[name], values)
            for name, values in asdict(self).items()
            if values is not None
        ]
        return " AND ".join(predicates) or "TRUE"

    def date_key_condition(self) -> str:
        """Return the year filter as range predicates on a fact table's ``date_key`` to enable file skipping."""
        if self.years is None:
            return "TRUE"
        ranges = (
            between("date_key", (year * 10_000 + 101, year * 10_000 + 1231))
            for year in self.years
        )
        return " OR ".join(ranges) or "FALSE"

    def apply(
        self, collisions: DataFrame, columns: Mapping[str, str] = FEATURE_TABLE_COLUMNS
    ) -> DataFrame:
        return collisions.filter(self.condition(columns))


SELECT_ALL = Selection()
