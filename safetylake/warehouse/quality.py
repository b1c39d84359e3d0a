"""The 22 data quality rules for the four staged tables, and the quality gate a refresh must pass to continue."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from safetylake.domain import LATITUDE_RANGE, LONGITUDE_RANGE, REPORTING_YEARS
from safetylake.errors import QualityGateError
from safetylake.functions.sql import add_columns, between, is_in, literal, named_columns
from safetylake.operators.duplicates import flag_duplicates
from safetylake.operators.frames import union_all
from safetylake.operators.lookup import LookupTable
from safetylake.operators.rules import RuleAction, Rule, RuleSet
from safetylake.session import Scratch
from safetylake.sources.releases import CASUALTIES, COLLISIONS, VEHICLES
from safetylake.sources.weather import READING_KEY
from safetylake.warehouse.staging import STAGED_TYPES, WEATHER

MAX_REJECT_RATE = 0.05
MISSING_VALUE_CODE = -1
# Valid posted speed limits, in miles per hour.
SPEED_LIMITS = (15, 20, 30, 40, 50, 60, 70)
AGE_RANGE = (0, 110)

_IS_FIRST_OCCURRENCE = "NOT is_repeat"
_HAS_PARENT = "collision_date IS NOT NULL"


def _reject_rule(
    rule_id: str, field: str, pass_condition: str, description: str
) -> Rule:
    return Rule(rule_id, RuleAction.REJECT, field, pass_condition, description)


def _nullify_out_of_range_rule(
    rule_id: str, field: str, bounds: tuple[int, int], missing_code: int | None = None
) -> Rule:
    description = f"{field} lies outside {bounds[0]}..{bounds[1]}"
    return Rule(
        rule_id,
        RuleAction.NULLIFY,
        field,
        between(field, bounds),
        description,
        missing_code,
    )


def build_collision_rules(years: Sequence[int]) -> RuleSet:
    in_bounding_box = f"{between('latitude', LATITUDE_RANGE)} AND {between('longitude', LONGITUDE_RANGE)}"
    is_valid_limit = is_in("speed_limit", SPEED_LIMITS)
    return RuleSet(
        COLLISIONS.table,
        ("collision_index",),
        (
            _reject_rule(
                "DQ001",
                "collision_index",
                "collision_index IS NOT NULL",
                "the report has no collision index",
            ),
            _reject_rule(
                "DQ002",
                "collision_index",
                _IS_FIRST_OCCURRENCE,
                "an earlier report has the same collision index",
            ),
            _reject_rule(
                "DQ003",
                "date",
                "collision_date IS NOT NULL",
                "the date is no day/month/year",
            ),
            _reject_rule(
                "DQ004",
                "date",
                is_in("year(collision_date)", years),
                "the date is in no reporting year",
            ),
            _reject_rule(
                "DQ005",
                "time",
                "collision_hour IS NOT NULL",
                "the time is no hour:minute",
            ),
            _reject_rule(
                "DQ006",
                "collision_severity",
                "collision_severity IN (1, 2, 3)",
                "the collision is ungraded",
            ),
            _reject_rule(
                "DQ007",
                "latitude",
                "latitude IS NOT NULL AND longitude IS NOT NULL",
                "a coordinate is absent",
            ),
            _reject_rule(
                "DQ008",
                "latitude",
                in_bounding_box,
                "the place is not in or near Great Britain",
            ),
            _reject_rule(
                "DQ009",
                "number_of_vehicles",
                "number_of_vehicles >= 1",
                "the report counts no vehicle",
            ),
            _reject_rule(
                "DQ010",
                "number_of_casualties",
                "number_of_casualties >= 1",
                "the report counts no casualty",
            ),
            Rule(
                "DQ011",
                RuleAction.NULLIFY,
                "speed_limit",
                is_valid_limit,
                "no sign shows this limit",
                MISSING_VALUE_CODE,
            ),
        ),
    )


VEHICLE_RULES = RuleSet(
    VEHICLES.table,
    ("collision_index", "vehicle_reference"),
    (
        _reject_rule(
            "DQ101",
            "collision_index",
            _HAS_PARENT,
            "the vehicle belongs to no clean collision",
        ),
        _reject_rule(
            "DQ102",
            "vehicle_reference",
            _IS_FIRST_OCCURRENCE,
            "the collision already has a vehicle of this number",
        ),
        _nullify_out_of_range_rule(
            "DQ103", "age_of_driver", AGE_RANGE, MISSING_VALUE_CODE
        ),
    ),
)
CASUALTY_RULES = RuleSet(
    CASUALTIES.table,
    ("collision_index", "casualty_reference"),
    (
        _reject_rule(
            "DQ201",
            "collision_index",
            _HAS_PARENT,
            "the casualty belongs to no clean collision",
        ),
        _reject_rule(
            "DQ202",
            "casualty_reference",
            _IS_FIRST_OCCURRENCE,
            "the collision already has a casualty of this number",
        ),
        _reject_rule(
            "DQ203",
            "casualty_severity",
            "casualty_severity IN (1, 2, 3)",
            "the injury is ungraded",
        ),
        _nullify_out_of_range_rule(
            "DQ204", "age_of_casualty", AGE_RANGE, MISSING_VALUE_CODE
        ),
    ),
)
WEATHER_RULES = RuleSet(
    WEATHER,
    tuple(READING_KEY),
    (
        _nullify_out_of_range_rule("DQ301", "temperature_2m", (-35, 45)),
        _nullify_out_of_range_rule("DQ302", "precipitation", (0, 150)),
        _nullify_out_of_range_rule("DQ303", "wind_speed_10m", (0, 250)),
        _nullify_out_of_range_rule("DQ304", "relative_humidity_2m", (0, 100)),
    ),
)
CHILD_RULES = {rules.table: rules for rules in (VEHICLE_RULES, CASUALTY_RULES)}

# Collision columns denormalized onto cleaned vehicles and casualties, so their fact tables avoid a second join.
_PARENT_TYPES = {"collision_date": "date", "collision_severity": "int"}
CLEANED_TYPES = STAGED_TYPES | {
    table: STAGED_TYPES[table] | _PARENT_TYPES for table in CHILD_RULES
}


@dataclass(frozen=True)
class Checked:
    """A staged table with any duplicate flags and parent columns its rules need, ready for cleaning and logging."""

    rows: DataFrame
    rules: RuleSet

    def stored(self, scratch: Scratch) -> "Checked":
        """Return a materialized copy, so shuffles run only once when both clean rows and violations are needed."""
        return replace(self, rows=scratch.store(self.rows))

    def clean(self) -> DataFrame:
        return self.rules.clean(self.rows).drop("is_repeat")

    def hits(self) -> DataFrame:
        return self.rules.hits(
            self.rows,
            "source_file" if "source_file" in self.rows.columns else "'weather'",
        )


def check_collisions(
    staged: DataFrame, years: Sequence[int] = REPORTING_YEARS
) -> Checked:
    """Prepare collisions for validation. Later reports are flagged as duplicates even if the first is invalid."""
    rules = build_collision_rules(years)
    return Checked(flag_duplicates(staged, rules.key, "row_id", "is_repeat"), rules)


def select_parent_columns(collisions: DataFrame) -> DataFrame:
    """Select the join key and the columns that vehicles and casualties need from clean collisions."""
    return collisions.select("collision_index", *_PARENT_TYPES)


def build_parent_lookup(stored_collisions: DataFrame) -> LookupTable:
    return LookupTable(select_parent_columns(stored_collisions), ["collision_index"])


def check_children(
    table: str, staged: DataFrame, parent_lookup: LookupTable
) -> Checked:
    """Flag duplicate vehicles or casualties and join the parent collision's date and severity (null for orphans)."""
    rules = CHILD_RULES[table]
    flagged = flag_duplicates(staged, rules.key, "row_id", "is_repeat")
    return Checked(
        parent_lookup.attach(flagged, spread_by=["row_id"], keys_of=staged), rules
    )


def check_weather(staged: DataFrame) -> Checked:
    return Checked(staged, WEATHER_RULES)


def build_reject_log(tables: Iterable[Checked], run_id: str) -> DataFrame:
    """Return every rule violation across the tables, with its record, field, offending value and source file."""
    violations = union_all(table.hits() for table in tables)
    return add_columns(violations, run_id=literal(run_id)).select(
        "run_id", *violations.columns
    )


def count_violations_by_rule(reject_log: DataFrame) -> DataFrame:
    counts = reject_log.groupBy("rule_id", "table_name", "action", "description").agg(
        *named_columns(hits="count(*)")
    )
    return counts.select("rule_id", "table_name", "action", "hits", "description")


@dataclass(frozen=True)
class QualitySummary:
    """Input and clean row counts per table, :func:`count_violations_by_rule` results and the reject rate threshold."""

    input_rows: Mapping[str, int]
    clean_rows: Mapping[str, int]
    rule_hits: Sequence[Mapping[str, Any]]
    max_reject_rate: float

    def hits(self, table: str, action: RuleAction) -> int:
        return sum(
            rule["hits"]
            for rule in self.rule_hits
            if (rule["table_name"], rule["action"]) == (table, action)
        )

    @property
    def reject_rate(self) -> float:
        """Fraction of collisions rejected. Excludes vehicle and casualty rejects, which mostly cascade from these."""
        return 1 - self.clean_rows[COLLISIONS.table] / max(
            self.input_rows[COLLISIONS.table], 1
        )

    @property
    def gate_passed(self) -> bool:
        return self.reject_rate <= self.max_reject_rate

    def enforce_gate(self) -> None:
        if not self.gate_passed:
            raise QualityGateError(
                f"{self.reject_rate:.2%} of the collisions were rejected; the limit is {self.max_reject_rate:.2%}"
            )
