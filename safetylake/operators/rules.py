"""Declarative data-quality rules, all applied to a table in a single projection."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from safetylake.functions.numbers import format_decimal
from safetylake.functions.sql import (
    add_columns,
    array,
    literal,
    map_lookup,
    named_columns,
    fill_null,
)

NULL_TEXT = "<null>"


class RuleAction(StrEnum):
    """The action taken on a rule violation: drop the row or set the value to null."""

    REJECT = "REJECT"
    NULLIFY = "NULLIFY"


@dataclass(frozen=True)
class Rule:
    """A data-quality condition that valid rows must satisfy.

    A REJECT rule is violated unless ``requires`` is true. A NULLIFY rule is violated if ``field`` is not null and
    ``requires`` is false. ``not_given``, the source's missing-value sentinel, is nullified without logging a violation.
    """

    rule_id: str
    action: RuleAction
    field: str
    requires: str
    description: str
    not_given: int | None = None

    @property
    def broken(self) -> str:
        if self.action is RuleAction.REJECT:
            return f"(({self.requires}) IS NOT TRUE)"
        presence_check = (
            "IS NOT NULL" if self.not_given is None else f"<> {self.not_given}"
        )
        return f"(({self.field} {presence_check} AND NOT ({self.requires})) IS TRUE)"


@dataclass(frozen=True)
class RuleSet:
    """A table's rules in evaluation order, and the key columns that identify a record."""

    table: str
    key: tuple[str, ...]
    rules: tuple[Rule, ...]

    def _having(self, action: RuleAction) -> list[Rule]:
        return [rule for rule in self.rules if rule.action is action]

    @property
    def _first_rejection(self) -> str:
        when_clauses = " ".join(
            f"WHEN {rule.broken} THEN {literal(rule.rule_id)}"
            for rule in self._having(RuleAction.REJECT)
        )
        return f"CASE {when_clauses} END" if when_clauses else "string(NULL)"

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop rows that violate a REJECT rule and nullify values that fail a NULLIFY rule."""
        accepted_df = df.filter(f"{self._first_rejection} IS NULL")
        nullify_exprs = {
            rule.field: f"IF({rule.requires}, {rule.field}, NULL)"
            for rule in self._having(RuleAction.NULLIFY)
        }
        return add_columns(accepted_df, **nullify_exprs)

    def hits(self, df: DataFrame, source_file: str = "source_file") -> DataFrame:
        """Return the rule violation log.

        A rejected row is logged once, under the first REJECT rule it violates. An accepted row is logged once
        for each NULLIFY rule it violates.
        """
        nullify_rules = self._having(RuleAction.NULLIFY)
        evaluated_df = add_columns(df, _rejection=self._first_rejection)
        invalid_df = evaluated_df.filter(
            " OR ".join(
                ["_rejection IS NOT NULL", *(rule.broken for rule in nullify_rules)]
            )
        )
        nullify_id_exprs = (
            f"IF(_rejection IS NULL AND {rule.broken}, {literal(rule.rule_id)}, NULL)"
            for rule in nullify_rules
        )
        violations_df = invalid_df.selectExpr(
            "*", f"explode({array(['_rejection', *nullify_id_exprs])}) AS rule_id"
        )
        return violations_df.filter("rule_id IS NOT NULL").select(
            *named_columns(
                table_name=literal(self.table),
                record_id=f"concat_ws('|', {', '.join(fill_null(f'string({key})', NULL_TEXT) for key in self.key)})",
                rule_id="rule_id",
                action=map_lookup(
                    "rule_id", {rule.rule_id: rule.action.value for rule in self.rules}
                ),
                field=map_lookup(
                    "rule_id", {rule.rule_id: rule.field for rule in self.rules}
                ),
                value=self._offending_value(dict(df.dtypes)),
                description=map_lookup(
                    "rule_id", {rule.rule_id: rule.description for rule in self.rules}
                ),
                source_file=source_file,
            )
        )

    def _offending_value(self, dtypes: dict[str, str]) -> str:
        def format_field(field: str) -> str:
            return (
                format_decimal(field)
                if dtypes[field] == "double"
                else f"string({field})"
            )

        when_clauses = " ".join(
            f"WHEN {literal(rule.rule_id)} THEN {format_field(rule.field)}"
            for rule in self.rules
        )
        return fill_null(f"CASE rule_id {when_clauses} END", NULL_TEXT)
