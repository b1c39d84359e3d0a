"""Literals and the small combinators from which the other expressions are made."""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Scalar = str | int | float | bool | date | datetime | None

# Quotes and backslashes would end a literal, and "${...}" would be taken for a variable.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: Scalar) -> str:
    """A Python value as a SQL literal. Safe for text that comes from the data."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value}'"
        case date():
            return f"DATE '{value}'"
        case _:
            return (
                "'"
                + _NEEDS_ESCAPE.sub(lambda found: f"\\u{ord(found[0]):04x}", value)
                + "'"
            )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def literal_array(values: Iterable[Scalar]) -> str:
    return array(map(literal, values))


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Membership in a list, which may be empty."""
    listed = ", ".join(map(literal, choices))
    return f"({value} IN ({listed}))" if listed else "FALSE"


def between(value: str, bounds: tuple[float, float]) -> str:
    return f"({value} >= {literal(bounds[0])} AND {value} <= {literal(bounds[1])})"


def fill_null(value: str, fallback: Scalar) -> str:
    return f"coalesce({value}, {literal(fallback)})"


def map_lookup(key: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """The value that a short ``mapping`` has for ``key``, or null."""
    entries = ", ".join(
        f"{literal(source)}, {literal(target)}" for source, target in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})" if entries else "NULL"


def nth(position: str, values: Iterable[Scalar]) -> str:
    """The value at ``position``, counted from 1; null outside the list."""
    return f"get({literal_array(values)}, {position} - 1)"


def position_in(value: str, values: Iterable[Scalar]) -> str:
    """Where ``value`` stands in the list, counted from 1; null if it is not there."""
    return map_lookup(
        value, {item: position for position, item in enumerate(values, start=1)}
    )


def let(value: str, name: str, body: str) -> str:
    """``body``, in which ``name`` stands for ``value``; the value is computed once however often it is used.

    It also keeps a wide projection from being compiled into one method too large for the JVM to optimise.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def explode_structs(structs: Iterable[str]) -> str:
    """A generator that turns one input row into one row per struct."""
    return f"inline({array(structs)})"


def pushdown_barrier(value: str) -> str:
    """A generator that yields just ``value``.

    The optimizer copies a plain projection into every filter that it pushes below it. A generator stops
    that, which matters when the value is costly, as a parsed document is.
    """
    return f"explode(array({value}))"


def ddl(types: Mapping[str, str]) -> str:
    """Column names and types as a schema string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in types.items())


def named_columns(**expressions: str) -> list[Column]:
    """Expressions as columns of the given names, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def add_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
