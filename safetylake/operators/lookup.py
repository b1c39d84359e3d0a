"""Many-to-one joins that choose a join strategy based on the measured size of the lookup table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from safetylake.functions.sql import (
    Scalar,
    add_columns,
    is_in,
    literal,
    map_lookup,
    named_columns,
)
from safetylake.operators.frames import coalesce_for_sketches, disable_broadcast
from safetylake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
MAX_INLINE_ENTRIES = 1_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

# A key is hot once it has a quarter of an average partition's rows. Salts are hash-partitioned, so many are
# needed for an even distribution.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 16
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 40


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-row size in bytes: a fixed-width slot plus any variable-length or nested content."""
    match kind:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                lit(_FIELD_BYTES),
            )
        case ArrayType():
            header_bytes = lit(2 * _FIELD_BYTES).cast("long")
            content_bytes = aggregate(
                value,
                header_bytes,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            )
        case _:
            content_bytes = lit(0)
    return coalesce(content_bytes.cast("long"), lit(0)) + _FIELD_BYTES


def _estimate_size_in_memory(df: DataFrame) -> int:
    """Estimate the size in bytes of ``df`` as an in-memory hash table."""
    field_sizes = (
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    return df.select(F.sum(sum(field_sizes, lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the table, measured eagerly, is small enough to broadcast."""
    broadcast_disabled = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        not broadcast_disabled
        and _estimate_size_in_memory(table) <= MAX_BROADCAST_BYTES
    )


class LookupTable:
    """A materialized table with at most one row per join key, for joining to potentially skewed data.

    The table is measured once, and broadcast if it is small and broadcast joins are enabled. Otherwise both
    sides are shuffled: hot keys are salted across many tasks, and only their lookup rows are replicated
    for each salt.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = list(keys)
        self._fits_broadcast = fits_broadcast(table)

    def attach(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        how: str = "left",
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. ``spread_by`` names columns that vary within a key, used for salting.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``keys_of`` for hot key detection.
        """
        if self._fits_broadcast:
            return rows.join(broadcast(self._table), self._keys, how)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_salts = min(_SALTS_PER_PARTITION * num_partitions, MAX_SALTS)
        min_support = 1 / min(_HOT_KEYS_PER_PARTITION * num_partitions, MAX_HOT_KEYS)
        is_hot = self._hot_key_test(rows if keys_of is None else keys_of, min_support)
        salted_df = add_columns(
            rows,
            _salt=f"IF({is_hot}, int(pmod(xxhash64({', '.join(spread_by)}), {num_salts})), 0)",
        )
        replicated_df = self._table.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
        )
        return salted_df.join(
            disable_broadcast(replicated_df), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _hot_key_test(self, rows: DataFrame, min_support: float) -> str:
        """Build a SQL predicate for hot keys using a fixed-size sketch. False positives only add replication."""
        dtypes = dict(self._table.dtypes)
        key_hash = (
            "xxhash64("
            + ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in self._keys)
            + ")"
        )
        hashes_df = coalesce_for_sketches(
            rows.select(*named_columns(key_hash=key_hash))
        )
        return is_in(
            key_hash, hashes_df.freqItems(["key_hash"], min_support).first()[0]
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` that grows with the data and has few rows per key.

    Every key is salted, and each table row is replicated only for the salts that its key uses. This needs
    no hot key detection, size measurement or broadcast.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(disable_broadcast(table), list(keys))
    )
    return salted_df.join(disable_broadcast(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )


class CodeMapper:
    """Maps keys to values using a table of named mappings, such as code lists.

    Small tables are inlined as map literals, so any number of columns can be mapped in one projection.
    Larger tables are joined, one column at a time.
    """

    def __init__(
        self,
        entries_df: DataFrame,
        list_column: str,
        key_column: str,
        value_column: str,
    ) -> None:
        self._entries = entries_df.select(
            *named_columns(_list=list_column, _key=key_column, _value=value_column)
        )
        self._value_type = dict(self._entries.dtypes)["_value"]
        self._inline: dict[str, dict[Scalar, Scalar]] | None = None
        head = self._entries.take(MAX_INLINE_ENTRIES + 1)
        if len(head) <= MAX_INLINE_ENTRIES:
            self._inline = defaultdict(dict)
            for list_name, key, value in head:
                self._inline[list_name][key] = value

    def translate(
        self, rows: DataFrame, column_specs: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add a column for each ``output column: (key column, list name)`` entry. Unmatched keys map to null."""
        if self._inline is not None:
            lookup_exprs = {
                target: f"CAST({map_lookup(key, self._inline.get(list_name, {}))} AS {self._value_type})"
                for target, (key, list_name) in column_specs.items()
            }
            return add_columns(rows, **lookup_exprs)
        mapped_df = rows
        for target, (key, list_name) in column_specs.items():
            code_list_df = self._entries.filter(f"_list = {literal(list_name)}")
            lookup_df = code_list_df.select(
                *named_columns(**{key: "_key", target: "_value"})
            )
            mapped_df = LookupTable(lookup_df, [key]).attach(
                mapped_df, spread_by=rows.columns, keys_of=rows
            )
        return mapped_df.select(*rows.columns, *column_specs)
