"""SimHash fingerprints as SQL aggregates, and multi-index hashing for exact search within a Hamming radius."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from safetylake.functions.sql import literal_array, explode_structs, struct
from safetylake.operators.lookup import LookupTable
from safetylake.session import materialize

BITS = 64


def simhash(feature: str, weight: str, over: str = "") -> Column:
    """Build an aggregate that takes a weighted majority vote per bit of ``feature``; ``over`` is a window clause."""
    votes = (
        f"sum((2 * bit_get({feature}, {bit}) - 1) * {weight}) {over}"
        for bit in range(BITS)
    )
    return expr(
        " | ".join(
            f"IF({vote} > 0, shiftleft(1L, {bit}), 0L)"
            for bit, vote in enumerate(votes)
        )
    )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over the ``fingerprint`` column of ``entries_df``.

    Each fingerprint is split into ``blocks`` bit ranges. Two fingerprints within Hamming distance ``radius`` must have
    a block that differs by at most ``radius // blocks`` bits. Each entry is indexed under all such variants of its
    blocks, so an equi-join on the block value has no false negatives. Only rows with equal ``keys`` are compared.
    """

    def __init__(
        self, entries_df: DataFrame, keys: Sequence[str], radius: int, blocks: int
    ) -> None:
        if not 2 <= blocks <= BITS:
            raise ValueError(f"a fingerprint cannot be cut into {blocks} blocks")
        self._radius = radius
        self._cuts = list(
            pairwise(BITS * block // blocks for block in range(blocks + 1))
        )
        masks = (
            literal_array(_bit_flip_masks(end - start, radius // blocks))
            for start, end in self._cuts
        )
        flips_df = self._by_block(entries_df).withColumn(
            "flip", expr(f"explode(array({', '.join(masks)})[block])")
        )
        index_df = flips_df.withColumn("bits", expr("bits ^ flip")).withColumnRenamed(
            "fingerprint", "indexed"
        )
        self._lookup = LookupTable(
            materialize(index_df.drop("flip")), [*keys, "block", "bits"]
        )

    def near(self, queries_df: DataFrame) -> DataFrame:
        """Join each query to all entries within the radius of its ``fingerprint``, adding the Hamming ``distance``."""
        candidates_df = self._lookup.attach(
            self._by_block(queries_df), queries_df.columns, "inner"
        )
        distances_df = candidates_df.withColumn(
            "distance", expr("bit_count(fingerprint ^ indexed)")
        )
        return (
            distances_df.filter(col("distance") <= self._radius)
            .drop("block", "bits", "indexed")
            .distinct()
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        blocks = (
            struct(
                block=str(block),
                bits=f"shiftrightunsigned(fingerprint, {start}) & {(1 << end - start) - 1}L",
            )
            for block, (start, end) in enumerate(self._cuts)
        )
        return df.selectExpr("*", explode_structs(blocks))


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    bit_combinations = (
        bits
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(width), n_flips)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]
