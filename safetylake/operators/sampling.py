"""Reproducible sampling of related tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_keys(df: DataFrame, key_col: str, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct non-null keys, regardless of the row count per key.

    Keys are ranked by a seeded hash, so the sample is independent of row order and partitioning.
    """
    keys_df = df.select(key_col).dropna().distinct()
    return keys_df.orderBy(xxhash64(lit(seed), key_col), key_col).limit(sample_size)
