"""Keep one row per key by a priority order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL key values group together.

    Written as ``row_number() = 1`` so Spark plans a group limit on both sides
    of the single shuffle: each map task keeps at most one row per key before
    rows cross the network, so even a key holding a large share of all rows
    reaches its reducer as at most one row per map task. Several key columns
    are sorted by a hash first, because numbers compare faster than texts.
    """
    parts = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    w = Window.partitionBy(*parts).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where(F.col("_rank_in_key") == 1).drop(
        "_rank_in_key"
    )


def rank_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each key 1, 2, ... under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
