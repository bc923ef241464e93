"""Keyed matches and upserts of immutable tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.sources.store import read_table, write_table


def with_keys(df: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``found``; NULL key parts match each other."""
    return _match(df, found, keys, "left_semi")


def without_keys(df: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``found``; NULL key parts match each other."""
    return _match(df, found, keys, "left_anti")


def _match(df: DataFrame, found: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    # An equi-join on the key: Spark broadcasts the keys if they are few, else shuffles both sides.
    found = found.select(*[found[k].alias(f"_found_{k}") for k in keys])
    return df.join(found, reduce(lambda a, b: a & b, [df[k].eqNullSafe(found[f"_found_{k}"]) for k in keys]), how)


def replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str], source_keys: DataFrame, path: str) -> DataFrame:
    """``merge_upsert`` for a stored ``target`` of which ``source`` replaces nearly all.

    The few keys that ``source`` lacks are written to the new folder ``path``
    first. Spark then knows their size, and need not shuffle whole rows of
    ``target`` to find those that stay.
    """
    both = target.select(*keys, F.lit(True).alias("_old")).union(source_keys.select(*keys, F.lit(False)))
    stay = both.groupBy(*keys).agg(F.bool_and("_old").alias("_old")).where("_old").select(*keys)
    return with_keys(target, read_table(target.sparkSession, write_table(stay, path)), keys).unionByName(source)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], source_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``source``, plus the rows of ``target`` whose key ``source`` lacks.

    A key present in ``source`` takes exactly its source rows (all of them, so
    fanned-out rows survive); other target rows are kept; nothing is deleted.
    Keys compare NULL-safely. ``source_keys`` may name a stored
    table with the keys of ``source``, so that ``source`` is computed only once.
    """
    return without_keys(target, source if source_keys is None else source_keys, keys).unionByName(source)
