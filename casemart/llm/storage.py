"""Intermediate tables in the shared folder, so that lost executors don't cost a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casemart.sources.store import read_table, run_folder, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back."""
    return read_table(df.sparkSession, write_table(df, run_folder(df.sparkSession, name)))
