"""Data-quality checks that return failure counts as DataFrames.

Each check yields one row ``(relation, check, columns, failures)``; a check
passes when ``failures`` is 0. Not-null checks of one relation share a
single scan. All counting happens in Spark; only the one-row results of a
report are small enough to look at on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame, relation: str, check: str, columns: str, failures) -> DataFrame:
    return df.select(
        F.lit(relation).alias("relation"),
        F.lit(check).alias("check"),
        F.lit(columns).alias("columns"),
        failures.cast("long").alias("failures"),
    )


def check_not_null(df: DataFrame, relation: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows where it is NULL (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(relation).alias("relation"),
                        F.lit("not_null").alias("check"),
                        F.lit(c).alias("columns"),
                        F.col(c).cast("long").alias("failures"),
                    )
                    for c in cols
                ]
            )
        ).alias("r")
    ).select("r.*")


def check_unique(df: DataFrame, relation: str, col: str) -> DataFrame:
    """The number of non-NULL values that occur more than once."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return _row(repeated.agg(F.count(F.lit(1)).alias("n")), relation, "unique", col, F.col("n"))


def check_unique_combination(df: DataFrame, relation: str, cols: Sequence[str]) -> DataFrame:
    """The number of key tuples that occur more than once; NULLs group together."""
    repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
    return _row(
        repeated.agg(F.count(F.lit(1)).alias("n")), relation, "unique_combination", ",".join(cols), F.col("n")
    )


def check_accepted_values(df: DataFrame, relation: str, col: str, values: Sequence[str]) -> DataFrame:
    """The number of distinct non-NULL values outside ``values``; NULL passes."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).select(col).distinct()
    return _row(bad.agg(F.count(F.lit(1)).alias("n")), relation, "accepted_values", col, F.col("n"))


def check_report(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack check rows and add ``passed``."""
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn("passed", F.col("failures") == 0)


def note_failures(checks: DataFrame, failed: list[str] | None) -> None:
    """Add a line for each failed check to ``failed``."""
    if failed is not None:  # one row for each check
        failed += [f"{r['relation']} {r['check']} {r['columns']}: {r['failures']}" for r in checks.where("not passed").collect()]
