"""Row filters that also explain what they drop."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Sequence[Column]) -> Column:
    """AND of conditions.

    Left bare (not wrapped in ``coalesce``) so the optimizer can split it and
    push each part into the Parquet scan; ``where`` already drops NULL.
    """
    return reduce(lambda a, b: a & b, conditions)


def require_not_null(cols: Sequence[str]) -> list[Column]:
    """Conditions that each column is present."""
    return [F.col(c).isNotNull() for c in cols]


def exclude_values(col: str, values: Sequence[str]) -> list[Column]:
    """Conditions that drop NULL and the listed values (SQL ``!=`` semantics)."""
    return [F.col(col).isNotNull(), ~F.col(col).isin(*values)]


def keep_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows that satisfy every named rule."""
    return df.where(all_of([cond for _, cond in rules]))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, NULL when it breaks none."""
    expr = None
    for name, cond in rules:
        broken = ~F.coalesce(cond, F.lit(False))
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr
