"""Status flags and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.rules import (
    ACCEPTED_RESOLUTIONS,
    FINALIZED_RESOLUTIONS,
    NIGHT_BUCKET,
    TIME_OF_DAY_BUCKETS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finalized(resolution: Column | str) -> Column:
    """1 when the resolution is exactly one of the finalized values, else 0.

    Written as when/otherwise so that NULL scores 0 rather than NULL, which
    would sort below an open report.
    """
    return F.when(_col(resolution).isin(*FINALIZED_RESOLUTIONS), F.lit(1)).otherwise(F.lit(0))


def is_accepted_resolution(resolution: Column | str) -> Column:
    """True for exactly the four accepted resolution values, False otherwise (NULL too)."""
    r = _col(resolution)
    return F.coalesce(r.isin(*ACCEPTED_RESOLUTIONS), F.lit(False))


def time_of_day_bucket(hour: Column | str) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, else Night (inclusive ranges)."""
    h = _col(hour)
    expr = None
    for name, lo, hi in TIME_OF_DAY_BUCKETS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NIGHT_BUCKET))
