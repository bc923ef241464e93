"""Lasting changes of level in weekly offense counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.calendar import week_ending
from casemart.operators.lookup import CategoryRules, classify_category

#: The Saturday of the feed's first whole week.
FIRST_WEEK = dt.date(2018, 1, 13)
#: Weeks that a new level must last.
LEAST_WEEKS = 4
#: Sums closer than this are equal.
TOLERANCE = 1e-6

SCHEMA = "district string, broad_group string, first_week date, last_week date, offenses long, weekly_mean double, change double"


def best_cuts(counts: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where to cut weekly counts into stretches of one level each: the first week of every stretch.

    A stretch of m weeks with S offenses costs ``2 S ln(m / S) + 2 ln(n)``,
    the misfit of a Poisson level plus a price for each of the n weeks' cuts.
    The cheapest cut of the rest is worked out from the last week backwards,
    then followed from the first. Among equally cheap cuts the earliest wins.
    """
    n = len(counts)
    total = np.append(0, np.cumsum(counts)).astype(float)
    rest = np.full(n + 1, np.inf)
    rest[n] = 0

    def costs(start: int) -> tuple[np.ndarray, np.ndarray]:
        ends = np.arange(min(start + least, n), n + 1)
        offenses, weeks = total[ends] - total[start], ends - start
        return ends, 2 * offenses * np.log(weeks / np.maximum(offenses, 1)) + 2 * np.log(n) + rest[ends]

    for start in range(max(0, n - least), -1, -1):
        rest[start] = costs(start)[1].min()
    cuts, spent, best = [], 0.0, rest[0]
    while not cuts or cuts[-1] < n:
        start = cuts[-1] if cuts else 0
        if not cuts:
            cuts.append(0)
        ends, through = costs(start)
        chosen = int(np.argmax(spent + through <= best + TOLERANCE))
        spent += through[chosen] - rest[ends[chosen]]
        cuts.append(int(ends[chosen]))
    return cuts[:-1]


def weekly_change_points(latest: DataFrame, rules: DataFrame | CategoryRules, first_week: dt.date = FIRST_WEEK) -> DataFrame:
    """Stretches of weeks in which a district's offenses of a broad group keep one level.

    Weeks are named by their Saturday and end with the last one over by the
    latest incident; weeks without offenses count as 0. ``change`` is the
    difference to the mean of the stretch before, NULL for the first. A
    series has one row for each week, so each fits a task of its own.
    """
    latest_day = latest.agg(F.max(F.to_date("incident_datetime"))).first()[0]
    weeks = 0 if latest_day is None else (latest_day - first_week).days // 7 + 1
    week = (F.datediff(week_ending("incident_datetime"), F.lit(first_week)) / 7).cast("int")
    grouped = classify_category(latest, rules, "incident_category", rank_col=None)
    weekly = grouped.groupBy("district", "broad_group", week.alias("week")).agg(F.count(F.lit(1)).alias("offenses"))

    def stretches(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, np.int64)
        counts[rows["week"]] = rows["offenses"]
        starts = np.array(best_cuts(counts))
        ends = np.append(starts[1:], weeks)
        offenses = np.add.reduceat(counts, starts)
        means = offenses / (ends - starts)
        day = [first_week + dt.timedelta(weeks=int(w)) for w in np.append(starts, ends - 1)]
        return pd.DataFrame({
            "district": key[0], "broad_group": key[1], "first_week": day[: len(starts)], "last_week": day[len(starts) :],
            "offenses": offenses, "weekly_mean": means, "change": pd.array([None, *np.diff(means)], "Float64")})

    return weekly.where(F.col("week").between(0, weeks - 1)).groupBy("district", "broad_group").applyInPandas(stretches, SCHEMA)
