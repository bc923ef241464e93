"""A hot offense: one case and code holding most of the rows.

The feed is made up for the test: the golden lines plus 3,000 reports of a
single offense with cycling resolutions and report times, some sharing a
time. Results are compared with brute-force Python over the same rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from golden import DEFAULTS, golden_feed
from pyspark.sql import functions as F

from casemart.plans.history import offense_resolution_history
from casemart.plans.latest import dedup_tiebreak_counts, latest_offenses
from casemart.plans.staging import stage_incidents
from casemart.schemas import FEED_COLUMNS

HOT_CASE, HOT_CODE = "230009999", "03014"
CYCLE = ["Open or Active", "Open or Active", "Cite or Arrest Adult", "Unfounded", None, "Open or Active"]


def _hot_rows(n=3000):
    rows = []
    start = dt.datetime(2023, 1, 1, 8, 0)
    for i in range(n):
        t = start + dt.timedelta(minutes=7 * (i // 2))  # pairs of reports share a time
        row = dict(DEFAULTS)
        row.update(
            row_id=10_000 + i, incident_id=5_000_000 + i, incident_number=HOT_CASE, incident_code=HOT_CODE,
            incident_subcategory="Sub 03014", incident_description="Desc 03014", resolution=CYCLE[i % len(CYCLE)],
            report_datetime=t.strftime("%Y/%m/%d %I:%M:%S %p"),
        )
        rows.append(row)
    return rows


@pytest.fixture(scope="module")
def staged(spark, rules):
    feed = golden_feed(spark, extra=_hot_rows())
    return stage_incidents(feed, rules).where(F.col("incident_number") == HOT_CASE).persist()


def _brute_rows():
    out = []
    for r in _hot_rows():
        t = dt.datetime.strptime(r["report_datetime"], "%Y/%m/%d %I:%M:%S %p")
        out.append((t, r["incident_id"], r["resolution"]))
    return out


def test_latest_row_of_a_hot_offense(staged):
    finalized = {"Cite or Arrest Adult", "Exceptional Adult", "Unfounded"}
    best = max(_brute_rows(), key=lambda x: (x[2] in finalized, x[0], x[1]))
    row = latest_offenses(staged).collect()
    assert len(row) == 1
    assert (row[0]["report_datetime"], row[0]["resolution"]) == (best[0], best[2])


def test_history_of_a_hot_offense_matches_a_sequential_scan(spark, staged):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = offense_resolution_history(staged).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(_brute_rows(), key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or "")))
    states = []
    for t, _, res in ordered:
        if states and states[-1][0] == res:
            states[-1][2] += 1
        else:
            states.append([res, t, 1])
    want = []
    for i, (res, t, n) in enumerate(states):
        nxt = states[i + 1][1] if i + 1 < len(states) else None
        want.append((res, t, nxt, n, i == len(states) - 1))
    have = sorted(((r["resolution"], r["valid_from"], r["valid_to"], r["reports"], r["is_current"]) for r in got),
                  key=lambda x: (x[1], x[4], x[3]))
    assert sorted(have, key=str) == sorted(want, key=str)
    assert sum(r["reports"] for r in got) == 3000


def test_tiebreak_counts_of_a_hot_offense(staged):
    rows = dedup_tiebreak_counts(staged).collect()
    assert [(r["rule"], r["keys"], r["rows"]) for r in rows] == [("report_id", 1, 3000)]


def test_history_has_no_window_per_offense(spark, staged):
    plan = offense_resolution_history(staged)._jdf.queryExecution().executedPlan().toString()
    for line in plan.split("\n"):
        if "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        partition_keys = spec.split(" ASC", 1)[0].split(" DESC", 1)[0]
        assert "incident_number" not in partition_keys


def test_feed_columns_are_complete():
    assert set(_hot_rows(1)[0]) == set(FEED_COLUMNS)
