"""The warehouse rules on the hand-written golden feed."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import golden_feed
from pyspark.sql import functions as F

from casemart.plans.dimensions import dim_date, dim_geo, dim_offense, dim_resolution, dim_time
from casemart.plans.fact import fact_offenses, mart_order, reporting_mart
from casemart.plans.latest import latest_offenses
from casemart.plans.quality import warehouse_checks
from casemart.plans.staging import stage_incidents, staging_rejects


@pytest.fixture(scope="module")
def star(spark, rules):
    feed = golden_feed(spark)
    staged = stage_incidents(feed, rules)
    latest = latest_offenses(staged)
    offenses, places, resolutions = dim_offense(latest, rules), dim_geo(latest), dim_resolution(latest)
    fact = fact_offenses(latest, offenses, resolutions)
    mart = reporting_mart(fact, offenses, places, resolutions)
    return dict(feed=feed, staged=staged, latest=latest, offenses=offenses, places=places,
                resolutions=resolutions, fact=fact, mart=mart)


def test_counts(star):
    assert star["feed"].count() == 22
    assert star["staged"].count() == 13
    assert star["latest"].count() == 10
    assert star["fact"].count() == 10
    assert star["mart"].count() == 8
    assert star["latest"].select("incident_number").distinct().count() == 9
    assert star["offenses"].count() == 4
    assert star["places"].count() == 2
    assert star["resolutions"].count() == 4


def _winner(latest, case, code="03014"):
    return latest.where((F.col("incident_number") == case) & (F.col("incident_code") == code)).collect()


def test_dedup_winners(star):
    latest = star["latest"]
    assert _winner(latest, "230000001")[0]["resolution"] == "Cite or Arrest Adult"
    r2 = _winner(latest, "230000002")[0]
    assert r2["resolution"] == "Unfounded" and r2["report_datetime"] == dt.datetime(2023, 6, 20, 10, 0)
    assert _winner(latest, "230000003")[0]["resolution"] == "Exceptional Adult"
    # The finalized report of case 4 lacks a latitude, so staging drops it first.
    assert _winner(latest, "230000004")[0]["resolution"] == "Open or Active"
    mvt = _winner(latest, "230000003", "07021")[0]
    assert mvt["incident_category"] == "Motor Vehicle Theft"


def test_resolution_ids_in_text_order(star):
    ids = {r["resolution"]: r["resolution_id"] for r in star["resolutions"].collect()}
    assert ids == {"Cite or Arrest Adult": 1, "Exceptional Adult": 2, "Open or Active": 3, "Unfounded": 4}


def test_offense_groups_and_ranks(star):
    rows = {r["incident_code"]: r for r in star["offenses"].collect()}
    assert (rows["13030"]["offense_category"], rows["13030"]["offense_category_broad"], rows["13030"]["severity_rank"]) == (
        "Human Trafficking", "Violent", 5)
    assert (rows["07021"]["offense_category_broad"], rows["07021"]["severity_rank"]) == ("Property", 11)
    assert (rows["12100"]["offense_category"], rows["12100"]["offense_category_broad"]) == ("WEAPONS OFFENSE", "Other")
    assert rows["12100"]["severity_rank"] is None


def test_mart_rows_and_hours(star):
    mart = {(r["incident_number"], r["incident_code"]): r for r in star["mart"].collect()}
    assert ("230000012", "12100") not in mart  # Other group
    assert ("210000013", "03014") not in mart  # incident year 2021
    night = mart[("220000014", "03014")]
    assert night["time_of_day_bucket"] == "Night" and night["week_ending"] == dt.date(2022, 1, 1)
    late = mart[("270000015", "03014")]
    assert late["incident_date"] == dt.date(2027, 3, 14) and late["time_of_day_bucket"] == "Night"
    assert late["report_date"] == dt.date(2027, 3, 14)


def test_fact_hours_survive_a_daylight_saving_zone(spark, star):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = star["fact"].where(F.col("incident_number") == "270000015").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["incident_time_id"], row["report_time_id"]) == (2, 12)


def test_resolution_rate_is_forty_percent(star):
    from casemart.plans.analytics import resolution_rate

    row = resolution_rate(star["latest"], None).collect()[0]
    assert (row["offenses"], row["resolved"], row["resolution_rate"]) == (10, 4, 40.0)


def test_all_checks_pass(spark, star):
    dims = {"dim_date": dim_date(spark), "dim_time": dim_time(spark), "dim_geo": star["places"],
            "dim_offense": star["offenses"], "dim_resolution": star["resolutions"]}
    checks = warehouse_checks(star["staged"], star["latest"], dims, star["fact"]).collect()
    assert len(checks) == 25
    assert [r for r in checks if not r["passed"]] == []


def test_rejects_account_for_every_dropped_row(star):
    rejects = staging_rejects(star["feed"])
    assert rejects.count() + star["staged"].count() == 22
    reasons = {r["row_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {9: "latitude_null", 10: "category_null", 11: "longitude_null", 12: "neighborhood_null",
                       13: "intersection_null", 14: "district_outside", 15: "district_null",
                       16: "case_number_placeholder", 17: "case_number_null"}


def test_calendar_boundaries(spark):
    cal = dim_date(spark)
    assert cal.count() == 5843
    rows = {r["calendar_date"]: r for r in cal.where(F.col("calendar_date").isin(
        dt.date(2015, 1, 1), dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 2, 29),
        dt.date(2024, 12, 30), dt.date(2030, 12, 30))).collect()}
    expect = {
        dt.date(2015, 1, 1): ("Thursday", 2015, 1, False, dt.date(2015, 1, 3)),
        dt.date(2022, 1, 1): ("Saturday", 2022, 52, True, dt.date(2022, 1, 1)),
        dt.date(2022, 1, 2): ("Sunday", 2022, 52, True, dt.date(2022, 1, 8)),
        dt.date(2024, 2, 29): ("Thursday", 2024, 9, False, dt.date(2024, 3, 2)),
        dt.date(2024, 12, 30): ("Monday", 2024, 1, False, dt.date(2025, 1, 4)),
        dt.date(2030, 12, 30): ("Monday", 2030, 1, False, dt.date(2031, 1, 4)),
    }
    for d, (dow, year, week, weekend, end) in expect.items():
        r = rows[d]
        assert (r["day_of_week"], r["year"], r["week"], r["is_weekend"], r["week_ending"]) == (dow, year, week, weekend, end)
        assert r["date_id"] == d.year * 10000 + d.month * 100 + d.day
    assert rows[dt.date(2022, 1, 1)]["week_ending_label"] == "Week ending 2022-01-01"
    assert rows[dt.date(2015, 1, 1)]["month_name"] == "January" and rows[dt.date(2015, 1, 1)]["quarter"] == "Q1"


def test_hour_buckets(spark):
    counts = {r["time_of_day_bucket"]: r["count"] for r in dim_time(spark).groupBy("time_of_day_bucket").count().collect()}
    assert counts == {"Morning": 7, "Afternoon": 5, "Evening": 4, "Night": 8}


def test_mart_order(star):
    rows = [(r["incident_number"], r["incident_code"], r["report_date"]) for r in mart_order(star["mart"]).collect()]
    assert rows == sorted(rows)
