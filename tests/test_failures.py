"""Every check must be seen to fail, and refreshes must insert, update and retain."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import golden_feed, golden_rows
from pyspark.sql import functions as F

from casemart.plans.dimensions import dim_date, dim_geo, dim_offense, dim_resolution, dim_time, extend_resolutions
from casemart.plans.fact import fact_offenses
from casemart.plans.latest import latest_offenses
from casemart.plans.quality import warehouse_checks
from casemart.plans.staging import stage_incidents
from casemart.plans.warehouse import build_warehouse, first_fact_build, refresh_warehouse
from casemart.schemas import DELIVERY_SCHEMA, FEED_COLUMNS
from casemart.sources.store import published_location, run_folder


def _checks(spark, rules, feed):
    staged = stage_incidents(feed, rules)
    latest = latest_offenses(staged)
    offenses, resolutions = dim_offense(latest, rules), dim_resolution(latest)
    dims = {"dim_date": dim_date(spark), "dim_time": dim_time(spark), "dim_geo": dim_geo(latest),
            "dim_offense": offenses, "dim_resolution": resolutions}
    fact = fact_offenses(latest, offenses, resolutions)
    rows = warehouse_checks(staged, latest, dims, fact).collect()
    return {(r["relation"], r["check"], r["columns"]): r["failures"] for r in rows}, fact, latest


def _failed(checks):
    return {k for k, v in checks.items() if v}


def test_repeated_line_fails_staging_grain(spark, rules):
    first = golden_rows()[0]
    checks, _, _ = _checks(spark, rules, golden_feed(spark, extra=[dict(first, row_id=99)]))
    assert _failed(checks) == {("staging", "unique_combination", "incident_id,incident_code")}


def test_null_report_id_fails_not_null(spark, rules):
    checks, _, _ = _checks(spark, rules, golden_feed(spark, {8: {"incident_id": None}}))
    assert ("staging", "not_null", "incident_id") in _failed(checks)


def test_unaccepted_resolution_of_a_winner_fails(spark, rules):
    checks, _, _ = _checks(spark, rules, golden_feed(spark, {8: {"resolution": "Pending"}}))
    assert _failed(checks) == {("latest", "accepted_values", "resolution")}


def test_unaccepted_resolution_of_a_loser_passes(spark, rules):
    checks, _, _ = _checks(spark, rules, golden_feed(spark, {2: {"resolution": "Pending"}}))
    assert _failed(checks) == set()


def test_null_resolution_fails_not_null_only(spark, rules):
    checks, _, _ = _checks(spark, rules, golden_feed(spark, {8: {"resolution": None}}))
    assert _failed(checks) == {("latest", "not_null", "resolution")}


def test_second_description_breaks_offense_key_and_fans_out(spark, rules):
    checks, fact, latest = _checks(spark, rules, golden_feed(spark, {8: {"incident_description": "Other wording"}}))
    assert ("dim_offense", "unique", "offense_id") in _failed(checks)
    assert fact.count() > latest.count()


def test_incident_before_calendar_has_no_date_key(spark, rules):
    checks, _, _ = _checks(spark, rules, golden_feed(spark, {8: {"incident_datetime": "2014/12/31 09:15:00 AM"}}))
    assert _failed(checks) == {("fact", "not_null", "incident_date_id")}


def test_unparseable_datetime_fails_the_job(spark, rules):
    staged = stage_incidents(golden_feed(spark, {8: {"incident_datetime": "junk"}}), rules)
    with pytest.raises(Exception, match="junk"):
        staged.collect()


def _delivery(spark, rows, at="2026-02-07 00:00:00"):
    stamp = dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) + (stamp,) for r in rows], DELIVERY_SCHEMA)


@pytest.fixture()
def first_build(spark, rules):
    root = run_folder(spark, "test-refresh")
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return root, first_fact_build(spark, golden_feed(spark), rules, root, loaded_at=t0)


def _business(fact):
    return sorted(tuple(r) for r in fact.drop("_loaded_at").collect())


def test_refresh_with_same_feed_changes_only_load_time(spark, rules, first_build):
    root, first = first_build
    _, snap = refresh_warehouse(spark, first, _delivery(spark, golden_rows()), rules, root)
    old, new = first.read(spark, "fact"), snap.read(spark, "fact")
    assert new.count() == 10 and _business(new) == _business(old)
    assert new.select("_loaded_at").distinct().collect() != old.select("_loaded_at").distinct().collect()


def test_refresh_inserts_a_cloned_case(spark, rules, first_build):
    root, first = first_build
    clone = dict(golden_rows()[7], row_id=999999001, incident_number="999999001", incident_code="9999",
                 incident_category="Robbery")
    _, snap = refresh_warehouse(spark, first, _delivery(spark, [clone]), rules, root)
    assert snap.read(spark, "fact").count() == 11
    assert snap.read(spark, "dim_offense").count() == 5


def test_refresh_with_only_a_new_load_stamp_changes_no_business_column(spark, rules, first_build):
    root, first = first_build
    row1 = dict(golden_rows()[0], data_loaded_at="2026/02/07 09:00:00 AM")
    _, snap = refresh_warehouse(spark, first, _delivery(spark, [row1]), rules, root)
    assert _business(snap.read(spark, "fact")) == _business(first.read(spark, "fact"))


def test_refresh_restoring_a_position_finalizes_the_case(spark, rules, first_build):
    root, first = first_build
    row9 = dict(golden_rows()[8], latitude=37.7749, data_loaded_at="2026/02/07 09:00:00 AM")
    _, snap = refresh_warehouse(spark, first, _delivery(spark, [row9]), rules, root)
    fact = snap.read(spark, "fact")
    assert fact.count() == 10
    res = dict((r["resolution_id"], r["resolution"]) for r in snap.read(spark, "dim_resolution").collect())
    case4 = fact.where(F.col("incident_number") == "230000004").collect()
    assert [res[r["resolution_id"]] for r in case4] == ["Cite or Arrest Adult"]


def test_resolution_ids_stay_when_values_disappear_or_appear(spark):
    previous = spark.createDataFrame(
        [(1, "Cite or Arrest Adult"), (2, "Exceptional Adult"), (3, "Open or Active"), (4, "Unfounded")],
        "resolution_id bigint, resolution string",
    )
    latest = spark.createDataFrame([("Exceptional Adult",), ("Zeta",), ("Alpha",), (None,)], "resolution string")
    ids = dict((r["resolution"], r["resolution_id"]) for r in extend_resolutions(previous, latest).collect())
    assert ids == {"Cite or Arrest Adult": 1, "Exceptional Adult": 2, "Open or Active": 3, "Unfounded": 4,
                   "Alpha": 5, "Zeta": 6}


def test_failed_build_is_not_published_and_keeps_the_previous_one(spark, rules):
    root = run_folder(spark, "test-publish")
    checks, good = build_warehouse(spark, golden_feed(spark), rules, root)
    assert all(r["published"] for r in checks.collect())
    assert published_location(spark, root) == good.location
    bad_feed = golden_feed(spark, {8: {"resolution": "Pending"}})
    checks, bad = build_warehouse(spark, bad_feed, rules, root)
    assert not any(r["published"] for r in checks.collect())
    assert published_location(spark, root) == good.location


def test_published_tables_have_lasting_names(spark, rules):
    """Another session reads the tables by name, before and after a refresh and a failed one."""
    root = run_folder(spark, "test-views")
    _, first = build_warehouse(spark, golden_feed(spark), rules, root)
    reader = spark.newSession()

    def read():
        violent = reader.sql(
            "SELECT count(*) FROM casemart_fact f JOIN casemart_dim_offense o ON f.offense_id = o.offense_id "
            "WHERE o.offense_category_broad = 'Violent'").first()[0]
        return violent, reader.table("casemart_mart").count(), reader.table("casemart_fact").columns == first.read(spark, "fact").columns

    assert read() == (8, 8, True)  # seven Robbery offenses and one Human Trafficking
    clone = dict(golden_rows()[7], row_id=999999001, incident_number="999999001", incident_code="9999", incident_category="Robbery")
    _, second = refresh_warehouse(spark, first, _delivery(spark, [clone]), rules, root)
    assert published_location(spark, root) == second.location
    assert read() == (9, 9, True)
    bad = dict(clone, row_id=999999002, incident_number="999999002", resolution="Pending")
    refresh_warehouse(spark, second, _delivery(spark, [bad]), rules, root)
    assert published_location(spark, root) == second.location
    assert read() == (9, 9, True)


def test_a_stored_table_is_replaced_as_a_whole(spark):
    from casemart.sources.store import replace_table

    root = run_folder(spark, "test-replace")
    replace_table(spark.range(5), root, "numbers")
    assert replace_table(spark.range(3), root, "numbers").count() == spark.newSession().table("casemart_numbers").count() == 3
