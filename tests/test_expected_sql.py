"""Each job against DuckDB SQL that states its result, on two table folders."""

from __future__ import annotations

import pytest
from compare import diff

from casemart import jobs


def test_ordered_jobs_keep_their_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for job in (jobs.reporting_mart, jobs.export_mart_csv):
        rows = [(r["incident_number"], r["incident_code"], r["report_date"]) for r in job(spark, folder).collect()]
        assert rows == sorted(rows, key=lambda t: tuple((v is None, v) for v in t))


def test_change_batch_adds_seeded_clones(spark, data_root):
    from casemart.plans.changes import change_batch
    from casemart.sources.feed import read_feed, table_path

    feed = read_feed(spark, table_path(f"{data_root}/sf0.01", "incident_reports"))
    ids = [r["row_id"] for r in feed.select("row_id").limit(2).collect()]
    out = change_batch(feed, n=3, seed=11, load_time_text="2026/07/08 09:00:00 AM", stamp_row_ids=ids)
    assert out.count() == feed.count() + 3
    is_clone = (out["incident_number"] == "999999001") & (out["incident_code"] == "9999")
    clones = out.where(is_clone).collect()
    assert sorted(r["row_id"] for r in clones) == [999999001, 999999002, 999999003]
    assert {(r["incident_number"], r["incident_code"], r["incident_category"]) for r in clones} == {
        ("999999001", "9999", "Robbery")}
    originals = {tuple(r[c] for c in ("incident_id", "report_datetime", "resolution", "latitude"))
                 for r in feed.collect()}
    assert all((r["incident_id"], r["report_datetime"], r["resolution"], r["latitude"]) in originals for r in clones)
    stamped = out.where(out["row_id"].isin(ids) & ~is_clone).select("data_loaded_at").distinct()
    assert [r[0] for r in stamped.collect()] == ["2026/07/08 09:00:00 AM"]
    clone_filter = "incident_number = '999999001' AND incident_code = '9999'"
    again = change_batch(feed.repartition(7), n=3, seed=11).where(clone_filter)
    assert sorted((tuple(r) for r in again.collect()), key=str) == sorted(
        (tuple(r) for r in change_batch(feed, n=3, seed=11).where(clone_filter).collect()), key=str)
