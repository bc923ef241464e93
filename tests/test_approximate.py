"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from casemart import jobs
from casemart.operators.lookup import classify_category


def test_approx_cases_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    latest = jobs.latest_offenses(spark, folder)
    exact = {r[0]: r[1] for r in latest.groupBy("district").agg(F.count_distinct("incident_number")).collect()}
    for r in jobs.approx_cases_by_district(spark, folder).collect():
        assert abs(r["approx_cases"] - exact[r["district"]]) <= 0.05 * exact[r["district"]]
    t = F.col("incident_datetime")
    exact_m = {(r[0], r[1]): r[2] for r in latest.groupBy(F.year(t), F.month(t)).agg(
        F.count_distinct("incident_number")).collect()}
    for r in jobs.approx_cases_by_month(spark, folder).collect():
        assert abs(r["approx_cases"] - exact_m[(r["year"], r["month"])]) <= 0.05 * exact_m[(r["year"], r["month"])]


def test_lag_quantiles_within_rank_error(spark, data_root, rules):
    folder = f"{data_root}/sf0.01"
    latest = classify_category(jobs.latest_offenses(spark, folder), rules, "incident_category", "broad_group", None)
    lag = (F.unix_timestamp(F.col("report_datetime").cast("timestamp"))
           - F.unix_timestamp(F.col("incident_datetime").cast("timestamp"))) / 3600.0
    lags = {}
    for r in latest.select("broad_group", lag.alias("lag")).collect():
        lags.setdefault(r["broad_group"], []).append(r["lag"])
    for r in jobs.report_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r["broad_group"]])
        n = len(values)
        assert r["offenses"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
