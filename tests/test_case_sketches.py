"""Trailing-year case counts from stored summaries stay within their error, in any split of the deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from casemart import jobs
from casemart.plans.case_sketches import add_cases, rolling_case_counts
from casemart.plans.staging import stage_incidents
from casemart.sources.feed import read_delivery, read_feed, table_path
from casemart.sources.store import run_folder


def test_rolling_counts_are_near_the_exact_ones(spark, rules, data_root):
    folder = f"{data_root}/sf0.1"
    staged = [stage_incidents(df, rules) for df in (
        read_feed(spark, table_path(folder, "incident_reports")), read_delivery(spark, table_path(folder, "report_updates")))]
    lines = staged[0].union(staged[1]).select(F.trunc("incident_datetime", "month").alias("month"), "district", "incident_number").distinct()
    last = lines.agg(F.max("month")).first()[0]
    runs = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("n")).withColumn("month", F.add_months("month", F.col("n")))
    exact = runs.where(F.col("month") <= F.lit(last)).cube("month", "district").agg(F.count_distinct("incident_number"), F.grouping_id().alias("g"))
    exact = {(r[0], r[1]): r[2] for r in exact.where("g < 2").withColumn("month", F.last_day("month")).collect()}
    found = {(r["month_end"], r["district"]): r["approx_cases"] for r in jobs.rolling_case_counts(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_repeated_and_split_deliveries_change_nothing(spark, rules, data_root):
    staged = stage_incidents(read_feed(spark, table_path(f"{data_root}/sf0.01", "incident_reports")), rules)
    once, split = run_folder(spark, "test-sketches"), run_folder(spark, "test-sketches")
    add_cases(staged, once)
    odd = F.crc32("incident_number") % 2 == 1
    for part in (staged.where(odd), staged.where(~odd), staged.where(odd)):
        add_cases(part, split)
    counts = [{r[:2]: r[2] for r in map(tuple, rolling_case_counts(spark, root, 3).collect())} for root in (once, split)]
    assert counts[0].keys() == counts[1].keys()
    assert all(abs(n - counts[1][k]) <= max(1, 0.02 * n) for k, n in counts[0].items())
