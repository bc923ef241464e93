"""Physical plan shape: no Python in the hot path, no Cartesian products,
a group limit around the dedup shuffle, broadcast rule lookups, pushed filters."""

from __future__ import annotations

import re

from golden import DEFAULTS
from pyspark.sql import functions as F

from casemart import jobs
from casemart.operators.merge import merge_upsert, replace_keys
from casemart.plans import profiling
from casemart.plans.history import resolution_transitions
from casemart.plans.latest import latest_offenses
from casemart.plans.near_repeats import near_repeats
from casemart.schemas import FEED_SCHEMA
from casemart.sources.store import read_table, run_folder, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_plans_a_group_limit_and_one_shuffle(spark, data_root):
    plan = _plan(jobs.latest_offenses(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_dedup_sorts_numbers_before_texts(spark, data_root):
    plan = _plan(jobs.latest_offenses(spark, f"{data_root}/sf0.01"))
    assert re.search(r"xxhash64\(incident_number#\d+, incident_code#\d+, 42\) AS (_w\d+)#", plan)
    assert re.search(r"Sort \[_w\d+#\d+L ASC", plan)


def test_replaced_table_is_not_shuffled_for_the_few_rows_that_stay(spark):
    root = run_folder(spark, "test-replace-keys")
    rows = spark.range(50_000).select(F.col("id").cast("string").alias("a"), F.when(F.col("id") != 7, "x").alias("b"), F.md5(F.col("id").cast("string")).alias("text"))
    target = read_table(spark, write_table(rows, f"{root}/target"))
    source = read_table(spark, write_table(rows.where("a NOT IN ('7', '8')").withColumn("text", F.lit("new")), f"{root}/source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        merged = replace_keys(target, source, ["a", "b"], source, f"{root}/stay")
        assert "BroadcastHashJoin" in _plan(merged) and "hashpartitioning" not in _plan(merged)
        assert "hashpartitioning" in _plan(merge_upsert(target, source, ["a", "b"]))
        assert merged.count() == 50_000
        assert {(r["a"], r["b"]) for r in merged.where("text != 'new'").collect()} == {("7", None), ("8", "x")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_staging_pushes_filters_to_the_scan(spark, data_root):
    plan = _plan(jobs.stage_incidents(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(incident_category)" in plan
    assert "BroadcastHashJoin" in plan


def test_reports_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.01"
    staged = jobs.stage_incidents(spark, folder)
    for df in (jobs.top_categories(spark, folder), jobs.case_rollup(spark, folder), resolution_transitions(staged), near_repeats(latest_offenses(staged))):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_mart_broadcasts_its_dimensions(spark, data_root):
    from casemart.jobs import _star
    from casemart.plans.fact import reporting_mart

    latest, offenses, places, resolutions, fact = _star(spark, f"{data_root}/sf0.01")
    plan = _plan(reporting_mart(fact, offenses, places, resolutions))
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_profile_deals_out_a_feed_by_its_rows(spark, monkeypatch):
    # Made-up lines in one partition: case C0 has two reports, each other case has one.
    monkeypatch.setattr(profiling, "ROWS_PER_PART", 20)
    rows = [DEFAULTS | {"row_id": i, "incident_id": i, "incident_number": f"C{i % 999}"} for i in range(1000)]
    feed = spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.names) for r in rows], FEED_SCHEMA).coalesce(1)
    profile = profiling.feed_profile(feed)
    for column in ("incident_number", "incident_id"):
        assert any(f"hashpartitioning({column}#" in x and ", 51), REPARTITION_BY_NUM" in x for x in _plan(profile).splitlines())
    found = {r["column_name"]: r for r in profile.collect()}
    assert (found["incident_id"]["distinct_values"], found["incident_id"]["varying_cases"]) == (1000, 1)
    assert (found["row_id"]["varying_codes"], found["row_id"]["varying_reports"]) == (1, 0)
