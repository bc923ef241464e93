"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from casemart.__main__ import available_jobs, main
from casemart.sources.store import run_folder


def test_every_job_is_offered():
    names = set(available_jobs())
    assert {"build_warehouse", "top_categories", "stream_latest_offenses", "weekly_offense_forecast"} <= names
    assert not any(n.startswith("_") for n in names)


def test_job_result_is_written(spark, data_root):
    out = f"{run_folder(spark, 'test-cli')}/top_categories"
    assert main(["top_categories", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_failed_checks_end_with_status_one(spark, data_root, capsys):
    assert main(["validate_staging", f"{data_root}/sf0.01"]) == 1
    assert "failed: staging" in capsys.readouterr().out


def test_second_refresh_opens_the_stored_warehouse(spark, data_root, capsys):
    root = run_folder(spark, "test-cli-warehouse")
    args = ["refresh_warehouse", f"{data_root}/sf0.001", "--root", root]
    assert main([*args, "--output", f"{root}/first"]) == main([*args, "--output", f"{root}/second"]) == 1
    assert "failed: dim_offense unique offense_id" in capsys.readouterr().out
    first, second = (spark.read.parquet(f"{root}/{name}") for name in ("first", "second"))
    assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_build_from_csv_equals_the_build_from_parquet(spark, data_root):
    from casemart import jobs
    from casemart.sources.csv import write_csv

    folder, run = f"{data_root}/sf0.001", run_folder(spark, "test-cli-csv")
    write_csv(jobs.land_reports(spark, folder).repartition(3), f"{run}/feed")
    assert main(["build_from_csv", folder, "--feed-csv", f"{run}/feed", "--output", f"{run}/fact"]) == 1
    got, want = (df.drop("_loaded_at") for df in (spark.read.parquet(f"{run}/fact"), jobs.fact_offenses(spark, folder)))
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
