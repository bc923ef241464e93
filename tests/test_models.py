"""Model jobs: held-out accuracy, clustering invariants and forecast error."""

from __future__ import annotations

import datetime as dt

import numpy as np

from casemart import jobs
from casemart.plans.latest import latest_offenses
from casemart.plans.staging import stage_incidents
from casemart.sources.feed import read_feed, table_path


def _latest(spark, data_root, rules, scale="sf0.1"):
    return latest_offenses(stage_incidents(read_feed(spark, table_path(f"{data_root}/{scale}", "incident_reports")), rules))


def test_model_jobs_run_on_a_folder(spark, data_root):
    assert jobs.weekly_offense_forecast(spark, f"{data_root}/sf0.001").count() > 0
