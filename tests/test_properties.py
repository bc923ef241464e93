"""Properties: results do not depend on input order or partitioning, and merges are idempotent."""

from __future__ import annotations

import pytest
from compare import normalize
from pyspark.sql import functions as F

from casemart.plans.latest import latest_offenses
from casemart.plans.staging import stage_incidents
from casemart.plans.warehouse import newest_line_versions
from casemart.sources.feed import read_delivery, read_feed, table_path


def _rows(df):
    return normalize([tuple(r) for r in df.drop("_loaded_at").collect()])


@pytest.mark.parametrize("parts,seed", [(1, 1), (5, 2), (17, 3)])
def test_dedup_ignores_input_order_and_partitioning(spark, data_root, rules, parts, seed):
    feed = read_feed(spark, table_path(f"{data_root}/odd", "incident_reports"))
    shuffled = feed.repartition(parts, F.rand(seed)).orderBy(F.rand(seed + 100))
    assert _rows(latest_offenses(stage_incidents(shuffled, rules))) == _rows(latest_offenses(stage_incidents(feed, rules)))


def test_landing_merge_is_idempotent_and_keeps_one_line_per_id(spark, data_root):
    folder = f"{data_root}/odd"
    feed = read_feed(spark, table_path(folder, "incident_reports"))
    updates = read_delivery(spark, table_path(folder, "report_updates"))
    once = newest_line_versions(feed, updates)
    twice = newest_line_versions(once, updates)
    assert _rows(once) == _rows(twice)
    assert once.count() == once.select("row_id").distinct().count()
    assert once.select("row_id").distinct().count() == feed.unionByName(updates.drop("delivered_at")).select(
        "row_id").distinct().count()
