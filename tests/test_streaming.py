"""Streaming jobs equal their batch rules, across micro-batches and a restart.

The feed is split into three files (a test-built arrangement of the real
rows). Two arrive, the stream runs and stops, the third arrives and the
same checkpoint resumes.
"""

from __future__ import annotations

import pytest
from compare import normalize
from golden import golden_feed, golden_rows
from pyspark.sql import functions as F

from casemart import jobs
from casemart.plans.fact_store import FactStore
from casemart.plans.latest import latest_offenses
from casemart.plans.staging import stage_incidents
from casemart.plans.warehouse import first_fact_build, newest_line_versions, refresh_warehouse
from casemart.sources.feed import read_delivery, read_feed, table_path
from casemart.sources.store import run_folder
from casemart.streaming import jobs as streams


def _split(df, folder, parts):
    pieces = df.withColumn("_part", F.abs(F.xxhash64("row_id", "data_loaded_at")) % parts)
    for p in range(parts):
        pieces.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def _arrive(spark, staging_folder, feed_folder, p):
    spark.read.parquet(f"{staging_folder}/part{p}").coalesce(1).write.parquet(f"{feed_folder}/batch{p}")


def _rows(df):
    return normalize([tuple(r) for r in df.drop("_loaded_at").collect()])


@pytest.fixture(scope="module")
def feed_parts(spark, data_root):
    run = run_folder(spark, "test-stream-input")
    feed = read_feed(spark, table_path(f"{data_root}/sf0.01", "incident_reports"))
    _split(feed, f"{run}/staging", 3)
    return run, feed


def test_staging_stream_resumes_without_loss_or_repeats(spark, rules, feed_parts):
    run, feed = feed_parts
    out = run_folder(spark, "test-stream-staging")
    for p in range(3):
        _arrive(spark, f"{run}/staging", f"{out}/in", p)
        if p == 0:
            continue
        streams.stage_stream(spark, f"{out}/in", "*.parquet", rules, f"{out}/table", f"{out}/cp",
                             files_per_batch=1).awaitTermination()
    streamed = spark.read.parquet(f"{out}/table")
    assert _rows(streamed) == _rows(stage_incidents(feed, rules))


def test_latest_stream_and_daily_counts_equal_batch(spark, rules, feed_parts):
    run, feed = feed_parts
    out = run_folder(spark, "test-stream-latest")
    for p in range(3):
        _arrive(spark, f"{run}/staging", f"{out}/in", p)
        if p == 0:
            continue
        streams.latest_stream(spark, f"{out}/in", "*.parquet", rules, f"{out}/latest", f"{out}/cp",
                              daily_counts_root=f"{out}/daily", files_per_batch=1).awaitTermination()
    batch = latest_offenses(stage_incidents(feed, rules))
    assert _rows(streams.latest_table(spark, f"{out}/latest").read()) == _rows(batch)
    daily = batch.groupBy(F.to_date("incident_datetime").alias("incident_date")).agg(
        F.count(F.lit(1)).alias("offenses"), F.count_distinct("incident_number").alias("cases"))
    assert _rows(streams.daily_counts_table(spark, f"{out}/daily").read()) == _rows(daily)


def test_landing_merge_stream_equals_batch_merge(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feed = read_feed(spark, table_path(folder, "incident_reports"))
    updates = read_delivery(spark, table_path(folder, "report_updates"))
    out = run_folder(spark, "test-stream-landing")
    updates.withColumn("_p", F.abs(F.xxhash64("row_id")) % 2).write.partitionBy("_p").parquet(f"{out}/split")
    for p in range(2):
        spark.read.parquet(f"{out}/split/_p={p}").write.parquet(f"{out}/in/batch{p}")
        streams.landing_merge_stream(spark, feed, f"{out}/in", "*.parquet", f"{out}/landing", f"{out}/cp",
                                     files_per_batch=1).awaitTermination()
    assert _rows(streams.landing_table(spark, f"{out}/landing").read()) == _rows(newest_line_versions(feed, updates))


def _full_refresh(spark, feed, updates, rules):
    """The fact rebuilt from the whole history and merged into the first."""
    root = run_folder(spark, "test-full-refresh")
    first = first_fact_build(spark, feed, rules, root)
    _, snap = refresh_warehouse(spark, first, updates, rules, root, publish=False, mart=False)
    return snap.read(spark, "fact")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_refresh_by_touched_offenses_equals_a_full_rebuild(spark, rules, data_root, tables):
    folder = f"{data_root}/{tables}"
    feed = read_feed(spark, table_path(folder, "incident_reports"))
    updates = read_delivery(spark, table_path(folder, "report_updates"))
    whole = _full_refresh(spark, feed, updates, rules)
    refreshed = jobs.refresh_fact(spark, folder)
    assert _rows(refreshed) == _rows(whole)
    # Offenses that only the first fact has keep its load time, all others have the new one.
    assert refreshed.groupBy("_loaded_at").count().count() == whole.groupBy("_loaded_at").count().count()


def test_refresh_in_several_deliveries_equals_one(spark, rules, data_root):
    """In pieces a new resolution may get another id, so resolutions are compared by text."""
    folder = f"{data_root}/sf0.01"
    feed = read_feed(spark, table_path(folder, "incident_reports"))
    updates = read_delivery(spark, table_path(folder, "report_updates")).withColumn("part", F.abs(F.xxhash64("row_id", "data_loaded_at")) % 3)
    store = FactStore(spark, run_folder(spark, "test-store"), rules)
    store.start(feed)
    for version in (1, 2, 2, 3):  # the second is applied again, as after a stop
        store.take_in(updates.where(F.col("part") == version - 1).drop("part"), version)
        if version == 2:
            before = store.fact.read().count()
            store.fact.fold(after=1)
            assert store.fact.read().count() == before
    whole = FactStore(spark, run_folder(spark, "test-store"), rules)
    whole.start(feed)
    whole.take_in(updates.drop("part"), 1)

    def by_text(one):
        texts = one.resolutions.read()
        return _rows(one.current().join(texts, "resolution_id", "left").drop("resolution_id"))

    assert by_text(store) == by_text(whole)


def test_refresh_fact_stream_equals_batch_refresh(spark, data_root):
    folder = f"{data_root}/sf0.001"
    streamed = jobs.stream_refresh_fact(spark, folder)
    batch = jobs.refresh_fact(spark, folder)
    assert _rows(streamed) == _rows(batch)


def test_refresh_stream_forgets_a_key_that_a_correction_removes(spark, rules):
    """Made-up deliveries: a new line, then the same line under another case."""
    line = dict(golden_rows()[0], row_id=901, incident_id=901, incident_number="99000001")
    moved = dict(line, incident_number="99000002", data_loaded_at="2027/01/02 09:00:00 AM")
    feed, run = golden_feed(spark), run_folder(spark, "test-stream-refresh")
    root = f"{run}/batch"
    first = first_fact_build(spark, feed, rules, root)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema)
    for k, row in enumerate((line, moved)):
        delivery = spark.createDataFrame([tuple(row[c] for c in feed.columns)], schema).withColumn("delivered_at", F.current_timestamp())
        delivery.write.parquet(f"{run}/in/{k}")
        streams.refresh_fact_stream(spark, feed, rules, f"{run}/in", "*.parquet", f"{run}/stream", f"{run}/cp").awaitTermination()
    both = spark.read.parquet(f"{run}/in/0", f"{run}/in/1")
    _, snap = refresh_warehouse(spark, first, both, rules, root)
    streamed = _rows(FactStore(spark, f"{run}/stream", rules).current())
    assert streamed == _rows(snap.read(spark, "fact"))
    assert "99000002" in str(streamed) and "99000001" not in str(streamed)


def test_older_version_of_a_line_stays_out_of_later_refreshes(spark, rules):
    """Made-up lines: one is loaded again under another case; a later delivery brings a new line for the first case."""
    old = dict(golden_rows()[0], row_id=901, incident_id=901, incident_number="99000001", resolution="Cite or Arrest Adult")
    moved = dict(old, incident_number="99000002", data_loaded_at="2027/01/02 09:00:00 AM")
    other, late = (dict(old, row_id=i, incident_id=i, incident_number=n, resolution="Open or Active") for i, n in ((902, "99000003"), (903, "99000001")))
    golden = golden_feed(spark)
    frame = lambda *rows: spark.createDataFrame([tuple(r[c] for c in golden.columns) for r in rows], golden.schema)
    feed = golden.unionByName(frame(old, moved))
    store = FactStore(spark, run_folder(spark, "test-store"), rules)
    store.start(feed)
    assert store.landing.read().count() == feed.count()  # kept as it came, which needs no shuffle
    store.take_in(frame(other), 1)
    store.take_in(frame(late), 2)
    found = {r["incident_number"]: r["resolution"] for r in store.latest.read().where("incident_number LIKE '990000%'").collect()}
    assert found == {"99000001": "Open or Active", "99000002": "Cite or Arrest Adult", "99000003": "Open or Active"}


def test_find_in_a_keyed_table_sees_only_current_rows(spark):
    from casemart.sources.keyed import KeyedTable
    from casemart.sources.store import run_folder

    table = KeyedTable(spark, run_folder(spark, "test-keyed"), ["id"])
    schema = "id long, place string, n int"
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 3), (4, None, 4)], schema))
    table.change(spark.createDataFrame([(1, "b", 5), (5, "a", 6)], schema), 1, deleted=spark.createDataFrame([(3,)], "id long"))
    asked = spark.createDataFrame([("a",), (None,)], "place string")
    found = lambda **more: sorted(tuple(r) for r in table.find(asked, ["place"], columns=["id", "place"], **more).collect())
    assert found() == [(2, "a"), (4, None), (5, "a")]
    assert found(before=1) == [(1, "a"), (2, "a"), (4, None)]


def test_delivery_moves_a_value_between_columns(spark):
    from casemart.plans.fact_store import land_changes
    from casemart.schemas import FEED_COLUMNS, FEED_SCHEMA
    from casemart.sources.keyed import KeyedTable
    from casemart.sources.store import run_folder

    # Made-up lines: the second delivery has the same values, one of them in another column.
    line = dict.fromkeys(FEED_COLUMNS) | {"row_id": 1, "incident_number": "1", "data_loaded_at": "2024/01/01 09:00:00 AM"}
    frame = lambda **values: spark.createDataFrame([tuple((line | values)[c] for c in FEED_COLUMNS)], FEED_SCHEMA)
    landing = KeyedTable(spark, run_folder(spark, "test-landing"), ["row_id"])
    landing.replace(frame(incident_category="x"))
    assert land_changes(landing, frame(incident_category="x"), 1)[0].count() == 0
    won, replaced = land_changes(landing, frame(incident_subcategory="x"), 2)
    assert won.count() == 1 and [r["incident_number"] for r in replaced.collect()] == ["1"]
