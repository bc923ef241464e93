"""Full builds, landing merges and incremental refreshes of the warehouse.

Every run writes its tables under a fresh snapshot folder, checks what it
wrote, and only then appends a publication record (see
``casemart.sources.store``). Layers that several consumers read (latest
offenses, dimensions, fact) are written once and read back, which also cuts
the lineage, so a lost executor recomputes from the stored layer rather
than from the raw feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.text import parse_local_timestamp
from casemart.operators.dedup import top_one_per_key
from casemart.operators.lookup import CategoryRules, prepare_rules
from casemart.operators.merge import replace_keys
from casemart.plans.dimensions import dim_date, dim_geo, dim_offense, dim_resolution, dim_time, extend_resolutions
from casemart.plans.fact import fact_offenses, reporting_mart
from casemart.plans.latest import latest_offenses
from casemart.plans.quality import warehouse_checks
from casemart.plans.staging import stage_incidents
from casemart.schemas import FEED_COLUMNS, OFFENSE_KEY
from casemart.sources.store import build_path, create_views, new_snapshot_id, publish, read_table, write_table

DIMENSIONS = ("dim_date", "dim_time", "dim_geo", "dim_offense", "dim_resolution")
TABLES = ("landing", "staging", "latest") + DIMENSIONS + ("fact", "mart", "checks")


@dataclass
class Snapshot:
    """One written build and the paths of its tables. ``location`` is ``<root>/builds/<id>``."""

    snapshot_id: str
    location: str
    tables: dict[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, location: str) -> "Snapshot":
        """The build that a publication record names."""
        sid = location.rstrip("/").rsplit("/", 1)[-1]
        snap = cls(sid, location)
        snap.tables = {name: snap.path(name) for name in TABLES}
        return snap

    def path(self, name: str) -> str:
        return build_path(self.location.rsplit("/builds/", 1)[0], name, self.snapshot_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.tables[name])

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.tables[name] = write_table(df, self.path(name))
        return read_table(df.sparkSession, self.tables[name])


def new_snapshot(root: str) -> Snapshot:
    """A fresh, unused snapshot folder under ``root/builds``."""
    sid = new_snapshot_id()
    return Snapshot(sid, f"{root}/builds/{sid}")


def _instant(at: dt.datetime | None) -> dt.datetime:
    return at if at is not None else dt.datetime.now(dt.timezone.utc)


def newest_line_versions(landing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the landing by ``row_id``: the newest version wins.

    Among all lines sharing a ``row_id`` in either table, the line with the
    latest ``data_loaded_at`` (12-hour wall-clock text) is kept; on equal
    stamps the delivered line is preferred. Lines the delivery does not
    mention stay, repeats collapse, nothing is deleted, and applying the same
    delivery again changes nothing. One shuffle on ``row_id``.
    """
    both = landing.select(*FEED_COLUMNS).withColumn("_from_delivery", F.lit(0)).unionByName(
        delivery.select(*FEED_COLUMNS).withColumn("_from_delivery", F.lit(1))
    )
    order = [parse_local_timestamp("data_loaded_at").desc_nulls_last(), F.col("_from_delivery").desc()]
    return top_one_per_key(both, ["row_id"], order).select(*FEED_COLUMNS)


def _build_layers(
    spark: SparkSession,
    snap: Snapshot,
    landing: DataFrame,
    rules: CategoryRules,
    loaded_at: dt.datetime,
    previous_resolutions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    staged = snap.write(stage_incidents(landing, rules, loaded_at), "staging")
    latest = snap.write(latest_offenses(staged), "latest")
    dims = {
        "dim_date": snap.write(dim_date(spark), "dim_date"),
        "dim_time": snap.write(dim_time(spark), "dim_time"),
        "dim_geo": snap.write(dim_geo(latest), "dim_geo"),
        "dim_offense": snap.write(dim_offense(latest, rules), "dim_offense"),
    }
    resolutions = dim_resolution(latest) if previous_resolutions is None else extend_resolutions(previous_resolutions, latest)
    dims["dim_resolution"] = snap.write(resolutions, "dim_resolution")
    return {"staged": staged, "latest": latest, **dims}


def build_warehouse(
    spark: SparkSession,
    feed: DataFrame,
    rules: DataFrame | CategoryRules,
    root: str,
    loaded_at: dt.datetime | None = None,
    publish: bool = True,
    mart: bool = True,
) -> tuple[DataFrame, Snapshot]:
    """Full build: every layer, all 25 checks, publication only if all pass.

    Returns the check rows with ``published`` and the written snapshot. When
    a check fails nothing is published and the previously published tables
    stay as they were. ``publish=False`` never publishes; ``mart=False`` leaves
    out the extract, which no check reads.
    """
    book = prepare_rules(rules)
    instant = _instant(loaded_at)
    snap = new_snapshot(root)
    landing = snap.write(feed.select(*FEED_COLUMNS), "landing")
    layers = _build_layers(spark, snap, landing, book, instant)
    fact = snap.write(fact_offenses(layers["latest"], layers["dim_offense"], layers["dim_resolution"]), "fact")
    if mart:
        _write_mart(snap, layers, fact)
    checks = snap.write(_all_checks(layers, fact), "checks")
    if not publish:
        return checks.withColumn("published", F.lit(False)), snap
    return _publish_if_passed(spark, root, snap, checks), snap


def _write_mart(snap: Snapshot, layers: dict[str, DataFrame], fact: DataFrame) -> None:
    joined = ("dim_offense", "dim_geo", "dim_resolution", "dim_date", "dim_time")
    # Not sorted here: scans don't keep an order, so whoever delivers the mart sorts it.
    snap.write(reporting_mart(fact, *(layers[name] for name in joined)), "mart")


def _all_checks(layers: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    return warehouse_checks(layers["staged"], layers["latest"], {name: layers[name] for name in DIMENSIONS}, fact)


def publish_build(spark: SparkSession, root: str, snap: Snapshot) -> None:
    """Put all tables of a build before readers at once, under lasting names."""
    publish(spark, root, snap.snapshot_id, snap.location)
    create_views(spark, root, snap.tables)


def _publish_if_passed(spark: SparkSession, root: str, snap: Snapshot, checks: DataFrame) -> DataFrame:
    # The check table holds one row per check, so this aggregate is one row.
    failed = checks.agg(F.count_if(~F.col("passed")).alias("n")).first()["n"]
    published = failed == 0
    if published:
        publish_build(spark, root, snap)
    return checks.withColumn("published", F.lit(published))


def refresh_warehouse(
    spark: SparkSession,
    previous: Snapshot,
    delivery: DataFrame,
    rules: DataFrame | CategoryRules,
    root: str,
    loaded_at: dt.datetime | None = None,
    publish: bool = True,
    mart: bool = True,
    merge_into: DataFrame | None = None,
) -> tuple[DataFrame, Snapshot]:
    """Incremental refresh from the full updated history, merged into the old fact.

    The delivery is upserted into the stored landing, then staging, dedup and
    dimensions are rebuilt over the whole history (a late report must be
    ranked against every earlier report of its key). Resolution ids keep
    their old values; new texts are numbered after them. The rebuilt fact is
    merged into the old one on case number and code: refreshed keys take
    their new rows, keys only in the old fact keep theirs, nothing is
    deleted. All 25 checks run before publication; with ``publish=False``
    the caller decides what to do with the checked snapshot. ``merge_into``
    replaces the old fact as the merge's target; ``mart=False`` leaves out the extract.
    """
    book = prepare_rules(rules)
    instant = _instant(loaded_at)
    snap = new_snapshot(root)
    old_landing = previous.read(spark, "landing")
    landing = snap.write(newest_line_versions(old_landing, delivery), "landing")
    layers = _build_layers(
        spark, snap, landing, book, instant, previous_resolutions=previous.read(spark, "dim_resolution")
    )
    rebuilt = fact_offenses(layers["latest"], layers["dim_offense"], layers["dim_resolution"])
    target = previous.read(spark, "fact") if merge_into is None else merge_into
    fact = snap.write(replace_keys(target, rebuilt, OFFENSE_KEY, layers["latest"], f"{root}/work/{snap.snapshot_id}/stay"), "fact")
    if mart:
        _write_mart(snap, layers, fact)
    checks = snap.write(_all_checks(layers, fact), "checks")
    if not publish:
        return checks, snap
    return _publish_if_passed(spark, root, snap, checks), snap


def first_fact_build(
    spark: SparkSession,
    feed: DataFrame,
    rules: DataFrame | CategoryRules,
    root: str,
    loaded_at: dt.datetime | None = None,
) -> Snapshot:
    """Create the keyed fact table on a first run, with the layers a refresh needs."""
    book = prepare_rules(rules)
    snap = new_snapshot(root)
    landing = snap.write(feed.select(*FEED_COLUMNS), "landing")
    layers = _build_layers(spark, snap, landing, book, _instant(loaded_at))
    snap.write(fact_offenses(layers["latest"], layers["dim_offense"], layers["dim_resolution"]), "fact")
    return snap
