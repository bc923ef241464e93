"""An offense fact that takes in deliveries by what they touch.

A delivery changes the offenses of its own lines, and those of the lines it
replaces. It can also add or remove a wording of an offense code; every
offense of that code then has more or fewer fact rows. Nothing else changes,
so only these offenses are ranked and built again, from their full history.
The result equals a rebuild of everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.text import parse_local_timestamp
from casemart.operators.dedup import top_one_per_key
from casemart.operators.lookup import CategoryRules, prepare_rules
from casemart.operators.merge import with_keys, without_keys
from casemart.plans.dimensions import dim_resolution, extend_resolutions, offense_key
from casemart.plans.fact import fact_offenses
from casemart.plans.latest import latest_offenses
from casemart.plans.staging import stage_incidents
from casemart.schemas import FACT_COLUMNS, FEED_COLUMNS, OFFENSE_KEY
from casemart.sources.keyed import KeyedTable
from casemart.sources.store import new_snapshot_id, write_table

WORDING = ("incident_code", "incident_category", "incident_subcategory", "incident_description")


def newest_lines(lines: DataFrame) -> DataFrame:
    """One line per ``row_id``, the one loaded last."""
    return top_one_per_key(lines.select(*FEED_COLUMNS), ["row_id"], [parse_local_timestamp("data_loaded_at").desc_nulls_last()])


def _content() -> Column:
    """A digest of a whole line. Hashes skip NULLs, so it also tells which columns are NULL."""
    return F.xxhash64(*FEED_COLUMNS, *[F.col(c).isNull() for c in FEED_COLUMNS]).alias("content")


def land_changes(landing: KeyedTable, delivery: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """Add the delivered lines that change the landing; returns these, and ids and offenses of the lines they replace.

    A delivered line takes the place of a landed one with the same ``row_id``
    unless that was loaded later. Unchanged lines are left out.
    """
    arrived = newest_lines(delivery)
    held = landing.find(arrived, ["row_id"], version, ["row_id", *OFFENSE_KEY, "data_loaded_at", _content()])
    held = top_one_per_key(held, ["row_id"], [parse_local_timestamp("data_loaded_at").desc_nulls_last()])
    held = _stored(landing, held, "held")  # found by going through the whole landing, and used twice
    old = held.select(F.col("row_id").alias("_id"), F.struct("data_loaded_at", "content").alias("_old"))
    loaded = parse_local_timestamp("data_loaded_at"), parse_local_timestamp("_old.data_loaded_at")
    changes = (_content() != F.col("_old.content")) & ~F.coalesce(loaded[0] < loaded[1], F.lit(False))
    joined = arrived.join(old, arrived["row_id"] == old["_id"], "left").where(F.col("_id").isNull() | changes)
    won = landing.change(joined.select(*FEED_COLUMNS), version)
    return won, with_keys(held, won, ["row_id"])


def _stored(table: KeyedTable, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once beside ``table``. Spark then knows its size, and need not shuffle what a few rows are looked up in."""
    return table.spark.read.parquet(write_table(df, f"{table.root}/work/{new_snapshot_id()}/{name}"))


def _reloaded(feed: DataFrame) -> DataFrame:
    """Ids, offenses and load times of lines that were loaded more than once, and whether each is the newest version."""
    versions, loaded = Window.partitionBy("row_id"), F.coalesce("data_loaded_at", F.lit(""))
    lines = feed.select("row_id", *OFFENSE_KEY, "data_loaded_at", (F.min(loaded).over(versions) != F.max(loaded).over(versions)).alias("several"))
    place = F.rank().over(versions.orderBy(parse_local_timestamp("data_loaded_at").desc_nulls_last()))
    return lines.where("several").withColumn("newest", place == 1).drop("several")


def _wordings(latest: DataFrame, sign: int = 1) -> DataFrame:
    return latest.groupBy(*WORDING).agg((F.count(F.lit(1)) * sign).alias("offenses"))


def _fan_out(wordings: DataFrame, sign: int) -> DataFrame:
    return wordings.groupBy("incident_code").agg((F.count(F.lit(1)) * sign).alias("wordings"))


class FactStore:
    """The fact with the landing and latest offenses behind it, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame | CategoryRules):
        self.spark, self.root, self.rules = spark, root.rstrip("/"), prepare_rules(rules)
        self.landing = KeyedTable(spark, f"{root}/landing", ["row_id"])
        self.latest = KeyedTable(spark, f"{root}/latest", OFFENSE_KEY)
        self.fact = KeyedTable(spark, f"{root}/fact", OFFENSE_KEY)
        self.wordings = KeyedTable(spark, f"{root}/wordings", WORDING)
        self.resolutions = KeyedTable(spark, f"{root}/resolutions", ["resolution"])
        self.reloaded = KeyedTable(spark, f"{root}/reloaded", OFFENSE_KEY)

    def start(self, feed: DataFrame, loaded_at: dt.datetime | None = None) -> None:
        """Build the first fact from the feed, unless there is one."""
        if self.fact.version() is not None:
            return
        latest = self.latest.replace(latest_offenses(stage_incidents(feed, self.rules, loaded_at)))
        wordings = self.wordings.replace(_wordings(latest))
        resolutions = self.resolutions.replace(dim_resolution(latest))
        # The landing keeps every version of a line, so that it need not be shuffled. What later versions replace is noted beside it.
        # The first fact ranks all versions, later ones only the newest. The first delivery sets that right.
        self.landing.replace(feed.select(*FEED_COLUMNS))
        self.reloaded.replace(_reloaded(feed))
        fact = fact_offenses(latest, wordings.withColumn("offense_id", offense_key()), resolutions)
        self.fact.replace(fact.withColumn("_left", F.lit(False)))

    def take_in(self, delivery: DataFrame, version: int, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Apply a delivery as ``version`` (1, 2, ...); returns the fact rows that it writes.

        An offense that no line supports any more keeps the rows of the first
        fact, if it had any, else it goes. Resolution ids stay; new texts take
        the next ones. Applying a version again gives the same result.
        """
        at = loaded_at or dt.datetime.now(dt.timezone.utc)
        keys = list(OFFENSE_KEY)
        won, replaced = land_changes(self.landing, delivery, version)
        touched = won.select(*keys).union(replaced.select(*keys))
        if version == 1:
            touched = touched.union(self.reloaded.read().select(*keys))
        touched = _stored(self.fact, touched.distinct(), "touched")

        history = self.landing.find(touched, keys, version + 1)
        history = without_keys(history, self.reloaded.read().where("NOT newest"), ["row_id", "data_loaded_at"])
        fresh = latest_offenses(stage_incidents(history, self.rules, at))
        before = self.latest.read(before=version)
        fresh = self.latest.change(fresh, version, deleted=touched)
        gone = _stored(self.fact, without_keys(touched, fresh, keys), "gone")

        old = self.wordings.read(before=version)
        moved = old.unionByName(_wordings(fresh)).unionByName(_wordings(with_keys(before, touched, keys), -1))
        wordings = self.wordings.replace(moved.groupBy(*WORDING).agg(F.sum("offenses").alias("offenses")).where("offenses > 0"), version)
        fan_out = _fan_out(wordings, 1).unionByName(_fan_out(old, -1)).groupBy("incident_code").agg(F.sum("wordings").alias("more"))
        codes = _stored(self.fact, fan_out.where("more != 0 AND incident_code IS NOT NULL"), "codes")
        widened = without_keys(with_keys(before, codes, ["incident_code"]), touched, keys)

        resolutions = self.resolutions.read(before=version)
        texts = fresh.where("resolution IS NOT NULL").select("resolution")
        if not without_keys(texts, resolutions, ["resolution"]).isEmpty():
            resolutions = self.resolutions.replace(extend_resolutions(resolutions, fresh), version)

        offenses = fresh.unionByName(widened).withColumn("_loaded_at", F.lit(at).cast("timestamp"))
        rows = fact_offenses(offenses, wordings.withColumn("offense_id", offense_key()), resolutions).withColumn("_left", F.lit(False))
        first = with_keys(self.fact.read(before=1), gone, keys).withColumn("_left", F.lit(True))
        return self.fact.change(rows.unionByName(first), version, deleted=gone).select(*FACT_COLUMNS)

    def current(self) -> DataFrame:
        """The fact. ``_loaded_at`` is the last load, but the first for offenses that only the first fact has."""
        fact = self.fact.read()
        last = fact.agg(F.max("_loaded_at").cast("double")).first()[0]
        stamp = F.when(F.col("_left"), F.col("_loaded_at")).otherwise(F.timestamp_micros(F.lit(round((last or 0) * 1e6))))
        return fact.withColumn("_loaded_at", stamp).select(*FACT_COLUMNS)

    def fold(self) -> None:
        """Write new bases where many deliveries have piled up."""
        for table in (self.landing, self.latest, self.fact):
            table.fold()
