"""Near repeats: offenses that others follow close by and soon after.

Comparing every pair of offenses near a busy corner would cost the square of
their number. Places are compared instead, each distinct position once. At a
place, the offenses of a stretch of time follow from counts up to its two
ends. Counts start anew with each stretch, so a busy corner's years are
worked on side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.text import wall_clock_seconds

EARTH_RADIUS = 6_371_008.8
_PLACE = ("latitude", "longitude")


def distance(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle metres between two positions in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def near_places(places: DataFrame, metres: float) -> DataFrame:
    """Pairs of positions at most ``metres`` apart: ``latitude, longitude, near_latitude, near_longitude``.

    Positions meet in cubes of that size laid over the globe, each with the
    26 around it, so it works at any latitude. A position is near itself.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    held = places.select(*_PLACE, *[F.floor(v * EARTH_RADIUS / metres).alias(k) for k, v in axes.items()])
    asked = held
    for axis in axes:
        asked = asked.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    found = held.withColumnsRenamed({c: f"near_{c}" for c in _PLACE})
    return asked.join(found, list(axes)).where(distance(*_PLACE, "near_latitude", "near_longitude") <= metres).drop(*axes)


def _sums_at(questions: DataFrame, events: DataFrame, span: int) -> DataFrame:
    """``followers`` of each ``(latitude, longitude, second)``: events near it within ``span`` seconds after."""
    block = F.floor(F.col("second") / span)
    start, end = F.col("second"), F.col("second") + span
    bounds = F.array(
        F.struct(block.alias("block"), ((block + 1) * span - 1).alias("at"), F.lit(1).alias("sign")),
        F.struct(block.alias("block"), start.alias("at"), F.lit(-1).alias("sign")),
        F.struct((block + 1).alias("block"), end.alias("at"), F.lit(1).alias("sign")))
    asked = questions.select("*", F.explode(bounds).alias("bound")).select("*", "bound.*").drop("bound")
    counted = events.groupBy(*_PLACE, "second").agg(F.count(F.lit(1)).alias("events"))
    counted = counted.select(
        F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), block.alias("block"), F.col("second").alias("at"), "events")
    so_far = Window.partitionBy("near_latitude", "near_longitude", "block").orderBy("at", F.col("sign").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = asked.unionByName(counted, allowMissingColumns=True).withColumn("count", F.coalesce(F.sum("events").over(so_far), F.lit(0)))
    return rows.where("sign IS NOT NULL").groupBy(*_PLACE, "second").agg(F.sum(F.col("sign") * F.col("count")).alias("followers"))


def near_repeats(latest: DataFrame, category: str = "Burglary", metres: float = 200, days: int = 14) -> DataFrame:
    """For each offense of ``category``, the cases with another that follows near it within ``days``.

    Offenses of the same case and at the same instant don't count; a case
    counts once. Days are 24 hours of wall-clock time. Most cases have one
    time and place and are counted by ``_sums_at``; the few with several meet
    the offenses one by one, so that none of them counts twice.
    """
    span = days * 86400
    second = wall_clock_seconds(F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"), F.col("incident_datetime"))
    own = latest.where(F.col("incident_category") == category).select(
        "incident_number", "incident_code", "incident_datetime", *_PLACE, second.alias("second"))
    events = own.select("incident_number", *_PLACE, "second").distinct()
    several = events.groupBy("incident_number").count().where("count > 1").select("incident_number")
    questions = own.select(*_PLACE, "second").distinct().join(near_places(own.select(*_PLACE).distinct(), metres), list(_PLACE))
    alone = _sums_at(questions, events.join(several, "incident_number", "left_anti"), span)

    block = F.floor(F.col("second") / span)
    meeting = events.join(several, "incident_number").select(
        F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), F.col("second").alias("at"),
        F.col("incident_number").alias("case"), F.explode(F.array(block - 1, block)).alias("block"))
    pairs = questions.withColumn("block", block).join(meeting, ["near_latitude", "near_longitude", "block"])
    pairs = pairs.where((F.col("at") > F.col("second")) & (F.col("at") <= F.col("second") + span)).select(*_PLACE, "second", "case").distinct()
    others = pairs.groupBy(*_PLACE, "second").agg(F.count(F.lit(1)).alias("others"))
    itself = pairs.withColumnRenamed("case", "incident_number").withColumn("itself", F.lit(1))

    at = [*_PLACE, "second"]
    found = own.join(alone, at, "left").join(others, at, "left").join(itself, ["incident_number", *at], "left")
    count = sum((F.coalesce(c, F.lit(0)) * sign for c, sign in (("followers", 1), ("others", 1), ("itself", -1))), F.lit(0))
    return found.select("incident_number", "incident_code", "incident_datetime", *_PLACE, count.cast("long").alias("followers"))
