"""Staging: clean the landed feed into typed, canonical report lines.

One staged row per kept raw row (repeats stay). Staging is a narrow plan:
a filter that Parquet can evaluate at the scan, a broadcast lookup of the
category rules and a projection; nothing shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import parse_local_timestamp
from casemart.operators.filters import first_failed_rule, keep_rows
from casemart.operators.lookup import CategoryRules, canonicalize_category
from casemart.rules import OUTSIDE_DISTRICT, PLACEHOLDER_CASE_NUMBER
from casemart.schemas import STAGING_COLUMNS


def staging_rules() -> tuple[tuple[str, Column], ...]:
    """Rules a raw line must pass to be staged, in the order rejects are named."""
    return (
        ("category_null", F.col("incident_category").isNotNull()),
        ("latitude_null", F.col("latitude").isNotNull()),
        ("longitude_null", F.col("longitude").isNotNull()),
        ("neighborhood_null", F.col("analysis_neighborhood").isNotNull()),
        ("intersection_null", F.col("intersection").isNotNull()),
        ("district_null", F.col("police_district").isNotNull()),
        ("district_outside", F.col("police_district") != F.lit(OUTSIDE_DISTRICT)),
        ("case_number_null", F.col("incident_number").isNotNull()),
        ("case_number_placeholder", F.col("incident_number") != F.lit(PLACEHOLDER_CASE_NUMBER)),
    )


def load_instant(at: dt.datetime | None = None) -> Column:
    """One load instant for a run: the given time, or the query's start time."""
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def stage_incidents(
    feed: DataFrame,
    rules: DataFrame | CategoryRules,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Drop unusable lines, parse both datetimes, canonicalize categories, rename.

    Dropped: NULL category, latitude, longitude, neighborhood or intersection;
    NULL or out-of-city district; NULL or placeholder case number. Datetimes
    are 12-hour wall-clock text and become ``timestamp_ntz``; unparseable
    text fails the job. ``_loaded_at`` is one instant for the whole run.
    """
    kept = keep_rows(feed, staging_rules())
    canon = canonicalize_category(kept, rules, "incident_category", "_category")
    return canon.select(
        F.col("incident_id"),
        F.col("incident_number"),
        F.col("incident_code"),
        parse_local_timestamp("incident_datetime").alias("incident_datetime"),
        parse_local_timestamp("report_datetime").alias("report_datetime"),
        F.col("_category").alias("incident_category"),
        F.col("incident_subcategory"),
        F.col("incident_description"),
        F.col("analysis_neighborhood").alias("neighborhood"),
        F.col("police_district").alias("district"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("resolution"),
        F.col("intersection"),
        load_instant(loaded_at).alias("_loaded_at"),
    ).select(*STAGING_COLUMNS)


def staging_rejects(feed: DataFrame) -> DataFrame:
    """Raw lines that staging drops, each with the first rule it breaks.

    Rejects and staged rows together account for every raw row exactly once.
    """
    reason = first_failed_rule(staging_rules())
    return feed.select(
        "row_id", "incident_id", "incident_number", "data_loaded_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
