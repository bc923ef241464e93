"""The five dimensions: calendar, hour, place, offense and resolution.

Calendar and hour are generated and bounded by construction (5,843 days,
24 hours). Place, offense and resolution are distinct members of the latest
offenses; each is a partial-then-final aggregation, so only distinct values
cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.calendar import (
    date_key,
    month_name,
    quarter_label,
    week_ending,
    week_ending_label,
    weekday_name,
    is_weekend,
)
from casemart.functions.keys import double_text, surrogate_key
from casemart.functions.status import time_of_day_bucket
from casemart.operators.lookup import CategoryRules, classify_category
from casemart.operators.numbering import dense_number
from casemart.rules import CALENDAR_END_EXCLUSIVE, CALENDAR_START
from casemart.schemas import (
    DIM_DATE_COLUMNS,
    DIM_GEO_COLUMNS,
    DIM_OFFENSE_COLUMNS,
    DIM_RESOLUTION_COLUMNS,
    DIM_TIME_COLUMNS,
)


def calendar_attributes(d) -> list:
    """Calendar columns of a date column, as the calendar dimension holds them."""
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        quarter_label(d).alias("quarter"),
        week_ending(d).alias("week_ending"),
        week_ending_label(d).alias("week_ending_label"),
    ]


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end_exclusive: dt.date = CALENDAR_END_EXCLUSIVE,
) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end_exclusive``.

    ``week`` is the ISO week while ``year`` is the calendar year, and
    ``week_ending`` closes a Sunday-to-Saturday week.
    """
    days = (end_exclusive - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, 1, numPartitions=1)
        .select(d.alias("calendar_date"))
        .select(date_key("calendar_date").alias("date_id"), "calendar_date", *calendar_attributes(F.col("calendar_date")))
        .select(*DIM_DATE_COLUMNS)
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """The 24 hours of the day with their time-of-day bucket."""
    hour = F.col("id").cast("int")
    return spark.range(0, 24, 1, numPartitions=1).select(
        hour.alias("time_id"), hour.alias("hour"), time_of_day_bucket(hour).alias("time_of_day_bucket")
    ).select(*DIM_TIME_COLUMNS)


def geo_key():
    """Hashed place key: latitude, longitude, intersection, neighborhood, district."""
    return surrogate_key(
        double_text("latitude"), double_text("longitude"), "intersection", "neighborhood", "district"
    )


def offense_key():
    """Hashed offense key: the code alone."""
    return surrogate_key("incident_code")


def dim_geo(latest: DataFrame) -> DataFrame:
    """Distinct places of the latest offenses with a hashed key.

    Text compares exactly and doubles by value, so two positions of one
    corner that differ in the last bits are two places.
    """
    places = latest.select("intersection", "neighborhood", "district", "latitude", "longitude").distinct()
    return places.withColumn("geo_id", geo_key()).select(*DIM_GEO_COLUMNS)


def dim_offense(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """Distinct code, category, subcategory and description, with group, rank and key.

    The key hashes the code alone, so a code with several variants yields
    several rows sharing one ``offense_id``; the unique-key check reports it.
    """
    members = latest.select(
        "incident_code", "incident_category", "incident_subcategory", "incident_description"
    ).distinct()
    classified = classify_category(members, rules, "incident_category", "offense_category_broad", "severity_rank")
    return classified.select(
        offense_key().alias("offense_id"),
        F.col("incident_code"),
        F.col("incident_category").alias("offense_category"),
        F.col("offense_category_broad"),
        F.col("incident_subcategory").alias("offense_subcategory"),
        F.col("incident_description").alias("offense_description"),
        F.col("severity_rank"),
    ).select(*DIM_OFFENSE_COLUMNS)


def dim_resolution(latest: DataFrame) -> DataFrame:
    """Distinct non-NULL resolutions numbered 1, 2, ... in code-point order."""
    values = latest.where(F.col("resolution").isNotNull()).select("resolution").distinct()
    return dense_number(values, ["resolution"], "resolution_id").select(*DIM_RESOLUTION_COLUMNS)


def extend_resolutions(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Keep assigned resolution ids; number new texts after the highest old id.

    New texts take ids in code-point order, so ids already stored in a fact
    never change meaning across loads.
    """
    seen = previous.select("resolution")
    fresh = (
        latest.where(F.col("resolution").isNotNull())
        .select("resolution")
        .distinct()
        .join(seen, "resolution", "left_anti")
    )
    # One scalar: the highest id handed out so far.
    top = previous.agg(F.coalesce(F.max("resolution_id"), F.lit(0)).alias("top")).first()["top"]
    numbered = dense_number(fresh, ["resolution"], "resolution_id", start=int(top) + 1)
    return previous.select(*DIM_RESOLUTION_COLUMNS).unionByName(numbered.select(*DIM_RESOLUTION_COLUMNS))
