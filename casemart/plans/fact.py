"""The offense fact and the flat reporting mart.

The fact needs seven keys, but only two need joins. The calendar is a dense
run of days and the hour table holds every hour, so a left join to either
equals computing the key with a range check. The place key is a hash of the
place columns, and every latest row's place is a member of the place
dimension by construction, so the join equals computing the hash. Offense
and resolution keys do need joins: a code with several offense variants
fans out, and resolution ids are positional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.calendar import date_key_in_calendar, hour_key
from casemart.plans.dimensions import dim_date, dim_time, geo_key
from casemart.rules import MART_MIN_YEAR, OTHER_GROUP
from casemart.schemas import FACT_COLUMNS, MART_COLUMNS


def fact_offenses(latest: DataFrame, offenses: DataFrame, resolutions: DataFrame) -> DataFrame:
    """One row per latest offense and matching offense member, with keys and measure.

    A code matching n offense members yields n identical rows; a NULL or
    unmatched code yields one row with a NULL ``offense_id``. Date keys are
    NULL outside the calendar; ``resolution_id`` is NULL for NULL text. The
    offense and resolution members are small (distinct codes and outcomes),
    so adaptive execution broadcasts them after measuring them at run time.
    """
    offense_ids = offenses.select(F.col("incident_code").alias("_code"), "offense_id")
    with_offense = latest.join(offense_ids, latest["incident_code"] == offense_ids["_code"], "left").drop("_code")
    res = resolutions.select(F.col("resolution").alias("_res"), "resolution_id")
    with_res = with_offense.join(res, with_offense["resolution"] == res["_res"], "left").drop("_res")
    return with_res.select(
        "incident_number",
        "incident_code",
        F.col("resolution_id").cast("long").alias("resolution_id"),
        "offense_id",
        date_key_in_calendar("incident_datetime").alias("incident_date_id"),
        hour_key("incident_datetime").alias("incident_time_id"),
        date_key_in_calendar("report_datetime").alias("report_date_id"),
        hour_key("report_datetime").alias("report_time_id"),
        geo_key().alias("geo_id"),
        "_loaded_at",
        F.lit(1).cast("int").alias("offense_count"),
    ).select(*FACT_COLUMNS)


def reporting_mart(
    fact: DataFrame,
    offenses: DataFrame,
    places: DataFrame,
    resolutions: DataFrame,
    calendar: DataFrame | None = None,
    hours: DataFrame | None = None,
    min_year: int = MART_MIN_YEAR,
) -> DataFrame:
    """Flatten the fact and its dimensions for incidents from ``min_year`` on.

    Inner joins to incident date, report date, incident hour, offense, place
    and resolution: a NULL or unmatched key drops the row, and a code with n
    offense variants gives n x n rows. Rows in the ``Other`` group are left
    out. The calendar (5,843 days) and hour (24 rows) dimensions are bounded
    by construction and broadcast; the year bound is also stated on the raw
    fact key, where Parquet can skip data.
    """
    spark = fact.sparkSession
    calendar = dim_date(spark) if calendar is None else calendar
    hours = dim_time(spark) if hours is None else hours
    base = fact.where(F.col("incident_date_id") >= F.lit(min_year * 10000 + 101)).select(
        "incident_number", "incident_code", "offense_count", "offense_id", "geo_id", "resolution_id",
        "incident_date_id", "report_date_id", "incident_time_id",
    )
    incident_day = F.broadcast(
        calendar.where(F.col("year") >= min_year).select(
            F.col("date_id").alias("_idate"), F.col("calendar_date").alias("incident_date"),
            "week_ending", "week_ending_label",
        )
    )
    report_day = F.broadcast(calendar.select(F.col("date_id").alias("_rdate"), F.col("calendar_date").alias("report_date")))
    hour = F.broadcast(hours.select(F.col("time_id").alias("_hour"), "time_of_day_bucket"))
    offense_attrs = offenses.where(F.col("offense_category_broad") != F.lit(OTHER_GROUP)).select(
        F.col("offense_id").alias("_oid"), "severity_rank", "offense_category_broad"
    )
    place_attrs = places.select(
        F.col("geo_id").alias("_gid"), "district", "intersection", "neighborhood", "latitude", "longitude"
    )
    res_attrs = resolutions.select(F.col("resolution_id").alias("_rid"), "resolution")
    joined = (
        base.join(incident_day, base["incident_date_id"] == incident_day["_idate"], "inner")
        .join(report_day, F.col("report_date_id") == report_day["_rdate"], "inner")
        .join(hour, F.col("incident_time_id") == hour["_hour"], "inner")
        .join(offense_attrs, F.col("offense_id") == offense_attrs["_oid"], "inner")
        .join(place_attrs, F.col("geo_id") == place_attrs["_gid"], "inner")
        .join(res_attrs, F.col("resolution_id") == res_attrs["_rid"], "inner")
    )
    return joined.select(*MART_COLUMNS)


def mart_order(df: DataFrame) -> DataFrame:
    """The mart's delivery order: case number, code, report date, NULLs last."""
    return df.orderBy(
        F.col("incident_number").asc_nulls_last(),
        F.col("incident_code").asc_nulls_last(),
        F.col("report_date").asc_nulls_last(),
    )
