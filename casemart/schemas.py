"""Declared schemas and column orders of every warehouse relation."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("incident_datetime", T.StringType()),
        T.StructField("report_datetime", T.StringType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_number", T.StringType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("filed_online", T.BooleanType()),
        T.StructField("incident_code", T.StringType()),
        T.StructField("incident_category", T.StringType()),
        T.StructField("incident_subcategory", T.StringType()),
        T.StructField("incident_description", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("intersection", T.StringType()),
        T.StructField("police_district", T.StringType()),
        T.StructField("analysis_neighborhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("data_loaded_at", T.StringType()),
    ]
)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

DELIVERY_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields) + [T.StructField("delivered_at", T.TimestampType())]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("spelling", T.StringType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("broad_group", T.StringType()),
        T.StructField("severity_rank", T.IntegerType()),
    ]
)

STAGING_COLUMNS = (
    "incident_id",
    "incident_number",
    "incident_code",
    "incident_datetime",
    "report_datetime",
    "incident_category",
    "incident_subcategory",
    "incident_description",
    "neighborhood",
    "district",
    "latitude",
    "longitude",
    "resolution",
    "intersection",
    "_loaded_at",
)

LATEST_COLUMNS = tuple(c for c in STAGING_COLUMNS if c != "incident_id")
OFFENSE_KEY = ("incident_number", "incident_code")
PLACE_COLUMNS = ("intersection", "neighborhood", "district", "latitude", "longitude")

DIM_DATE_COLUMNS = (
    "date_id",
    "calendar_date",
    "year",
    "month",
    "month_name",
    "week",
    "day_of_week",
    "is_weekend",
    "quarter",
    "week_ending",
    "week_ending_label",
)
DIM_TIME_COLUMNS = ("time_id", "hour", "time_of_day_bucket")
DIM_GEO_COLUMNS = ("geo_id",) + PLACE_COLUMNS
DIM_OFFENSE_COLUMNS = (
    "offense_id",
    "incident_code",
    "offense_category",
    "offense_category_broad",
    "offense_subcategory",
    "offense_description",
    "severity_rank",
)
DIM_RESOLUTION_COLUMNS = ("resolution_id", "resolution")

FACT_COLUMNS = (
    "incident_number",
    "incident_code",
    "resolution_id",
    "offense_id",
    "incident_date_id",
    "incident_time_id",
    "report_date_id",
    "report_time_id",
    "geo_id",
    "_loaded_at",
    "offense_count",
)
FACT_KEY_COLUMNS = (
    "resolution_id",
    "offense_id",
    "incident_date_id",
    "incident_time_id",
    "report_date_id",
    "report_time_id",
    "geo_id",
)

MART_COLUMNS = (
    "incident_number",
    "incident_code",
    "offense_count",
    "incident_date",
    "week_ending",
    "week_ending_label",
    "time_of_day_bucket",
    "report_date",
    "severity_rank",
    "offense_category_broad",
    "district",
    "intersection",
    "neighborhood",
    "latitude",
    "longitude",
    "resolution",
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("incident_number", T.StringType()),
        T.StructField("incident_code", T.StringType()),
        T.StructField("offense_count", T.IntegerType()),
        T.StructField("incident_date", T.DateType()),
        T.StructField("week_ending", T.DateType()),
        T.StructField("week_ending_label", T.StringType()),
        T.StructField("time_of_day_bucket", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("severity_rank", T.IntegerType()),
        T.StructField("offense_category_broad", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("intersection", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("resolution", T.StringType()),
    ]
)

CHECK_COLUMNS = ("relation", "check", "columns", "failures", "passed")
