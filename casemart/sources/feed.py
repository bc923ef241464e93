"""Reading the report feed, its deliveries and the category rules."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casemart.schemas import DELIVERY_SCHEMA, FEED_SCHEMA, RULES_SCHEMA
from casemart.sources.csv import read_csv_text


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A delivery may add or reorder columns; a missing declared column is an
    error rather than a silent column of NULLs.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Header spellings of the published CSV feed that differ from the column
# names once lower-cased with non-alphanumerics turned into underscores.
CSV_HEADER_ALIASES = {"report_type_description": "report_type"}


def header_to_column(header: str) -> str:
    """``Incident ID`` -> ``incident_id``: lower case, non-alphanumerics to underscores."""
    name = re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")
    return CSV_HEADER_ALIASES.get(name, name)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under ``path``, those with the same header line together."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "pos").alias("header"))
    # Spark reports paths in their encoded form, but opens them by the plain one.
    return [[unquote(file) for file in row["files"]] for row in first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).collect()]


def read_feed_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The feed from headed CSV files as published (headers such as ``Incident ID``).

    Every column is read as text, so codes and case numbers keep leading
    zeros; headers are mapped to column names, extra columns are ignored, and
    values are cast to the declared types by name. ``path`` may be a file, a
    folder or a glob. Files may order their columns differently; a file that
    lacks a declared column is an error. Files are read whole so quoted line
    breaks stay inside their value; ``line_breaks=False`` splits large files.
    """
    feed = None
    for files in _files_by_header(spark, path):
        text = read_csv_text(spark, files, line_breaks).drop("_file", "_pos")
        part = conform(text.toDF(*map(header_to_column, text.columns)), FEED_SCHEMA)
        feed = part if feed is None else feed.unionByName(part)
    if feed is None:
        raise ValueError(f"no headed CSV file in {path}")
    return feed


def spread(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Deal rows out over all task slots, for a feed stored as a few large files.

    A feed read in more parts than that keeps their number, so that parts don't
    grow with it. It costs a shuffle of the whole feed, so readers do it only
    when asked.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()), key)


def read_feed(spark: SparkSession, path: str, spread_rows: bool = False) -> DataFrame:
    """The report feed with its 18 declared columns, taken by name; see ``spread`` for ``spread_rows``."""
    feed = conform(spark.read.parquet(path), FEED_SCHEMA)
    return spread(feed) if spread_rows else feed


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A later delivery: the feed's columns plus ``delivered_at``."""
    return conform(spark.read.parquet(path), DELIVERY_SCHEMA)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The category spelling rules."""
    return conform(spark.read.parquet(path), RULES_SCHEMA)
