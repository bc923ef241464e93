"""Distinct police cases over any run of months, from small stored summaries.

A summary is a sketch of the case numbers of one month and district. Sketches
of several loads, months or districts merge into the sketch of their union,
in which a case counts once. So a delivery only adds its own summaries, and a
question reads summaries instead of the feed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.sources.store import new_snapshot_id, write_table

#: Binary logarithm of a sketch's size. 14 gives a standard error of 0.8 % and at most 16 KB a sketch.
SKETCH_BITS = 14


def add_cases(staged: DataFrame, root: str) -> None:
    """Add the summaries of staged report lines under ``root``. Adding lines again changes no count."""
    month = F.trunc("incident_datetime", "month").alias("month")
    summaries = staged.groupBy(month, "district").agg(F.hll_sketch_agg("incident_number", F.lit(SKETCH_BITS)).alias("cases"))
    write_table(summaries, f"{root}/summaries/load={new_snapshot_id()}")


def has_summaries(spark: SparkSession, root: str) -> bool:
    """Whether any load has left summaries under ``root``."""
    try:
        return bool(spark.read.parquet(f"{root}/summaries").columns)
    except AnalysisException:
        return False


def rolling_case_counts(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Approximate distinct cases of the ``months`` up to each month's end, per district and for all (NULL).

    There is a row wherever such a run of months has a case, up to the month
    of the latest incident.
    """
    summaries = spark.read.parquet(f"{root}/summaries").groupBy("month", "district").agg(F.hll_union_agg("cases").alias("cases"))
    last = summaries.agg(F.max("month")).scalar()
    ends = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    runs = summaries.select("*", ends.alias("later")).withColumn("month", F.add_months("month", F.col("later"))).where(F.col("month") <= last)
    each = runs.groupBy("month", "district").agg(F.hll_union_agg("cases").alias("cases"))
    whole = each.groupBy("month").agg(F.hll_union_agg("cases").alias("cases")).withColumn("district", F.lit(None).cast("string"))
    return each.unionByName(whole).select(
        F.last_day("month").alias("month_end"), "district", F.hll_sketch_estimate("cases").alias("approx_cases"))
