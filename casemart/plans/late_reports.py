"""How many offenses of recent months are still to be reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.lookup import CategoryRules, classify_category
from casemart.schemas import OFFENSE_KEY

FIRST_YEAR = 2018


def _month(time: str) -> Column:
    """Months since the year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def completed_monthly_counts(staged: DataFrame, latest: DataFrame, rules: DataFrame | CategoryRules, first_year: int = FIRST_YEAR) -> DataFrame:
    """Offenses reported so far per broad group and incident month, and how many to expect in the end.

    An offense's delay is the number of months from the incident to its first
    report. Earlier months show by how much counts still grow from one delay to
    the next; what recent months have so far grows by all steps that they
    still have ahead. The last month is the one before that of the latest
    report; later incidents and first reports are left out.
    """
    last = staged.agg(F.max(_month("report_datetime")) - 1).first()[0]
    last = F.lit(last).cast("int")
    first = staged.groupBy(*OFFENSE_KEY).agg(F.min("report_datetime").alias("first_report")).toDF("number", "code", "first_report")
    grouped = classify_category(latest.where(F.year("incident_datetime") >= first_year), rules, "incident_category", rank_col=None)
    offenses = grouped.join(first, (F.col("incident_number") == F.col("number")) & F.col("incident_code").eqNullSafe(F.col("code")))
    # Counts by age of the month and delay are few, however many offenses there are.
    age, reported = last - _month("incident_datetime"), _month("first_report")
    cells = offenses.where((age >= 0) & (reported <= last)).groupBy(
        "broad_group", age.alias("age"), F.greatest(reported - _month("incident_datetime"), F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    step = F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1))
    steps = cells.where((F.col("age") > 0) & (F.col("delay") <= F.col("age"))).select("broad_group", "delay", "n", step.alias("step"))
    growth = steps.groupBy(F.col("broad_group").alias("of_group"), "step").agg(
        F.sum("n").alias("then"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n")).otherwise(0)).alias("so_far"))
    growth = growth.where("so_far > 0").select("of_group", "step", (F.col("then") / F.col("so_far")).alias("growth"))
    months = cells.groupBy("broad_group", "age").agg(F.sum("n").alias("reported"))
    ahead = months.join(growth, (F.col("broad_group") == F.col("of_group")) & (F.col("step") >= F.col("age")), "left")
    month = last - F.col("age")
    return ahead.groupBy("broad_group", "age", "reported").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth")).select(
        "broad_group", F.make_date((month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("month"), "reported",
        (F.col("reported") * F.col("growth")).alias("expected"))
