"""Reporting questions over the latest offenses: trends, places, categories, outcomes, time.

Offenses are rows of the latest-offense table; cases are distinct case
numbers among them, so case counts do not add up across groups. Every
report is a grouped aggregation (partial aggregation before the shuffle);
shares and ranks are computed over the aggregated rows, whose number is
bounded by the grouping domain (groups, districts, hours), not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.text import wall_clock_seconds
from casemart.functions.calendar import (
    day_number,
    hour_key,
    is_weekend,
    month_name,
    quarter_label,
    week_ending,
    week_ending_label,
    weekday_name,
)
from casemart.functions.status import is_accepted_resolution, is_finalized
from casemart.operators.lookup import CategoryRules, classify_category
from casemart.operators.topk import top_k, top_k_per_group
from casemart.plans.dimensions import dim_time

# Relative standard deviation of approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01
# The first week with a full year of feed before it.
FIRST_SCORED_WEEK = dt.date(2019, 1, 5)
# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def offenses() -> Column:
    return F.count(F.lit(1)).alias("offenses")


def cases() -> Column:
    return F.count_distinct("incident_number").alias("cases")


def resolved() -> Column:
    return F.sum(is_finalized("resolution")).cast("long").alias("resolved")


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share_of_total(df: DataFrame, col: str = "offenses", name: str = "share_pct") -> DataFrame:
    """Add 100 x col / sum(col) over all rows of a small aggregated table."""
    return df.withColumn(name, pct(F.col(col), F.sum(col).over(Window.partitionBy())))


def with_year(latest: DataFrame) -> DataFrame:
    return latest.withColumn("year", F.year("incident_datetime").cast("int"))


def case_count(latest: DataFrame) -> DataFrame:
    """Cases alongside offenses over the whole warehouse (one row)."""
    return latest.agg(cases(), offenses())


def offense_trend(latest: DataFrame, period: str) -> DataFrame:
    """Offenses and cases per incident ``year``, ``quarter``, ``month`` or ``week``."""
    t = F.col("incident_datetime")
    keys = {
        "year": [F.year(t).cast("int").alias("year")],
        "quarter": [F.year(t).cast("int").alias("year"), quarter_label(t).alias("quarter")],
        "month": [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")],
        "week": [week_ending(t).alias("week_ending"), week_ending_label(t).alias("week_ending_label")],
    }[period]
    return latest.groupBy(*keys).agg(offenses(), cases())


def top_by_cases(latest: DataFrame, level: str, k: int) -> DataFrame:
    """The ``k`` values of ``level`` with the most cases; ties by text ascending."""
    per = latest.groupBy(level).agg(cases(), offenses())
    return top_k(per, [F.col("cases").desc(), F.col(level).asc()], k).select("rank", level, "cases", "offenses")


def top_categories(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` canonical categories with the most offenses."""
    per = latest.groupBy(F.col("incident_category").alias("category")).agg(offenses(), cases())
    return top_k(per, [F.col("offenses").desc(), F.col("category").asc()], k).select(
        "rank", "category", "offenses", "cases"
    )


def top_subcategories(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subcategories with the most offenses; NULL subcategories left out."""
    per = (
        latest.where(F.col("incident_subcategory").isNotNull())
        .groupBy(F.col("incident_subcategory").alias("subcategory"))
        .agg(offenses(), cases())
    )
    return top_k(per, [F.col("offenses").desc(), F.col("subcategory").asc()], k).select(
        "rank", "subcategory", "offenses", "cases"
    )


def top_categories_by_district(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common categories within each district."""
    per = latest.groupBy("district", F.col("incident_category").alias("category")).agg(offenses())
    return top_k_per_group(per, ["district"], [F.col("offenses").desc(), F.col("category").asc()], k).select(
        "district", "rank", "category", "offenses"
    )


def grouped(latest: DataFrame, rules: DataFrame | CategoryRules, rank: bool = False) -> DataFrame:
    """Latest offenses with their broad group (and severity rank)."""
    return classify_category(latest, rules, "incident_category", "broad_group", "severity_rank" if rank else None)


def top_broad_groups(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """Broad groups ranked by offenses, with their share of all offenses."""
    per = share_of_total(grouped(latest, rules).groupBy("broad_group").agg(offenses()))
    ranked = per.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy().orderBy(F.col("offenses").desc(), F.col("broad_group").asc())).cast("int"),
    )
    return ranked.select("rank", "broad_group", "offenses", "share_pct")


def district_category_matrix(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """Offenses and cases for every district and broad group that has offenses."""
    return grouped(latest, rules).groupBy("district", "broad_group").agg(offenses(), cases())


def severity_profile(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """Offenses and cases per severity rank, unranked offenses as one NULL row."""
    return grouped(latest, rules, rank=True).groupBy("severity_rank").agg(offenses(), cases())


def resolution_rate(latest: DataFrame, by: str | None) -> DataFrame:
    """Percentage of offenses in a finalized state, overall or per ``category``/``district``/``year``."""
    rate = pct(F.col("resolved"), F.col("offenses")).alias("resolution_rate")
    if by is None:
        return latest.agg(offenses(), resolved()).select("offenses", "resolved", rate)
    key = {
        "category": F.col("incident_category").alias("category"),
        "district": F.col("district"),
        "year": F.year("incident_datetime").cast("int").alias("year"),
    }[by]
    return latest.groupBy(key).agg(offenses(), resolved()).select(by, "offenses", "resolved", rate)


def resolution_breakdown(latest: DataFrame) -> DataFrame:
    """Offenses per exact resolution text (NULL as one row), share and acceptance."""
    per = share_of_total(latest.groupBy("resolution").agg(offenses()))
    return per.select("resolution", "offenses", "share_pct", is_accepted_resolution("resolution").alias("accepted"))


def offenses_by_month_of_year(latest: DataFrame) -> DataFrame:
    """Seasonality: offenses per calendar month over all years."""
    t = F.col("incident_datetime")
    return latest.groupBy(F.month(t).cast("int").alias("month"), month_name(t).alias("month_name")).agg(offenses())


def offenses_by_weekday(latest: DataFrame) -> DataFrame:
    """Offenses per weekday of the incident's wall-clock date."""
    t = F.col("incident_datetime")
    return latest.groupBy(
        weekday_name(t).alias("day_of_week"), day_number(t).alias("day_number"), is_weekend(t).alias("is_weekend")
    ).agg(offenses())


def offenses_by_hour(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Offenses per incident hour; all 24 hours appear, empty ones with 0."""
    per = latest.groupBy(hour_key("incident_datetime").alias("hour")).agg(offenses())
    hours = dim_time(spark).select("hour", "time_of_day_bucket")
    return hours.join(per, "hour", "left").select(
        "hour", "time_of_day_bucket", F.coalesce(F.col("offenses"), F.lit(0)).cast("long").alias("offenses")
    )


def offenses_by_time_bucket(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Offenses per time-of-day bucket, all four buckets shown, with share."""
    per_hour = offenses_by_hour(spark, latest)
    per = per_hour.groupBy("time_of_day_bucket").agg(F.sum("offenses").cast("long").alias("offenses"))
    return share_of_total(per).select("time_of_day_bucket", "offenses", "share_pct")


def weekend_share(latest: DataFrame) -> DataFrame:
    """Offenses on weekends against weekdays, with distinct days and offenses per day."""
    t = F.col("incident_datetime")
    per = latest.groupBy(is_weekend(t).alias("is_weekend")).agg(
        offenses(), F.count_distinct(F.to_date(t)).alias("days")
    )
    return share_of_total(per).select(
        "is_weekend", "offenses", "share_pct", "days", F.try_divide(F.col("offenses").cast("double"), F.col("days")).alias("per_day")
    )


def weekday_hour_matrix(latest: DataFrame) -> DataFrame:
    """Offenses per weekday and hour of the incident, for a heat map."""
    t = F.col("incident_datetime")
    return latest.groupBy(
        weekday_name(t).alias("day_of_week"), day_number(t).alias("day_number"), hour_key(t).alias("hour")
    ).agg(offenses())


def yearly_change(latest: DataFrame, level: str, name: str, with_cases: bool) -> DataFrame:
    """Offenses per value and incident year, with the previous year's offenses and change.

    ``prev_offenses`` is the same value's count in the calendar year before,
    NULL when that year had none (a gap of two years is not "previous").
    """
    aggs = [offenses(), cases()] if with_cases else [offenses()]
    per = with_year(latest).groupBy(F.col(level).alias(name), "year").agg(*aggs)
    w = Window.partitionBy(name).orderBy("year")
    prev_year, prev_count = F.lag("year").over(w), F.lag("offenses").over(w)
    out = per.withColumn("prev_offenses", F.when(prev_year == F.col("year") - 1, prev_count))
    return out.withColumn(
        "change_pct", pct(F.col("offenses") - F.col("prev_offenses"), F.col("prev_offenses"))
    )


def neighborhood_yearly_trend(latest: DataFrame) -> DataFrame:
    return yearly_change(latest, "neighborhood", "neighborhood", True).select(
        "neighborhood", "year", "offenses", "cases", "prev_offenses", "change_pct"
    )


def category_yoy_change(latest: DataFrame) -> DataFrame:
    return yearly_change(latest, "incident_category", "category", False).select(
        "category", "year", "offenses", "prev_offenses", "change_pct"
    )


def case_rollup(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """One row per case: offenses, resolved offenses, most severe rank, time span."""
    return grouped(latest, rules, rank=True).groupBy("incident_number").agg(
        offenses(),
        resolved(),
        F.min("severity_rank").cast("int").alias("top_severity"),
        F.min("incident_datetime").alias("first_incident"),
        F.max("report_datetime").alias("last_report"),
    )


def categories_per_case(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """How many distinct categories and broad groups one case spans, as a distribution."""
    per_case = grouped(latest, rules).groupBy("incident_number").agg(
        F.count_distinct("incident_category").alias("categories"),
        F.count_distinct("broad_group").alias("groups"),
        offenses(),
    )
    return per_case.groupBy("categories", "groups").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("offenses").cast("long").alias("offenses")
    )


def mart_weekly_group_counts(mart: DataFrame) -> DataFrame:
    """Weekly totals per broad group read straight from the flat mart, fan-out included."""
    finalized_count = F.when(is_finalized("resolution") == 1, F.col("offense_count")).otherwise(0)
    return mart.groupBy("week_ending", "offense_category_broad").agg(
        F.min("week_ending_label").alias("week_ending_label"),
        F.sum("offense_count").cast("long").alias("offenses"),
        cases(),
        F.sum(finalized_count).cast("long").alias("resolved_offenses"),
    )


def approx_cases(latest: DataFrame, by: str) -> DataFrame:
    """Exact offenses and approximate distinct cases per ``district`` or incident ``month``.

    HyperLogLog++ keeps a fixed-size sketch per group, so the cost does not
    grow with the number of distinct cases; the relative standard error is 1%.
    """
    approx = F.approx_count_distinct("incident_number", rsd=APPROX_RSD).cast("long").alias("approx_cases")
    if by == "district":
        return latest.groupBy("district").agg(offenses(), approx)
    t = F.col("incident_datetime")
    return latest.groupBy(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")).agg(
        offenses(), approx
    )


def report_lag_quantiles(latest: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of report lag in hours, per broad group."""
    lag = wall_clock_seconds("incident_datetime", "report_datetime") / F.lit(3600.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per = grouped(latest, rules).groupBy("broad_group").agg(offenses(), q.alias("q"))
    return per.select(
        "broad_group", "offenses", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def coverage_summary(latest: DataFrame, offenses_dim: DataFrame) -> DataFrame:
    """Fact size and the incident date span behind it (one row).

    The fact holds one row per latest offense and matching offense member
    (one when none matches), so its size is counted from that same join,
    carrying the incident date the fact itself does not store.
    """
    members = offenses_dim.select(F.col("incident_code").alias("_code"))
    rows = latest.join(members, latest["incident_code"] == members["_code"], "left")
    d = F.to_date("incident_datetime")
    return rows.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.min(d).alias("first_incident_date"), F.max(d).alias("last_incident_date")
    )


def co_occurring_categories(latest: DataFrame) -> DataFrame:
    """How often two categories occur in one case, against what chance would give.

    One row per pair that some case holds, the lesser text first. ``lift`` is
    the share of cases with both over the product of the single shares: above
    1 the categories attract each other. Cases are first counted by their
    whole set of categories, so pairs are formed once per distinct set and
    not once per case.
    """
    held = latest.groupBy("incident_number").agg(F.array_sort(F.collect_set("incident_category")).alias("held"))
    sets = held.groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    single = sets.select(F.explode("held").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("cases"))
    later = lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = sets.select(F.explode(F.flatten(F.transform("held", later))).alias("pair"), "n")
    both = pairs.groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b")).agg(F.sum("n").alias("cases_both"))
    every_case = sets.agg(F.sum("n")).scalar()
    joined = both.join(single.toDF("category_a", "cases_a"), "category_a").join(single.toDF("category_b", "cases_b"), "category_b")
    lift = F.col("cases_both").cast("double") * every_case / (F.col("cases_a").cast("double") * F.col("cases_b"))
    return joined.select("category_a", "category_b", "cases_both", "cases_a", "cases_b", lift.alias("lift"))


def weekly_spike_scores(
    latest: DataFrame,
    rules: DataFrame | CategoryRules,
    first_week: dt.date = FIRST_SCORED_WEEK,
    history: int = 52,
) -> DataFrame:
    """Weekly offenses per neighborhood and broad group, scored against the weeks before.

    ``expected`` is the mean of the ``history`` weeks before, and ``z_score``
    the distance from it in population standard deviations; weeks without
    offenses count as 0 there. The score is NULL when all those weeks are
    equal. Sums of whole numbers keep both exact.
    """
    weekly = classify_category(latest, rules, "incident_category", rank_col=None).groupBy(
        "neighborhood", "broad_group", week_ending("incident_datetime").alias("week_ending")).agg(offenses())
    week = (F.datediff("week_ending", F.lit(first_week)) / 7).cast("int")
    before = Window.partitionBy("neighborhood", "broad_group").orderBy("_week").rangeBetween(-history, -1)
    past = weekly.withColumn("_week", week).withColumns({
        "_sum": F.coalesce(F.sum("offenses").over(before), F.lit(0)),
        "_squares": F.coalesce(F.sum(F.col("offenses") * F.col("offenses")).over(before), F.lit(0)),
    })
    spread = F.lit(history) * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return past.where(F.col("week_ending") >= F.lit(first_week)).select(
        "neighborhood", "broad_group", "week_ending", "offenses",
        (F.col("_sum") / history).alias("expected"),
        F.when(spread > 0, (history * F.col("offenses") - F.col("_sum")) / F.sqrt(spread)).alias("z_score"),
    )
