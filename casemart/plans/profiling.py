"""Profiles and audits of the feed's grain, dedup and key integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.status import is_accepted_resolution
from casemart.functions.text import parse_local_timestamp, strip_blanks
from casemart.operators.lookup import CategoryRules, canonicalize_category, classify_category
from casemart.schemas import FACT_KEY_COLUMNS, FEED_COLUMNS, STAGING_COLUMNS

#: Rows that a task of the feed's profile holds. Its memory must not grow with the feed.
ROWS_PER_PART = 200_000


def dedup_impact(staged: DataFrame) -> DataFrame:
    """Rows in, offenses out, rows collapsed, rows per case and per offense (one row).

    Counted in two aggregation levels rather than with several DISTINCTs
    (which would replicate every row once per DISTINCT): per case, its rows
    and its distinct codes (a NULL code being a key of its own); then sums.
    """
    per_case = staged.groupBy("incident_number").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("incident_code") + F.max(F.col("incident_code").isNull().cast("int"))).alias("keys"),
    )
    totals = per_case.agg(
        F.sum("rows").cast("long").alias("staged_rows"),
        F.sum("keys").cast("long").alias("offense_rows"),
        F.count(F.lit(1)).alias("cases"),
    )
    s, o, c = F.col("staged_rows"), F.col("offense_rows"), F.col("cases")
    return totals.select(
        F.coalesce(s, F.lit(0)).alias("staged_rows"),
        F.coalesce(o, F.lit(0)).alias("offense_rows"),
        F.coalesce(s - o, F.lit(0)).alias("rows_collapsed"),
        F.try_divide((s - o).cast("double") * 100.0, s.cast("double")).alias("collapsed_pct"),
        c.alias("cases"),
        F.try_divide(s.cast("double"), c.cast("double")).alias("rows_per_case"),
        F.try_divide(s.cast("double"), o.cast("double")).alias("rows_per_offense"),
    )


def reports_per_case(staged: DataFrame) -> DataFrame:
    """Distribution of distinct report ids per case, with the lines behind them."""
    per_case = staged.groupBy("incident_number").agg(
        F.count_distinct("incident_id").alias("reports"), F.count(F.lit(1)).alias("lines")
    )
    return per_case.groupBy("reports").agg(F.count(F.lit(1)).alias("cases"), F.sum("lines").cast("long").alias("lines"))


def offenses_per_report(staged: DataFrame) -> DataFrame:
    """Distribution of distinct offense codes listed on one report."""
    per_report = (
        staged.where(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(F.count_distinct("incident_code").alias("offenses"))
    )
    return per_report.groupBy("offenses").agg(F.count(F.lit(1)).alias("reports"))


def code_attribute_conflicts(latest: DataFrame) -> DataFrame:
    """Codes with more than one (category, subcategory, description) tuple."""
    variant = F.struct("incident_category", "incident_subcategory", "incident_description")
    per = (
        latest.where(F.col("incident_code").isNotNull())
        .groupBy("incident_code")
        .agg(F.count_distinct(variant).alias("variants"), F.count(F.lit(1)).alias("offenses"))
    )
    return per.where(F.col("variants") > 1)


def intersection_location_conflicts(latest: DataFrame) -> DataFrame:
    """Intersections recorded at several positions or in several neighborhoods/districts."""
    per = latest.groupBy("intersection").agg(
        F.count_distinct(F.struct("latitude", "longitude")).alias("positions"),
        F.count_distinct(F.struct("neighborhood", "district")).alias("places"),
        F.count(F.lit(1)).alias("offenses"),
    )
    return per.where((F.col("positions") > 1) | (F.col("places") > 1))


def category_spelling_map(feed: DataFrame, rules: DataFrame | CategoryRules) -> DataFrame:
    """How every raw category spelling is canonicalized, grouped and ranked, with its frequency.

    The raw rows are first reduced to one row per spelling (partial
    aggregation), and the rule lookups run on that small result.
    """
    per = (
        feed.where(F.col("incident_category").isNotNull())
        .groupBy(F.col("incident_category").alias("raw_category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    canon = canonicalize_category(per, rules, "raw_category", "category")
    classified = classify_category(canon, rules, "category", "broad_group", "severity_rank")
    return classified.select(
        "raw_category", "category", F.col("category_mapped").alias("mapped"), "broad_group", "severity_rank", "rows"
    )


def staging_key_duplicates(staged: DataFrame) -> DataFrame:
    """Report id and code pairs that occur more than once in staging."""
    content = F.struct(*[c for c in STAGING_COLUMNS if c != "_loaded_at"])
    per = staged.groupBy("incident_id", "incident_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(content).alias("variants")
    )
    return per.where(F.col("rows") > 1)


def unaccepted_resolutions(latest: DataFrame) -> DataFrame:
    """Non-NULL resolution texts of the latest offenses outside the accepted four."""
    r = F.col("resolution")
    return (
        latest.where(r.isNotNull() & ~is_accepted_resolution(r))
        .groupBy("resolution")
        .agg(F.count(F.lit(1)).alias("offenses"))
    )


def fact_key_gaps(fact: DataFrame) -> DataFrame:
    """Fact rows with NULL dimension keys, naming the missing keys in column order."""
    any_null = F.lit(False)
    for c in FACT_KEY_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FACT_KEY_COLUMNS])
    return fact.where(any_null).select(
        "incident_number", "incident_code", F.filter(names, lambda x: x.isNotNull()).alias("missing")
    )


def utc_date(instant_col: str):
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant_col)) / 86400).cast("int"))


def delivery_change_summary(landing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per delivery day: delivered lines that are new, changed or unchanged re-deliveries.

    ``new``: the row id occurs nowhere in the landing. ``unchanged``: some
    landing row equals the line in all 18 columns (NULLs equal, doubles by
    value). Otherwise ``changed``. Both lookups are equi-joins against
    distinct landing keys, so neither fans out.
    """
    known_ids = landing.select(F.col("row_id").alias("_known_id")).distinct().withColumn("_known", F.lit(True))
    known_lines = landing.select(*[F.col(c).alias(f"_l_{c}") for c in FEED_COLUMNS]).distinct().withColumn(
        "_same", F.lit(True)
    )
    same = None
    for c in FEED_COLUMNS:
        cond = delivery[c].eqNullSafe(known_lines[f"_l_{c}"])
        same = cond if same is None else same & cond
    lines = delivery.join(known_ids, delivery["row_id"] == known_ids["_known_id"], "left").join(
        known_lines, same, "left"
    )
    kind = (
        F.when(F.col("_known").isNull(), "new").when(F.col("_same").isNotNull(), "unchanged").otherwise("changed")
    )
    return (
        lines.select(utc_date("delivered_at").alias("delivery_date"), kind.alias("kind"), "row_id")
        .groupBy("delivery_date", "kind")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("row_id").alias("distinct_row_ids"))
    )


def report_type_mix(feed: DataFrame) -> DataFrame:
    """Reports per incident year and report type, with the share filed online.

    Over all raw lines (staging keeps no report type). ``lines`` counts
    distinct line ids, ``reports`` distinct non-NULL report ids and
    ``online_reports`` those filed online. Lines and reports are counted in
    two separate aggregations (each a plain partial-then-final one) whose
    small results are joined on year and type.
    """
    year = F.year(parse_local_timestamp("incident_datetime")).cast("int").alias("year")
    keyed = feed.select(year, "report_type", "incident_id", "row_id", "filed_online")
    lines = keyed.groupBy("year", "report_type").agg(F.count_distinct("row_id").alias("lines"))
    per_report = (
        keyed.where(F.col("incident_id").isNotNull())
        .groupBy("year", "report_type", "incident_id")
        .agg(F.coalesce(F.max(F.col("filed_online").cast("int")), F.lit(0)).alias("online"))
    )
    reports = per_report.groupBy("year", "report_type").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("online") == 1).alias("online_reports")
    )
    joined = lines.join(reports, ["year", "report_type"], "left")
    n, online = F.coalesce(F.col("reports"), F.lit(0)), F.coalesce(F.col("online_reports"), F.lit(0))
    return joined.select(
        "year",
        "report_type",
        n.alias("reports"),
        "lines",
        online.alias("online_reports"),
        F.try_divide(online.cast("double") * 100.0, n.cast("double")).alias("online_pct"),
    )


def feed_profile(feed: DataFrame) -> DataFrame:
    """Each feed column's gaps and values, and whether it belongs to the case, the report or the code.

    ``varying_cases`` counts the cases whose rows disagree in a column, NULL
    being a value too; likewise for reports and codes. A column that never
    varies within a case belongs to the case. Values are counted over rows of
    (column, value), and disagreement shows in a key's least and greatest
    value. Both need memory for the rows of a task, so the feed is first dealt
    out into parts of ``ROWS_PER_PART`` rows or so. Dealt by case and by report,
    the rows themselves cross the network, not two values for each column.
    """
    parts = max(feed.sparkSession.sparkContext.defaultParallelism, feed.count() // ROWS_PER_PART + 1)
    by_case, by_report = (feed.select(*FEED_COLUMNS).repartition(parts, key) for key in ("incident_number", "incident_id"))
    texts = {f.name for f in feed.schema.fields if f.dataType.typeName() == "string"}
    cells = by_case.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in texts).alias("is_text"))
        for c in FEED_COLUMNS])).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    profile = values.groupBy("column_name").agg(
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (strip_blanks("value") == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("most_common_rows"))
    for key, name, rows in (("incident_number", "varying_cases", by_case), ("incident_id", "varying_reports", by_report), ("incident_code", "varying_codes", by_case)):
        varies = lambda c: (F.min(c) < F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        others = [c for c in FEED_COLUMNS if c != key]
        flags = rows.groupBy(key).agg(*[F.coalesce(varies(c), F.lit(False)).alias(f"_{c}") for c in others])
        # NULL keys are left out here, not before: so the feed is dealt out once for all that read it alike.
        counts = flags.agg(*[F.count_if(F.col(f"_{c}") & F.col(key).isNotNull()).alias(c) for c in others]).withColumn(key, F.lit(0).cast("long"))
        profile = profile.join(counts.unpivot([], list(FEED_COLUMNS), "column_name", name), "column_name")
    return profile
