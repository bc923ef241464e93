"""Runnable jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding
``incident_reports``, ``report_updates`` and ``category_rules`` as Parquet,
and returns the job's result as a DataFrame. Jobs that store tables write
them under the session's ``spark.checkpoint.dir`` in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.checks import check_report, note_failures
from casemart.operators.lookup import CategoryRules, prepare_rules
from casemart.plans import analytics, models, profiling
from casemart.plans.case_sketches import add_cases, has_summaries
from casemart.plans.case_sketches import rolling_case_counts as count_rolling_cases
from casemart.plans.change_points import weekly_change_points as find_change_points
from casemart.plans.changes import change_batch as build_change_batch
from casemart.plans.changes import offense_changes
from casemart.plans.code_sets import frequent_code_sets as find_code_sets
from casemart.plans.dimensions import dim_geo as build_dim_geo
from casemart.plans.dimensions import dim_offense as build_dim_offense
from casemart.plans.dimensions import dim_resolution as build_dim_resolution
from casemart.plans.fact import fact_offenses as build_fact
from casemart.plans.fact import mart_order
from casemart.plans.fact import reporting_mart as build_mart
from casemart.plans.fact_store import FactStore
from casemart.plans.history import offense_resolution_history as build_history
from casemart.plans.history import resolution_cohorts as build_cohorts
from casemart.plans.history import resolution_transitions as build_transitions
from casemart.plans.late_reports import completed_monthly_counts as complete_counts
from casemart.plans.latest import dedup_tiebreak_counts as build_tiebreaks
from casemart.plans.latest import latest_offenses as build_latest
from casemart.plans.near_repeats import near_repeats as build_near_repeats
from casemart.plans.quality import fact_checks
from casemart.plans.quality import validate_staging as build_staging_checks
from casemart.plans.staging import stage_incidents as build_staging
from casemart.plans.staging import staging_rejects as build_rejects
from casemart.plans.warehouse import Snapshot, first_fact_build, newest_line_versions, publish_build
from casemart.plans.warehouse import build_warehouse as run_build
from casemart.plans.warehouse import refresh_warehouse as run_refresh
from casemart.schemas import FEED_SCHEMA, MART_SCHEMA
from casemart.sources.csv import read_csv_typed, write_csv
from casemart.sources.feed import read_delivery, read_feed, read_feed_csv, read_rules, table_path
from casemart.sources.store import published_location, replace_table, run_folder, table_root, write_table
from casemart.streaming import jobs as streams


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "incident_reports"))


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, table_path(folder, "report_updates"))


def _rules(spark: SparkSession, folder: str) -> CategoryRules:
    return prepare_rules(read_rules(spark, table_path(folder, "category_rules")))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return build_staging(_feed(spark, folder), _rules(spark, folder))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return build_latest(_staged(spark, folder))


def _stored_latest(spark: SparkSession, folder: str, rules: CategoryRules) -> DataFrame:
    """The latest offenses written once to the run folder and read back.

    Jobs with several consumers of the deduplicated table (dimensions, fact,
    mart) read this copy instead of repeating staging and the dedup shuffle
    per consumer; the written copy also cuts the lineage.
    """
    latest = build_latest(build_staging(_feed(spark, folder), rules))
    return spark.read.parquet(write_table(latest, f"{run_folder(spark, 'latest')}/latest"))


def _star(spark: SparkSession, folder: str):
    """Latest rows, offense, place and resolution members, and the fact, each written once.

    Several consumers read each of them (the fact and the mart both join the
    members), so they are stored under the run folder and read back rather
    than recomputed or cached for the rest of the session. The fact is
    written before anything reads it: the mart's expressions composed with
    the fact's key expressions would make one pipeline too large for
    whole-stage code generation.
    """
    rules = _rules(spark, folder)
    run = run_folder(spark, "star")
    latest = _stored_latest(spark, folder, rules)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{run}/{name}"))

    offenses = stored(build_dim_offense(latest, rules), "dim_offense")
    resolutions = stored(build_dim_resolution(latest), "dim_resolution")
    places = stored(build_dim_geo(latest), "dim_geo")
    fact = stored(build_fact(latest, offenses, resolutions), "fact")
    return latest, offenses, places, resolutions, fact


# Layers ------------------------------------------------------------------


def land_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the raw feed unchanged as the landing table, in place of the one before.

    Readers find it as ``casemart_landing``. ``root`` is the table's lasting
    folder, by default one under the shared folder.
    """
    return replace_table(_feed(spark, folder), root or table_root(spark, "landing"), "landing")


def stage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def staging_rejects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store staging, and beside it the dropped raw lines with their reason.

    Each takes the place of the table before. ``root`` is as in ``land_reports``.
    """
    root = root or table_root(spark, "staging")
    replace_table(_staged(spark, folder), f"{root}/staged", "staging")
    return replace_table(build_rejects(_feed(spark, folder)), f"{root}/rejected", "staging_rejects")


def latest_offenses(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def dim_geo(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_geo(_latest(spark, folder))


def dim_offense(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_offense(_latest(spark, folder), _rules(spark, folder))


def dim_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_resolution(_latest(spark, folder))


def fact_offenses(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the keyed fact table (created on this first run)."""
    snap = first_fact_build(spark, _feed(spark, folder), _rules(spark, folder), run_folder(spark, "fact"))
    return snap.read(spark, "fact")


def reporting_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The flat 2022+ extract, delivered in its order and stored in place of the one before.

    ``root`` is as in ``land_reports``.
    """
    latest, offenses, places, resolutions, fact = _star(spark, folder)
    mart = build_mart(fact, offenses, places, resolutions)
    return mart_order(replace_table(mart, root or table_root(spark, "mart"), "mart"))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 checks over one build of every layer."""
    checks, _ = run_build(
        spark, _feed(spark, folder), _rules(spark, folder), run_folder(spark, "checks"), publish=False, mart=False)
    return checks.drop("published")


def validate_staging(spark: SparkSession, folder: str) -> DataFrame:
    return build_staging_checks(_staged(spark, folder))


def build_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full build; tables are published only when all 25 checks pass.

    ``root`` is the lasting folder of a warehouse: a later build or refresh
    there replaces what readers see. Without it, each run has its own.
    """
    checks, _ = run_build(spark, _feed(spark, folder), _rules(spark, folder), root or run_folder(spark, "warehouse"))
    return checks


def build_from_csv(
    spark: SparkSession, folder: str, feed_csv: str, root: str | None = None, line_breaks: bool = True, failed: list[str] | None = None
) -> DataFrame:
    """Full build from the feed's published CSV files at ``feed_csv``; returns the fact.

    ``folder`` holds the category rules. See ``build_warehouse`` for ``root``
    and for what readers get, ``read_feed_csv`` for ``line_breaks`` and
    what the files may look like, and ``refresh_warehouse`` for ``failed``.
    """
    feed = read_feed_csv(spark, feed_csv, line_breaks)
    checks, snap = run_build(spark, feed, _rules(spark, folder), root or run_folder(spark, "warehouse"))
    note_failures(checks, failed)
    return snap.read(spark, "fact")


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None, failed: list[str] | None = None) -> DataFrame:
    """Take the delivery into the warehouse at ``root`` and return its refreshed mart.

    An empty root first gets a build of the feed, published whatever its
    checks say. The refreshed tables are published together if all checks
    pass; else readers keep the old ones, and the checks that failed are
    added to ``failed``, so that the caller can end as a failed run.
    """
    root, rules = root or run_folder(spark, "warehouse"), _rules(spark, folder)
    location = published_location(spark, root)
    if location is None:
        _, first = run_build(spark, _feed(spark, folder), rules, root, publish=False)
        publish_build(spark, root, first)
        location = first.location
    checks, snap = run_refresh(spark, Snapshot.at(location), _updates(spark, folder), rules, root)
    note_failures(checks, failed)
    return mart_order(snap.read(spark, "mart"))


def land_report_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery into the landing, written as a new snapshot."""
    merged = newest_line_versions(_feed(spark, folder), _updates(spark, folder))
    path = write_table(merged, f"{run_folder(spark, 'landing')}/landing")
    return spark.read.parquet(path)


def refresh_fact(spark: SparkSession, folder: str) -> DataFrame:
    """A first fact from the feed, then the delivery taken in by the offenses it touches.

    Rows that the delivery writes are checked before the fact is given out;
    the checks lie beside it.
    """
    store = FactStore(spark, run_folder(spark, "refresh"), _rules(spark, folder))
    store.start(_feed(spark, folder))
    written = store.take_in(_updates(spark, folder), 1)
    write_table(check_report(fact_checks(written)), f"{store.root}/checks")
    return store.current()


def change_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A rehearsal feed: one clone under a new case, written as headed CSV and read back."""
    batch = build_change_batch(_feed(spark, folder), n=1, seed=7, load_time_text="2026/07/08 09:00:00 AM")
    path = f"{run_folder(spark, 'change_batch')}/batch"
    write_csv(batch, path)
    return read_csv_typed(spark, path, FEED_SCHEMA)


def export_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ordered mart as headed CSV and return it read back in file order."""
    latest, offenses, places, resolutions, fact = _star(spark, folder)
    path = f"{run_folder(spark, 'export')}/mart_csv"
    write_csv(mart_order(build_mart(fact, offenses, places, resolutions)), path)
    return read_csv_typed(spark, path, MART_SCHEMA, in_file_order=True)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as headed CSV and read it back by header name, losslessly."""
    path = f"{run_folder(spark, 'csv')}/incident_reports"
    write_csv(_feed(spark, folder), path)
    return read_csv_typed(spark, path, FEED_SCHEMA)


# Reports ---------------------------------------------------------------


def case_count(spark, folder):
    """Cases and offenses over the whole warehouse."""
    return analytics.case_count(_latest(spark, folder))


def offense_trend_yearly(spark, folder):
    """Offenses and cases per incident year."""
    return analytics.offense_trend(_latest(spark, folder), "year")


def offense_trend_quarterly(spark, folder):
    """Offenses and cases per incident year and quarter."""
    return analytics.offense_trend(_latest(spark, folder), "quarter")


def offense_trend_monthly(spark, folder):
    """Offenses and cases per incident year and month."""
    return analytics.offense_trend(_latest(spark, folder), "month")


def offense_trend_weekly(spark, folder):
    """Offenses and cases per Saturday-ending week."""
    return analytics.offense_trend(_latest(spark, folder), "week")


def top_neighborhoods(spark, folder):
    """The ten neighborhoods with the most cases."""
    return analytics.top_by_cases(_latest(spark, folder), "neighborhood", 10)


def top_districts(spark, folder):
    """Districts ranked by cases."""
    return analytics.top_by_cases(_latest(spark, folder), "district", 10)


def top_intersections(spark, folder):
    """The twenty corners with the most cases."""
    return analytics.top_by_cases(_latest(spark, folder), "intersection", 20)


def top_categories(spark, folder):
    """The ten most common canonical categories."""
    return analytics.top_categories(_latest(spark, folder), 10)


def top_subcategories(spark, folder):
    """The ten most common subcategories."""
    return analytics.top_subcategories(_latest(spark, folder), 10)


def top_categories_by_district(spark, folder):
    """The three most common categories in each district."""
    return analytics.top_categories_by_district(_latest(spark, folder), 3)


def top_broad_groups(spark, folder):
    """Broad groups ranked by offenses, with their share."""
    return analytics.top_broad_groups(_latest(spark, folder), _rules(spark, folder))


def district_category_matrix(spark, folder):
    """Offenses and cases per district and broad group."""
    return analytics.district_category_matrix(_latest(spark, folder), _rules(spark, folder))


def severity_profile(spark, folder):
    """Offenses and cases per severity rank, unranked included."""
    return analytics.severity_profile(_latest(spark, folder), _rules(spark, folder))


def resolution_rate_overall(spark, folder):
    """Share of offenses in a finalized state."""
    return analytics.resolution_rate(_latest(spark, folder), None)


def resolution_rate_by_category(spark, folder):
    """Resolution rate per canonical category."""
    return analytics.resolution_rate(_latest(spark, folder), "category")


def resolution_rate_by_district(spark, folder):
    """Resolution rate per district."""
    return analytics.resolution_rate(_latest(spark, folder), "district")


def resolution_rate_by_year(spark, folder):
    """Resolution rate per incident year."""
    return analytics.resolution_rate(_latest(spark, folder), "year")


def resolution_breakdown(spark, folder):
    """Offenses per exact resolution text, with share and acceptance."""
    return analytics.resolution_breakdown(_latest(spark, folder))


def offenses_by_month_of_year(spark, folder):
    """Offenses per calendar month over all years."""
    return analytics.offenses_by_month_of_year(_latest(spark, folder))


def offenses_by_weekday(spark, folder):
    """Offenses per weekday of the incident."""
    return analytics.offenses_by_weekday(_latest(spark, folder))


def offenses_by_hour(spark, folder):
    """Offenses per incident hour, all 24 hours shown."""
    return analytics.offenses_by_hour(spark, _latest(spark, folder))


def offenses_by_time_bucket(spark, folder):
    """Offenses per time-of-day bucket, with share."""
    return analytics.offenses_by_time_bucket(spark, _latest(spark, folder))


def weekend_share(spark, folder):
    """Weekend against weekday offenses, with offenses per day."""
    return analytics.weekend_share(_latest(spark, folder))


def weekday_hour_matrix(spark, folder):
    """Offenses per weekday and hour, for a heat map."""
    return analytics.weekday_hour_matrix(_latest(spark, folder))


def neighborhood_yearly_trend(spark, folder):
    """Offenses per neighborhood and year with change on the year before."""
    return analytics.neighborhood_yearly_trend(_latest(spark, folder))


def category_yoy_change(spark, folder):
    """Offenses per category and year with change on the year before."""
    return analytics.category_yoy_change(_latest(spark, folder))


def case_rollup(spark, folder):
    """One row per case: offenses, resolved offenses, top severity, time span."""
    return analytics.case_rollup(_latest(spark, folder), _rules(spark, folder))


def categories_per_case(spark, folder):
    """Distribution of distinct categories and groups per case."""
    return analytics.categories_per_case(_latest(spark, folder), _rules(spark, folder))


def coverage_summary(spark, folder):
    """Fact size and the incident date span behind it."""
    rules = _rules(spark, folder)
    latest = _stored_latest(spark, folder, rules)
    return analytics.coverage_summary(latest, build_dim_offense(latest, rules))


def mart_weekly_group_counts(spark, folder):
    """Weekly totals per broad group read from the flat mart."""
    latest, offenses, places, resolutions, fact = _star(spark, folder)
    return analytics.mart_weekly_group_counts(build_mart(fact, offenses, places, resolutions))


def approx_cases_by_district(spark, folder):
    """Exact offenses and approximate distinct cases per district."""
    return analytics.approx_cases(_latest(spark, folder), "district")


def approx_cases_by_month(spark, folder):
    """Exact offenses and approximate distinct cases per incident month."""
    return analytics.approx_cases(_latest(spark, folder), "month")


def report_lag_quantiles(spark, folder):
    """Approximate quantiles of report lag in hours per broad group."""
    return analytics.report_lag_quantiles(_latest(spark, folder), _rules(spark, folder))


# Profiles and audits ---------------------------------------------------


def dedup_impact(spark, folder):
    """What the dedup removes: rows in, offenses out, rows per case and per offense."""
    return profiling.dedup_impact(_staged(spark, folder))


def dedup_tiebreak_counts(spark, folder):
    """How many repeated offenses each step of the dedup ordering settles."""
    return build_tiebreaks(_staged(spark, folder))


def reports_per_case(spark, folder):
    """Distribution of reports per case."""
    return profiling.reports_per_case(_staged(spark, folder))


def offenses_per_report(spark, folder):
    """Distribution of offense codes per report."""
    return profiling.offenses_per_report(_staged(spark, folder))


def code_attribute_conflicts(spark, folder):
    """Codes with more than one category/subcategory/description tuple."""
    return profiling.code_attribute_conflicts(_latest(spark, folder))


def intersection_location_conflicts(spark, folder):
    """Corners recorded at several positions or places."""
    return profiling.intersection_location_conflicts(_latest(spark, folder))


def category_spelling_map(spark, folder):
    """How every raw category spelling is canonicalized, with its frequency."""
    return profiling.category_spelling_map(_feed(spark, folder), _rules(spark, folder))


def staging_key_duplicates(spark, folder):
    """Report id and code pairs repeated in staging."""
    return profiling.staging_key_duplicates(_staged(spark, folder))


def unaccepted_resolutions(spark, folder):
    """Resolution texts of latest offenses outside the accepted four."""
    return profiling.unaccepted_resolutions(_latest(spark, folder))


def fact_key_gaps(spark, folder):
    """Fact rows with missing dimension keys, naming them."""
    *_, fact = _star(spark, folder)
    return profiling.fact_key_gaps(fact)


def delivery_change_summary(spark, folder):
    """Per delivery day: new, changed and unchanged delivered lines."""
    return profiling.delivery_change_summary(_feed(spark, folder), _updates(spark, folder))


def offense_resolution_history(spark, folder):
    """Validity intervals of each offense's resolution over the merged history, stored."""
    rules = _rules(spark, folder)
    landing = newest_line_versions(_feed(spark, folder), _updates(spark, folder))
    history = build_history(build_staging(landing, rules))
    path = write_table(history, f"{run_folder(spark, 'history')}/offense_resolution_history")
    return spark.read.parquet(path)


def _stored_history(spark: SparkSession, folder: str, rules: CategoryRules) -> tuple[DataFrame, DataFrame]:
    """Staging and latest offenses over the feed with the delivery taken in, each written once."""
    run = run_folder(spark, "merged")
    landing = newest_line_versions(_feed(spark, folder), _updates(spark, folder))
    staged = spark.read.parquet(write_table(build_staging(landing, rules), f"{run}/staging"))
    return staged, spark.read.parquet(write_table(build_latest(staged), f"{run}/latest"))


def resolution_cohorts(spark, folder):
    """Share of offenses finalized within 30, 90 and 365 days, per quarter and broad group."""
    rules = _rules(spark, folder)
    return build_cohorts(*_stored_history(spark, folder, rules), rules)


def offense_change_feed(spark, folder):
    """What the delivery changes in the latest offenses, stored with the full new rows."""
    rules = _rules(spark, folder)
    _, after = _stored_history(spark, folder, rules)
    changes = write_table(offense_changes(_latest(spark, folder), after), f"{run_folder(spark, 'changes')}/offense_changes")
    return spark.read.parquet(changes).drop("row")


def feed_profile(spark, folder):
    """Gaps, values and grain of each column of the raw feed."""
    return profiling.feed_profile(_feed(spark, folder))


def co_occurring_categories(spark, folder):
    """Pairs of categories in one case, with their lift over chance."""
    return analytics.co_occurring_categories(_stored_latest(spark, folder, _rules(spark, folder)))


def weekly_spike_scores(spark, folder):
    """Weekly offenses per neighborhood and broad group against the year before."""
    return analytics.weekly_spike_scores(_latest(spark, folder), _rules(spark, folder))


def near_repeat_burglaries(spark, folder):
    """For each burglary, the cases with another within 200 metres and two weeks after it."""
    return build_near_repeats(_stored_latest(spark, folder, _rules(spark, folder)))


def frequent_code_sets(spark, folder):
    """Sets of three or more offense codes that keep occurring together in one case."""
    return find_code_sets(_latest(spark, folder))


def completed_monthly_counts(spark, folder):
    """Offenses reported so far per month and broad group, and how many to expect in the end."""
    rules = _rules(spark, folder)
    return complete_counts(_staged(spark, folder), _latest(spark, folder), rules)


def weekly_change_points(spark, folder):
    """When a district's weekly offenses of a broad group moved to a lasting new level."""
    rules = _rules(spark, folder)
    return find_change_points(_stored_latest(spark, folder, rules), rules)


def rolling_case_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Approximate cases of each trailing year, per district and citywide, from summaries at ``root``.

    An empty root first gets the summaries of the feed. Then the delivery
    adds its own.
    """
    root, rules = root or run_folder(spark, "case_sketches"), _rules(spark, folder)
    if not has_summaries(spark, root):
        add_cases(_staged(spark, folder), root)
    add_cases(build_staging(_updates(spark, folder), rules), root)
    return count_rolling_cases(spark, root)


def resolution_transitions(spark, folder):
    """Moves between resolution states over the merged history of reports and deliveries."""
    rules = _rules(spark, folder)
    landing = newest_line_versions(_feed(spark, folder), _updates(spark, folder))
    return build_transitions(build_staging(landing, rules))


def report_type_mix(spark, folder):
    """Reports per incident year and report type, with the online share."""
    return profiling.report_type_mix(_feed(spark, folder))


# Models ------------------------------------------------------------------


def resolution_likelihood_model(spark, folder):
    """Probability that each offense from 2024 on reaches a finalized resolution."""
    rules = _rules(spark, folder)
    return models.resolution_likelihood(_stored_latest(spark, folder, rules), rules)


def hotspot_clusters(spark, folder):
    """Spatial hotspots of offense positions, by weighted k-means."""
    return models.hotspot_clusters(_stored_latest(spark, folder, _rules(spark, folder)))


def weekly_offense_forecast(spark, folder):
    """Offense forecasts per broad group for the four weeks after the data."""
    return models.weekly_offense_forecast(_latest(spark, folder), _rules(spark, folder))


# Streaming ---------------------------------------------------------------

def _feed_stream(spark: SparkSession, folder: str) -> tuple[str, str]:
    return streams.table_stream_source(spark, table_path(folder, "incident_reports"))


def _delivery_stream(spark: SparkSession, folder: str) -> tuple[str, str]:
    return streams.table_stream_source(spark, table_path(folder, "report_updates"))


def stream_stage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed as a stream into an append-only table; the table when caught up."""
    run = run_folder(spark, "stream_staging")
    streams.stage_stream(spark, *_feed_stream(spark, folder), _rules(spark, folder), f"{run}/staging",
                         f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/staging")


def stream_latest_offenses(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest row per case and code from a stream; the table when caught up."""
    run = run_folder(spark, "stream_latest")
    streams.latest_stream(spark, *_feed_stream(spark, folder), _rules(spark, folder), f"{run}/latest",
                          f"{run}/checkpoint").awaitTermination()
    return streams.latest_table(spark, f"{run}/latest").read()


def stream_daily_offense_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running offense and case counts per incident date; the counts when caught up."""
    run = run_folder(spark, "stream_daily")
    streams.latest_stream(
        spark, *_feed_stream(spark, folder), _rules(spark, folder), f"{run}/latest", f"{run}/checkpoint",
        daily_counts_root=f"{run}/daily_counts",
    ).awaitTermination()
    return streams.daily_counts_table(spark, f"{run}/daily_counts").read()


def stream_report_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed deliveries to the landing by row id; the landing when caught up."""
    run = run_folder(spark, "stream_landing")
    streams.landing_merge_stream(
        spark, _feed(spark, folder), *_delivery_stream(spark, folder), f"{run}/landing", f"{run}/checkpoint"
    ).awaitTermination()
    return streams.landing_table(spark, f"{run}/landing").read()


def stream_refresh_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the fact current as deliveries stream in; the fact when caught up."""
    run = run_folder(spark, "stream_fact")
    streams.refresh_fact_stream(
        spark, _feed(spark, folder), _rules(spark, folder), *_delivery_stream(spark, folder), f"{run}/warehouse",
        f"{run}/checkpoint",
    ).awaitTermination()
    return FactStore(spark, f"{run}/warehouse", _rules(spark, folder)).current()
