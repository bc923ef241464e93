"""Resolution history of each offense as validity intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.status import is_finalized
from casemart.functions.text import wall_clock_seconds
from casemart.operators.lookup import CategoryRules, classify_category
from casemart.schemas import OFFENSE_KEY
from casemart.sources.store import work_root


def _same(state: str, columns: tuple[str, ...]) -> Column:
    """Whether a row agrees with the struct ``state`` in ``columns``; false where there is none."""
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{state}.{c}")) for c in columns])
    return F.col(state).isNotNull() & equal


def resolution_states(staged: DataFrame) -> DataFrame:
    """Runs of equal resolutions in each offense's report sequence.

    Reports of a ``(incident_number, incident_code)`` are ordered by report
    time, then report id ascending with NULL first. Consecutive reports with
    the same resolution (NULL equal to NULL) form one state; returning to an
    earlier value starts a new state.

    Reports are range-partitioned once in (offense, time) order, so an offense
    with a huge share of the reports is split over many tasks. Each partition
    compares neighbours on its own. What it needs from the others is one row
    for each partition: the last report before it, and the first state after it.
    Those small tables have as many rows as there are partitions, so they are
    broadcast. Returns one row per state with ``resolution``, ``valid_from``,
    ``valid_to``, ``next_resolution``, ``reports`` and ``is_current``.
    """
    keys = list(OFFENSE_KEY)
    columns = [*keys, "report_datetime", "incident_id", "resolution"]
    order = [F.col(c).asc_nulls_first() for c in columns]
    parts, inside = Window.orderBy("_part"), Window.partitionBy("_part")
    work_root(staged.sparkSession)
    rows = staged.select(*columns).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()

    report = F.struct(*columns)
    before = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.max(report).alias("_last")).select(
        "_part",
        F.lag("_last").over(parts).alias("_edge"),
        (F.sum("_rows").over(parts) - F.col("_rows")).alias("_offset"),
        (F.sum("_rows").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) + 1).alias("_end"),
    )
    placed = rows.join(F.broadcast(before), "_part").withColumns({
        "_pos": F.col("_offset") + F.row_number().over(inside.orderBy(*order)),
        "_previous": F.coalesce(F.lag(report).over(inside.orderBy(*order)), "_edge"),
    })
    starts = placed.where(~_same("_previous", (*OFFENSE_KEY, "resolution"))).select(
        "_part", "_pos", "_end", *keys, F.col("report_datetime").alias("valid_from"), "resolution").checkpoint()

    state = F.struct("_pos", *keys, "valid_from", "resolution")
    after = starts.groupBy("_part").agg(F.min(state).alias("_first")).select(
        "_part", F.lead("_first").over(parts).alias("_edge"))
    paired = starts.join(F.broadcast(after), "_part").withColumn(
        "_next", F.coalesce(F.lead(state).over(inside.orderBy("_pos")), "_edge"))
    goes_on = _same("_next", OFFENSE_KEY)
    return paired.select(
        *keys,
        "resolution",
        "valid_from",
        F.when(goes_on, F.col("_next.valid_from")).alias("valid_to"),
        F.when(goes_on, F.col("_next.resolution")).alias("next_resolution"),
        (F.coalesce("_next._pos", "_end") - F.col("_pos")).alias("reports"),
        (~goes_on).alias("is_current"),
    )


def offense_resolution_history(staged: DataFrame) -> DataFrame:
    """One row per state of each offense: resolution, validity interval, reports, current flag.

    ``valid_to`` is the next state's ``valid_from`` (NULL for the last state)
    and ``is_current`` marks the last state.
    """
    return resolution_states(staged).select(
        *OFFENSE_KEY, "resolution", "valid_from", "valid_to", "reports", "is_current"
    )


def resolution_transitions(staged: DataFrame) -> DataFrame:
    """How offenses move between resolution states.

    One row per (from_resolution, to_resolution) pair of consecutive states
    (NULL is a state of its own): ``transitions`` counts the moves,
    ``offenses`` the distinct offenses making them, and ``avg_hours`` the
    mean time from entering the first state to entering the next.
    """
    steps = resolution_states(staged).where(~F.col("is_current")).select(
        *OFFENSE_KEY,
        F.col("resolution").alias("from_resolution"),
        F.col("next_resolution").alias("to_resolution"),
        wall_clock_seconds("valid_from", "valid_to").alias("seconds"),
    )
    # Whole seconds sum exactly, so the mean does not depend on summation order.
    per = steps.groupBy("from_resolution", "to_resolution").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(F.struct(*OFFENSE_KEY)).alias("offenses"),
        F.sum("seconds").alias("_seconds"),
    )
    return per.select(
        "from_resolution", "to_resolution", "transitions", "offenses",
        (F.col("_seconds").cast("double") / (F.col("transitions") * 3600).cast("double")).alias("avg_hours"),
    )


def resolution_cohorts(staged: DataFrame, latest: DataFrame, rules: DataFrame | CategoryRules, days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """How fast offenses are finalized, per quarter of their first report and broad group.

    An offense opens with its first report and is resolved by its first report
    with a finalized resolution. ``pct_<n>d`` is the share resolved within n
    days; it is NULL while the quarter's last offenses haven't been watched
    for that long. The group is that of the offense's latest row.
    """
    spans = staged.groupBy(*OFFENSE_KEY).agg(
        F.min("report_datetime").alias("opened"),
        F.min(F.when(is_finalized("resolution") == 1, F.col("report_datetime"))).alias("resolved"))
    groups = classify_category(latest.select(*OFFENSE_KEY, "incident_category"), rules, "incident_category", rank_col=None).select(
        *[F.col(c).alias(f"_{c}") for c in OFFENSE_KEY], "broad_group")
    key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in OFFENSE_KEY])
    within = lambda n: F.count_if(F.col("resolved") <= F.col("opened") + F.make_dt_interval(F.lit(n)))
    cohorts = spans.join(groups, key).groupBy(F.trunc("opened", "quarter").alias("quarter_start"), "broad_group").agg(
        F.count(F.lit(1)).alias("offenses"), *[within(n).alias(f"_{n}") for n in days])
    watched = staged.agg(F.max("report_datetime")).scalar()
    closed = lambda n: F.date_add(F.add_months("quarter_start", 3), n).cast("timestamp_ntz") <= watched
    return cohorts.select(
        "quarter_start", "broad_group", "offenses",
        *[F.when(closed(n), F.col(f"_{n}") * F.lit(100.0) / F.col("offenses")).alias(f"pct_{n}d") for n in days])
