"""Dedup: one authoritative row per case and offense code.

Ranking within ``(incident_number, incident_code)``: a finalized resolution
first, then the latest report time, then the highest report id (NULL
lowest). Staging runs first, so a finalized report that staging drops
cannot win. This is the warehouse's single large shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.status import is_finalized
from casemart.operators.dedup import rank_in_key, top_one_per_key
from casemart.schemas import LATEST_COLUMNS, OFFENSE_KEY


# Columns that break ties left after the three ranking rules. Such ties are
# normally repeats of one line; when a line was re-loaded with different
# content, filled values win, then the greater text, so the kept row never
# depends on input order or partitioning.
TIE_BREAK_COLUMNS = (
    "incident_datetime",
    "incident_category",
    "incident_subcategory",
    "incident_description",
    "neighborhood",
    "district",
    "latitude",
    "longitude",
    "resolution",
    "intersection",
)


def authority_order() -> list[Column]:
    """The dedup ordering: finalized, then latest report time, then highest report id."""
    return [
        is_finalized("resolution").desc(),
        F.col("report_datetime").desc_nulls_last(),
        F.col("incident_id").desc_nulls_last(),
    ]


def deterministic_order() -> list[Column]:
    """The dedup ordering followed by tie-breaks on every other kept column."""
    return authority_order() + [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS]


def latest_offenses(staged: DataFrame) -> DataFrame:
    """Collapse staged report lines to one row per case number and code.

    A NULL code forms its own key. Rows still tied after the ordering are
    normally repeats of one line; re-loaded versions with different content
    are settled by ``TIE_BREAK_COLUMNS``.
    """
    return top_one_per_key(staged, OFFENSE_KEY, deterministic_order()).select(*LATEST_COLUMNS)


def dedup_tiebreak_counts(staged: DataFrame) -> DataFrame:
    """How many repeated offenses each step of the ordering settles.

    For every key with two or more staged rows the first and second ranked
    rows are compared: ``finalized`` when their flags differ, else
    ``report_time`` when their report times differ, else ``report_id`` when
    their report ids differ, else ``tie``. ``keys`` counts such keys and
    ``rows`` their staged rows. Only the top two rows of a key survive the
    ranking (a group limit applied before the shuffle), and the key's row
    count comes from a partial-then-final count, so a key holding a large
    share of the rows never lands whole in one task.
    """
    keys = list(OFFENSE_KEY)
    ranked = rank_in_key(
        staged.withColumn("_final", is_finalized("resolution")), keys, deterministic_order(), "_rank"
    ).where(F.col("_rank") <= 2)
    fields = F.struct("_final", "report_datetime", "incident_id")
    pairs = ranked.groupBy(*keys).agg(
        F.max_by(fields, F.col("_rank") == 1).alias("a"),
        F.max_by(fields, F.col("_rank") == 2).alias("b"),
        F.max("_rank").alias("_top"),
    ).where(F.col("_top") == 2)
    sizes = staged.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("rows"))
    cond = reduce(lambda x, y: x & y, [pairs[k].eqNullSafe(sizes[f"_s_{k}"]) for k in keys])
    joined = pairs.join(sizes, cond, "inner")
    rule = (
        F.when(F.col("a._final") != F.col("b._final"), "finalized")
        .when(~F.col("a.report_datetime").eqNullSafe(F.col("b.report_datetime")), "report_time")
        .when(~F.col("a.incident_id").eqNullSafe(F.col("b.incident_id")), "report_id")
        .otherwise("tie")
    )
    return joined.groupBy(rule.alias("rule")).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("rows").cast("long").alias("rows")
    )
