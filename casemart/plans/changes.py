"""Rehearsal change batches for exercising an incremental refresh."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.rules import (
    CHANGE_BATCH_CASE_NUMBER,
    CHANGE_BATCH_CATEGORY,
    CHANGE_BATCH_CODE,
    CHANGE_BATCH_FIRST_ROW_ID,
)
from casemart.schemas import FEED_COLUMNS, LATEST_COLUMNS, OFFENSE_KEY


def change_batch(
    feed: DataFrame,
    n: int = 1,
    seed: int = 0,
    case_number: str = CHANGE_BATCH_CASE_NUMBER,
    code: str = CHANGE_BATCH_CODE,
    category: str = CHANGE_BATCH_CATEGORY,
    load_time_text: str | None = None,
    stamp_row_ids: Iterable[int] = (),
) -> DataFrame:
    """Every feed row (optionally re-stamped) plus ``n`` clones under a new case.

    Rows whose ``row_id`` is in ``stamp_row_ids`` get ``data_loaded_at`` set to
    ``load_time_text``. The clones copy ``n`` different input rows chosen by a
    hash of the seed and the whole row, so the choice depends only on the seed
    and the data, never on file order or partitioning. Choosing is a
    distributed top-n; only ``n`` rows are ever gathered.
    """
    stamp_ids = list(stamp_row_ids)
    base = feed.select(*FEED_COLUMNS)
    if stamp_ids:
        base = base.withColumn(
            "data_loaded_at",
            F.when(F.col("row_id").isin(*stamp_ids), F.lit(load_time_text)).otherwise(F.col("data_loaded_at")),
        )
    if n <= 0:
        return base
    pick = F.xxhash64(F.lit(seed), *[F.col(c) for c in FEED_COLUMNS])
    order = [pick.asc()] + [F.col(c).asc_nulls_first() for c in FEED_COLUMNS]
    chosen = feed.select(*FEED_COLUMNS).orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)) - 1
    clones = chosen.withColumns(
        {
            "row_id": (F.lit(CHANGE_BATCH_FIRST_ROW_ID) + position).cast("long"),
            "incident_number": F.lit(case_number),
            "incident_code": F.lit(code),
            "incident_category": F.lit(category),
        }
    ).select(*FEED_COLUMNS)
    return base.unionByName(clones)


def offense_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Offenses that differ between two states of the latest-offense table.

    ``change`` is ``new``, ``removed`` or ``changed``; ``changed_columns``
    names what differs in a changed offense, the load instant aside. The
    columns of ``after`` follow in the struct ``row``, NULL for removed
    offenses, so that a reader can take over the new state.
    """
    compared = [c for c in LATEST_COLUMNS if c not in (*OFFENSE_KEY, "_loaded_at")]
    old = before.select(F.struct(*LATEST_COLUMNS).alias("old"))
    new = after.select(F.struct(*LATEST_COLUMNS).alias("row"))
    key = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")) for c in OFFENSE_KEY])
    differs = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in compared])
    change = F.when(F.col("old").isNull(), "new").when(F.col("row").isNull(), "removed").when(differs != "", "changed")
    return old.join(new, key, "full").withColumn("change", change).where("change IS NOT NULL").select(
        *[F.coalesce(f"row.{c}", f"old.{c}").alias(c) for c in OFFENSE_KEY],
        "change",
        F.when(F.col("change") == "changed", differs).alias("changed_columns"),
        F.col("old.resolution").alias("old_resolution"),
        F.col("row.resolution").alias("new_resolution"),
        "row",
    )
