"""Dense numbering of distinct values without funnelling them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.sources.store import work_root


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order``.

    A window ordered over the whole table would move every row into one
    task. Instead rows are range-partitioned on the order, numbered inside
    each partition, and shifted by the row counts of all earlier partitions.
    The range-partitioned rows are checkpointed (to the session's shared
    checkpoint folder) so that the counts and the numbering read the very
    same partitions, even if a lost executor forces a recomputation. The
    per-partition counts table has one row per partition, so it is small by
    construction and broadcast safely. Ties in ``order`` get consecutive
    numbers in no promised order; pass distinct rows for stable ids.
    ``order`` takes column names (ascending) or sort expressions; ``start``
    may be a column, for example an offset taken from stored ids.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    work_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = counts.withColumn(
        "_part_offset",
        F.coalesce(
            F.sum("_part_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_part_rows")
    local = ordered.withColumn(
        "_part_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_part_offset") + F.col("_part_pos") - 1 + start_col).cast("long"))
        .drop("_part", "_part_pos", "_part_offset")
    )
