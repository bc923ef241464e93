"""Bounded samples of rows that don't depend on how the table is split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(id: str, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``: a fixed way to set documents aside."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % modulus


def sample_rows(docs: DataFrame, rows: int, id: str = "doc_id", group: str | None = None, least: int = 0) -> DataFrame:
    """At most about ``rows`` rows: those with the smallest hashes of their ids, whatever the table's size.

    With ``group``, each of its values that has fewer than ``least`` of these
    rows gets more of its own, up to ``least``. Only the hashes are sorted, so
    long texts aren't moved.
    """
    order = F.xxhash64(F.col(id).cast("string"))
    last = docs.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    if last is None:
        return docs.limit(0)
    if group is None:
        return docs.where(order <= F.lit(last))
    place = F.row_number().over(Window.partitionBy("of_group").orderBy("h"))
    firsts = docs.select(F.col(group).alias("of_group"), order.alias("h")).withColumn("place", place).where(F.col("place") <= least)
    lasts = firsts.groupBy("of_group").agg(F.max("h").alias("last_of_group")).where(F.col("last_of_group") > last)
    lasts = F.broadcast(lasts)  # one row for each group
    marked = docs.join(lasts, docs[group] == lasts["of_group"], "left")
    return marked.where(order <= F.coalesce(lasts["last_of_group"], F.lit(last))).select(*[docs[c] for c in docs.columns])
