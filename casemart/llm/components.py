"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, low)`` for every node of a link but the smallest of its component, which is ``low``.

    ``links`` has columns ``node`` and ``low`` with ``node > low``. A large-star
    step ties the larger neighbours of each node to the smallest of all its
    neighbours, a small-star step does so with the smaller ones. Each step
    groups links by node and keeps only a minimum, and both steps together
    never add links, so a node with very many neighbours isn't gathered
    anywhere. They alternate until nothing changes.
    """
    links = stored(links.distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low"))).toDF("at", "other")
        least = stored(both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least")), "stars")
        large = both.where("other > at").join(least, "at").select(F.col("other").alias("node"), F.col("least").alias("low"))
        large = stored(large.where("node > low").distinct(), "links")
        least = stored(large.groupBy(F.col("node").alias("at")).agg(F.min("low").alias("least")), "stars")
        joined = large.join(least, F.col("node") == F.col("at"))
        small = joined.select(F.explode(F.array(F.struct(F.col("low").alias("node"), F.col("least").alias("low")),
                                                F.struct("node", F.col("least").alias("low")))).alias("link")).select("link.*")
        links = stored(small.where("node > low").distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links
