"""Sets of offense codes that keep occurring together in one case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.sources.store import run_folder, write_table

LEAST_SIZE = 3
#: A task looks for sets in at most about so many different cases; beyond that the work is split.
TASK_CASES = 20_000

SCHEMA = "codes string, size int, cases bigint, lift double"


def closed_sets(holds: np.ndarray, cases: np.ndarray, begun: list[int], least: int) -> Iterator[tuple[np.ndarray, int]]:
    """All closed sets whose smallest items are ``begun``, with the number of cases that hold them.

    ``holds`` has a row for each kind of case and a column for each item;
    all rows hold the items begun with. A set is closed if no other item is in
    every case that has the set. Sets grow by one item and all that always
    comes with it. If that brings in an item before the new one, the
    set is found from there instead, so each is met once.
    """
    before = np.zeros(holds.shape[1], bool)
    before[begun] = True
    waiting = [(np.arange(len(holds)), begun[-1], before)]
    while waiting:
        rows, last, before = waiting.pop()
        own = holds[rows]
        counts, total = cases[rows] @ own, int(cases[rows].sum())
        closed = counts == total
        if total < least or (closed[:last] != before[:last]).any():
            continue
        yield np.flatnonzero(closed), total
        more = np.flatnonzero(~closed & (counts >= least))
        waiting += [(rows[own[:, k]], k, closed) for k in more[more > last].tolist()]


def frequent_code_sets(latest: DataFrame, least: int = 2, one_in: int = 50_000, task_cases: int = TASK_CASES) -> DataFrame:
    """Closed sets of three or more codes that at least ``least`` cases, and one in ``one_in``, hold.

    ``lift`` compares the share of cases that hold the set with the product
    of its codes' shares. Cases with the same codes are counted, not repeated.

    Codes are put in order from rare to common, and each set is looked for
    among the cases that hold its rarest code and at least two more common
    ones. Where those are too many for a task, its two or three rarest codes
    are taken.
    """
    spark = latest.sparkSession
    folder = run_folder(spark, "code_sets")
    held = latest.where(F.col("incident_code").isNotNull()).select("incident_number", F.col("incident_code").alias("code"))
    shares = held.groupBy("code").agg(F.count(F.lit(1)).alias("held"))
    by_case = held.join(shares, "code").groupBy("incident_number").agg(F.array_sort(F.collect_list(F.struct("held", "code"))).alias("codes"))
    kinds = spark.read.parquet(write_table(by_case.groupBy("codes").agg(F.count(F.lit(1)).alias("cases")), f"{folder}/kinds"))
    n = kinds.agg(F.sum("cases")).first()[0] or 0
    enough = max(least, -(-n // one_in))

    def grown(begun: DataFrame, size: int) -> DataFrame:
        """Every case once for each way to add a code behind those begun with; enough codes must follow."""
        at = F.explode(F.sequence(F.col("at") + 1, F.size("codes") - (LEAST_SIZE - size + 1)))
        fits = begun.where(F.col("at") + 1 <= F.size("codes") - (LEAST_SIZE - size + 1))
        return fits.select("codes", "cases", "begun", at.alias("at")).withColumn(
            "begun", F.concat("begun", F.array(F.expr("codes[at].code"))))

    open = kinds.select("codes", "cases", F.array().cast("array<string>").alias("begun"), F.lit(-1).alias("at"))
    ready = None
    for size in range(1, LEAST_SIZE + 1):
        split = grown(open, size)
        sizes = split.groupBy("begun").agg(F.count(F.lit(1)).alias("kinds"), F.sum("cases").alias("all")).where(F.col("all") >= enough)
        split = split.join(sizes.select("begun", "kinds"), "begun")
        split = spark.read.parquet(write_table(split, f"{folder}/split_{size}"))
        small = split if size == LEAST_SIZE else split.where(F.col("kinds") <= task_cases)
        ready = small if ready is None else ready.unionByName(small)
        open = split.where(F.col("kinds") > task_cases).drop("kinds")
        if open.isEmpty():
            break

    def mine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        listed = [[(x["held"], x["code"]) for x in codes] for codes in rows["codes"]]
        items = sorted({x for codes in listed for x in codes})
        number = {x: k for k, x in enumerate(items)}
        holds = np.zeros((len(listed), len(items)), bool)
        for row, codes in enumerate(listed):
            holds[row, [number[x] for x in codes]] = True
        begun = [k for k, (_, code) in enumerate(items) if code in set(key[0])]
        share = np.array([x[0] for x in items]) / n
        found = [(",".join(sorted(items[k][1] for k in own)), len(own), total, total / n / share[own].prod())
                 for own, total in closed_sets(holds, rows["cases"].to_numpy(), begun, enough) if len(own) >= LEAST_SIZE]
        return pd.DataFrame(found, columns=["codes", "size", "cases", "lift"])

    return ready.select("begun", "codes", "cases").groupBy("begun").applyInPandas(mine, SCHEMA)
