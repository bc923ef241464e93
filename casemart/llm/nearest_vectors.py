"""Nearest vectors by inner product, found through multiprobe p-stable hashing.

One more component gives all vectors the same length; after that the largest
inner product is the smallest distance. Each table projects vectors on a few
random directions and cuts these into cells; a bucket is a combination of
cells. A query looks into the buckets most likely to hold a vector at the
distance of its last wanted neighbour, best first, until the chance of having
met that neighbour in some table is as high as asked. What the buckets hold is
compared by exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.vectors import all_finite, matrix

TABLES = 4
#: Width of a cell, in lengths of the longest vector.
WIDTH = 2.0
#: Vectors that a bucket should hold on average.
BUCKET_SIZE = 200
#: Members of a bucket that one block holds; larger buckets are searched in several blocks.
BLOCK = 500
#: Queries from which the distance of neighbours is measured.
SAMPLE = 64
#: Results that a task collects before it keeps only the best of each query.
PENDING = 1_000_000

#: Number of each table before its cells are added, far apart so that tables don't share buckets.
_FIRST = np.random.default_rng(0).integers(1 << 62, size=TABLES)
_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@dataclass
class StableHashes:
    """Random directions and cell borders of all tables."""

    directions: np.ndarray  # table x function x component
    offsets: np.ndarray  # table x function
    longest: float

    @classmethod
    def drawn(cls, dims: int, functions: int, longest: float, seed: int) -> StableHashes:
        source = np.random.default_rng(seed)
        return cls(source.standard_normal((TABLES, functions, dims + 1)), source.uniform(0, 1, (TABLES, functions)), longest)

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Where vectors of equal length fall along each direction, in cells."""
        return vectors @ self.directions[table].T / WIDTH + self.offsets[table]

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as part of the longest, with one more component that makes up for their length."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        long = self.lengthened(vectors)
        return np.stack([_number(np.floor(self.places(long, t)).astype(np.int64), t) for t in range(TABLES)], axis=1)

    def probes(self, queries: np.ndarray, distance: float, chance: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``(query, bucket)`` to visit so that a neighbour at ``distance`` is met with ``chance``."""
        turned = np.column_stack([queries / np.sqrt((queries**2).sum(axis=1))[:, None], np.zeros(len(queries))])
        share = 1 - (1 - chance) ** (1 / TABLES)
        found = [self._probes(self.places(turned, t), t, distance / WIDTH, share) for t in range(TABLES)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _probes(self, places: np.ndarray, table: int, spread: float, share: float) -> tuple[np.ndarray, np.ndarray]:
        reach = int(np.ceil(3 * spread))
        steps = np.arange(-reach, reach + 1)
        home = np.floor(places).astype(np.int64)
        cells = home[:, :, None] + steps
        borders = np.interp((np.append(cells, cells[:, :, -1:] + 1, axis=2) - places[:, :, None]) / spread, _GRID, _NORMAL)
        likely = np.diff(borders, axis=2)
        likely /= likely.sum(axis=2, keepdims=True)
        waiting, least, found = np.arange(len(places)), 1e-3, []
        while len(waiting):
            query, chance, bucket = waiting, np.ones(len(waiting)), np.full(len(waiting), _FIRST[table])
            for i in range(places.shape[1]):  # unlikely combinations are left out as soon as they are
                chance = (chance[:, None] * likely[query, i]).ravel()
                bucket = _joined(bucket[:, None], cells[query, i]).ravel()
                query = np.repeat(query, len(steps))
                keep = chance >= least
                query, chance, bucket = query[keep], chance[keep], bucket[keep]
            order = np.lexsort((-chance, query))
            query, chance, bucket = query[order], chance[order], bucket[order]
            total = np.cumsum(chance)
            start = np.searchsorted(query, query)
            before = total - chance - (total - chance)[start]
            reached = np.bincount(query, chance, len(places)) >= share
            keep = reached[query] & (before < share)
            found.append((query[keep], bucket[keep]))
            waiting, least = waiting[~reached[waiting]], least / 10
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _joined(bucket: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Add a cell to a bucket's number. Buckets that get the same number are searched together."""
    mixed = (bucket ^ cell) * np.int64(-7046029254386353131)
    return mixed ^ (mixed >> np.int64(29))


def _number(cells: np.ndarray, table: int) -> np.ndarray:
    bucket = np.full(len(cells), _FIRST[table])
    for i in range(cells.shape[1]):
        bucket = _joined(bucket, cells[:, i])
    return bucket


def _best(rows: list[np.ndarray], count: int) -> list[np.ndarray]:
    """The ``count`` best different results of each query, from columns query, id and score."""
    query, id, score = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    order = np.lexsort((id, -score, query))
    query, id, score = query[order], id[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (id[1:] != id[:-1]))[: len(query)]  # copies have the same score
    query, id, score = query[new], id[new], score[new]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < count
    return [query[keep], id[keep], score[keep]]


def _compare(queries: tuple, members: tuple, count: int) -> list[np.ndarray]:
    """The best members for each query, by inner products that don't depend on the block."""
    (query, left), (id, right) = queries, members
    rough = left @ right.T
    if len(id) > count:
        last = -np.partition(-rough, count - 1, axis=1)[:, count - 1]
        row, column = np.nonzero(rough >= last[:, None] - 1e-9 * np.abs(last[:, None]) - 1e-300)
    else:
        row, column = (x.ravel() for x in np.indices(rough.shape))
    return _best([[query[row], id[column], (left[row] * right[column]).sum(axis=1)]], count)


def _found(rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["query", "member", "score"])


FOUND = "query long, member long, score double"


def _as_lists(rows: list[np.ndarray]) -> pa.RecordBatch:
    """Rows sorted by query as one row per query, which travels as one."""
    query, first = np.unique(rows[0], return_index=True)
    ends = pa.array(np.append(first, len(rows[0])), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(query), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in rows[1:])], ["query", "members", "scores"])


def _merged(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The best of all lists of each query."""
    rows, size = [], 0
    for batch in batches:
        lists = batch.column(1)
        rows.append([np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()])
        size += len(rows[-1][0])
        if size > PENDING:
            rows, size = [_best(rows, count)], 0
    yield _found(_best(rows, count))


def _neighbour_distance(members: DataFrame, queries: DataFrame, dims: int, longest: float, count: int) -> float:
    """Distance, for vectors of length 1, within which most queries have ``count`` neighbours.

    Measured exactly on the ``SAMPLE`` queries whose vectors have the smallest hashes.
    """
    sample = queries.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).collect()
    left = np.array([r["vector"] for r in sample], float)
    names = np.arange(len(sample))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = []
        for batch in batches:
            right = matrix(batch.column(1), dims).astype(float)
            best = [_best([*best, _compare((names, left), (batch.column(0).to_numpy(), right), count)], count)]
        if best:
            yield _found(best[0])

    near = members.select("id", "vector").mapInArrow(scan, FOUND)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("rank") <= count)
    last = {r["query"]: r["score"] for r in ranked.groupBy("query").agg(F.min("score").alias("score")).collect()}
    cosines = [last[i] / longest / np.sqrt((left[i] ** 2).sum()) for i in names]
    return float(np.quantile(np.sqrt(np.maximum(1e-4, 2 - 2 * np.array(cosines))), 0.9))


def nearest_vectors(
    table: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", count: int = 20, chance: float = 0.97, seed: int = 7
) -> DataFrame:
    """For each query its ``count`` nearest other vectors by inner product: ``query_id, rank, <id>, score``.

    ``is_query`` marks the rows to search for. Rows without an id and vectors
    that are null, zero or hold a null or non-finite component take no part;
    nor do those of another length than most. Equal scores rank by id. If
    fewer vectors exist, all are returned. Rows that repeat an id are one
    vector with several positions. ``chance`` is the chance with which a
    query meets its last neighbour; nearer ones are met more surely.

    Copies are searched once: only the first ``count + 1`` ids of equal
    vectors can be results.
    """
    clean = table.where(F.col(id).isNotNull() & all_finite(vector) & F.exists(vector, lambda x: x != 0))
    lengths = clean.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = f"query_id long, rank int, {id} long, score double"
    if lengths is None:
        return table.sparkSession.createDataFrame([], result)
    dims = lengths["size"]
    clean = clean.where(F.size(vector) == dims).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))

    # Among equal vectors the first ids stand for all.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = clean.select("vector", "id").withColumn("place", place).where(F.col("place") <= count + 1)
    # Numbered in the order of their first ids, so that equal scores rank alike by either.
    members = firsts.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).orderBy(F.col("ids")[0], "vector")
    members = stored(members.withColumn("id", F.monotonically_increasing_id()), "distinct_vectors")
    queries = stored(clean.where("is_query").select("vector").distinct().withColumn("id", F.monotonically_increasing_id()), "query_vectors")
    if queries.isEmpty():
        return table.sparkSession.createDataFrame([], result)

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = members.agg(F.sqrt(F.max(squares)).alias("longest"), F.count(F.lit(1)).alias("rows")).first()
    functions = max(4, round(math.log2(max(1, facts["rows"] / BUCKET_SIZE)) / 1.3))  # a function tells about 1.3 bits
    hashes = StableHashes.drawn(dims, functions, facts["longest"], seed)
    distance = _neighbour_distance(members, queries, dims, facts["longest"], count + 1)
    kind = members.schema["vector"].dataType.simpleString()

    def place_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashes.buckets(matrix(batch.column(1), dims).astype(float))
            at = pa.array(np.repeat(np.arange(len(found)), TABLES))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *(c.take(at) for c in batch.columns)], ["bucket", "id", "vector"])

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                at, found = hashes.probes(matrix(part.column(1), dims).astype(float), distance, chance)
                yield pa.RecordBatch.from_arrays([pa.array(found), part.column(0).take(pa.array(at))], ["bucket", "id"])

    schema = f"bucket long, id long, vector {kind}"
    placed = stored(members.select("id", "vector").mapInArrow(place_members, schema), "placed_vectors")
    blocks = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = stored(blocks, "buckets")
    visits = queries.select("id", "vector").mapInArrow(place_queries, "bucket long, id long").join(blocks, "bucket")
    visits = visits.select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id").join(queries, "id")
    held = placed.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    columns = ("bucket", "block", "is_query", "id", "vector")
    meeting = held.withColumn("is_query", F.lit(False)).select(*columns).union(visits.withColumn("is_query", F.lit(True)).select(*columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, members, found, size = None, [], [], 0
        for batch in batches:
            keys = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]]
            rows, ids = matrix(batch.column(4), dims).astype(float), batch.column(3).to_numpy()
            ends = np.flatnonzero(np.append(np.any([k[1:] != k[:-1] for k in keys], axis=0), True)) + 1
            for a, b in zip(np.append(0, ends[:-1]), ends, strict=True):
                bucket, searching = (keys[0][a], keys[1][a]), keys[2][a]
                if bucket != own:
                    own, members = bucket, []
                if not searching:
                    members.append((ids[a:b], rows[a:b]))
                elif members:
                    members = [tuple(np.concatenate(x) for x in zip(*members, strict=True))]
                    found.append(_compare((ids[a:b], rows[a:b]), members[0], count + 1))
                    size += len(found[-1][0])
                if size > PENDING:
                    yield _as_lists(_best(found, count + 1))
                    found, size = [], 0
        if found:
            yield _as_lists(_best(found, count + 1))

    lists = meeting.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "is_query").mapInArrow(
        search, "query long, members array<bigint>, scores array<double>")
    near = stored(lists.repartition("query").mapInArrow(lambda batches: _merged(batches, count + 1), FOUND), "near_vectors")

    # From distinct vectors back to all ids that have them.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    near = near.join(members.select(F.col("id").alias("member"), "ids"), "member").select("query", F.explode("ids").alias("member"), "score")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1).drop("rank")
    asked = clean.where("is_query").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = asked.join(queries.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    pairs = asked.join(near, "query").where("member != query_id").groupBy("query_id", "member").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "member"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("member").alias(id), "score")
