"""Cluster vectors around centroids with a vector-approximation file.

Components become integers, so sums and distances are exact and every run
gives the same clusters. Beside the vectors stands their approximation: for
each dimension the number of the cell that holds the component. From a
centroid's distances to the cells' edges follows an interval for its distance
to every vector. A round reads approximations only, and fetches a vector just
where the intervals leave more than one centroid, or where it has changed
cluster and its sums must move with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.vectors import all_finite, matrix

#: Bits of a cell's number. More bits give narrower intervals and a larger approximation.
CELL_BITS = 6
#: Largest component, after scaling. Squared distances of larger ones could exceed 64 bits.
LARGEST = 1 << 26


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _intervals(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance of each centroid to each approximated vector.

    Both leave out the squared distance of the vector to the middle of all
    cells, which is the same for every centroid. What is left grows with a
    centroid's own distance to the middle, so the intervals are narrow.
    """
    middle = edges[:, edges.shape[1] // 2]
    around = centroids - middle
    ends = -2 * around[:, :, None] * (edges - middle[:, None])  # centroid x dimension x edge
    least, largest = np.minimum(ends[:, :, :-1], ends[:, :, 1:]), np.maximum(ends[:, :, :-1], ends[:, :, 1:])
    lows = np.repeat((around**2).sum(axis=1)[None], len(cells), axis=0)
    highs = lows.copy()
    for d in range(cells.shape[1]):
        lows += least[:, d].T[cells[:, d]]
        highs += largest[:, d].T[cells[:, d]]
    return lows, highs


def _certain(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each approximated vector, -1 if several may be."""
    lows, highs = _intervals(cells, edges, centroids)
    possible = lows <= highs.min(axis=1)[:, None]
    return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)


def _sum_rows(clusters: np.ndarray, vectors: np.ndarray, sign: int, count: int) -> list[np.ndarray]:
    """Number of vectors and sums of their components, by cluster."""
    return [np.append(own.sum(), vectors[own].sum(axis=0)) * sign for own in (clusters == c for c in range(count))]


def _totals(sums: DataFrame, count: int, dims: int) -> np.ndarray:
    """Add up the tasks' rows: a matrix of cluster x (number, sums), of Python's unbounded integers."""
    parts = sums.select("cluster", F.posexplode("sums").alias("place", "value"))
    rows = parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38)")).alias("value")).collect()
    totals = np.zeros((count, dims + 1), object)
    for r in rows:  # one row for each cluster and dimension
        totals[r["cluster"], r["place"]] = int(r["value"])
    return totals


def _sums_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([x.tolist() for x in parts], pa.list_(pa.int64()))], ["cluster", "sums"])


def _approximate(vectors: DataFrame, dims: int) -> tuple[DataFrame, np.ndarray]:
    """Add the cells of each vector, with edges at the quantiles of each dimension."""
    shares = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    value = [F.get("vector", F.lit(d)) for d in range(dims)]
    row = vectors.agg(*[f(x) for x in value for f in (F.min, F.max, lambda x: F.percentile_approx(x, shares, 1000))]).first()
    edges = np.array([[row[3 * d], *row[3 * d + 2], row[3 * d + 1]] for d in range(dims)], np.int64)
    if np.abs(edges).max() > LARGEST:
        raise ValueError(f"components over {LARGEST} after scaling: squared distances could exceed 64 bits")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column("vector"), dims)
            cells = np.stack([np.searchsorted(edges[d, 1:-1], whole[:, d], "right") for d in range(dims)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x.tobytes() for x in cells], pa.binary())], [*batch.schema.names, "cells"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", cells binary"
    return vectors.mapInArrow(encode, schema), edges


def cluster_vectors(
    table: DataFrame, id: str = "vec_id", vector: str = "embedding", dims: int = 64, clusters: int = 8, rounds: int = 10,
    scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector, after ``rounds`` rounds.

    Vectors of another length than ``dims``, null ones and those with a null
    or non-finite component are left out. Components become
    ``floor(scale * x)``. The first centroids are the vectors whose
    ``seed:id`` has the smallest SHA-256; fewer vectors give fewer centroids.
    A vector goes to its nearest centroid, on ties to the first. A centroid
    moves to the rounded-down mean of its vectors, or stays if it has none.
    Repeated rows count each. ``distance`` is squared; ``cluster_inertia`` and
    ``inertia`` sum it over the cluster and over all. An empty table gives an
    empty one. Components beyond 2^26 after scaling are refused.
    """
    whole = table.where(all_finite(vector) & (F.size(vector) == dims)).select(
        F.col(id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    kind = table.schema[id].dataType.simpleString()
    if not first:
        return table.sparkSession.createDataFrame(
            [], f"{id} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in first], np.int64)
    count = len(centroids)
    numbered, edges = _approximate(whole.withColumn("row", F.monotonically_increasing_id()), dims)
    vectors = stored(numbered, "vectors")

    def all_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0), dims)
            yield _sums_batch(_sum_rows(_distances(rows, centroids).argmin(axis=1), rows, 1, count))

    totals = _totals(vectors.select("vector").mapInArrow(all_sums, "cluster int, sums array<bigint>"), count, dims)
    for done in range(1, rounds + 1):
        moved = np.array([[s // t[0] for s in t[1:]] if t[0] else c for t, c in zip(totals, centroids.tolist(), strict=True)], np.int64)
        if (moved == centroids).all():
            break
        before, centroids = centroids, moved
        if done < rounds:
            totals = totals + _changes(vectors, edges, before, centroids, dims)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(matrix(batch.column(1), dims), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(apart.argmin(axis=1), pa.int32()), pa.array(apart.min(axis=1))], ["id", "cluster", "distance"])

    assigned = stored(vectors.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = table.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(  # one row for each centroid
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _changes(vectors: DataFrame, edges: np.ndarray, before: np.ndarray, after: np.ndarray, dims: int) -> np.ndarray:
    """What the vectors that change cluster between two sets of centroids change in the clusters' sums."""

    def uncertain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, dims)
            old, new = (_certain(cells, edges, c) for c in (before, after))
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["row"]).filter(pa.array((old < 0) | (new < 0) | (old != new)))

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0), dims)
            old, new = (_distances(rows, c).argmin(axis=1) for c in (before, after))
            rows, old, new = (x[old != new] for x in (rows, old, new))
            yield _sums_batch([a + b for a, b in zip(_sum_rows(new, rows, 1, len(after)), _sum_rows(old, rows, -1, len(after)), strict=True)])

    fetched = vectors.select("row", "cells").mapInArrow(uncertain, "row long")
    sums = vectors.select("row", "vector").join(fetched, "row").select("vector").mapInArrow(moves, "cluster int, sums array<bigint>")
    return _totals(sums, len(after), dims)
