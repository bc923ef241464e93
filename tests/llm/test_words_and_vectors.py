"""Spelling variants, centroid clusters and nearest vectors against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.llm import nearest_vectors as nearest
from casemart.llm.centroid_clusters import cluster_vectors
from casemart.llm.nearest_vectors import nearest_vectors
from casemart.llm.spelling_variants import letter_runs, spelling_variants

VECTORS = "vec_id long, embedding array<float>, id long, score double"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _spellings(words, least_length, least_count):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_length).items() if c >= least_count}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.mark.parametrize(("least_length", "least_count", "rows"), [(5, 1, 1500), (1, 1, 500), (2, 2, 1500)])
def test_spelling_variants_equal_all_pairs(spark, least_length, least_count, rows):
    source = random.Random(rows)
    words = ["".join(source.choice("abé") for _ in range(source.randint(1, 9))) for _ in range(rows)]
    words += [None, "", "x" * 3000, "x" * 3001, "x" * 3001] + ["chain"] * 1 + ["chaid"] * 2 + ["chxid"] * 4 + ["cyxid"] * 9
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), least_length, least_count)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()} == _spellings(words, least_length, least_count)


def test_long_lists_are_cut_where_no_pair_crosses(spark, monkeypatch):
    from casemart.llm import spelling_variants as module

    monkeypatch.setattr(module, "LIST_ROWS", 5)
    monkeypatch.setattr(module, "CHUNK", 3)
    words = ["".join(random.Random(i).choice("ab") for _ in range(6)) for i in range(60)]
    half = {side: sorted(set(words), key=lambda w: w[::-1] if side else w) for side in (0, 1)}
    import pyarrow as pa

    rows = [(side, 6, w[::-1] if side else w, 1) for side in (0, 1) for w in half[side]]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], list("abcd"))]
    near = Counter()
    for batch in module._compare_lists(iter(batches)):
        near.update(dict(zip(batch.column("word").to_pylist(), batch.column("n_near").to_pylist(), strict=True)))
    assert {w: near[w] for w in set(words)} == {w: sum(_one_edit(w, x) for x in set(words)) for w in words}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ straße_x9Y"), (2, None), (3, " 12 ")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, w) for w in ("don", "t", "ÉtÉ", "straße", "x", "y")]


def _vectors(dims: int, rows: int) -> list[tuple]:
    source = np.random.default_rng(rows)
    whole = source.standard_normal((rows, dims)) + 3 * np.eye(dims)[source.integers(0, 5, rows)]
    whole[rows // 2 :: 3] = whole[0]  # a large group of copies
    out = [(int(i), [float(x) for x in np.float32(v)], 0, -1.0) for i, v in enumerate(whole)]
    odd = [None, [], [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [float("inf")] * dims, [1.0] * (dims - 1)]
    return out + [(rows + i, v, 0, -1.0) for i, v in enumerate(odd)]


def _clusters(rows, dims, count=8, rounds=10):
    kept = [(i, v) for i, v, *_ in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    ids, whole = [i for i, _ in kept], np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:count]
    centroids = whole[first]
    for left in range(rounds, -1, -1):
        apart = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if left:
            centroids = np.array([whole[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    least = apart.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digests[c]) for i, c, d in zip(ids, own, least, strict=True)}


@pytest.mark.parametrize("rows", [5, 400])
def test_clusters_equal_plain_rounds(spark, rows):
    made = _vectors(64, rows)
    found = cluster_vectors(spark.createDataFrame(made, VECTORS).repartition(3))
    assert {tuple(r) for r in found.collect()} == _clusters(made, 64)


def test_clusters_refuse_components_without_exact_distances(spark):
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, 0, 0.0)], VECTORS))


def _nearest(rows, dims, step, count):
    kept = [(i, np.array(v, float)) for i, v, *_ in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    whole = np.array([v for _, v in kept])
    for i, v in kept:
        if i % step == 0:
            scores = (whole * v).sum(axis=1)
            yield i, sorted((-s, j) for (j, _), s in zip(kept, scores.tolist(), strict=True) if j != i)[:count]


@pytest.mark.parametrize(("rows", "count"), [(9, 20), (3000, 20)])
def test_nearest_vectors_find_what_a_full_search_finds(spark, monkeypatch, rows, count):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    made = _vectors(16, rows)
    found = nearest_vectors(spark.createDataFrame(made, VECTORS).repartition(3), F.col("vec_id") % 7 == 0, count=count)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r["query_id"], [])) + 1
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    want = dict(_nearest(made, 16, 7, count))
    assert got.keys() == want.keys()
    assert all(x == sorted(x) and len(x) == len(want[i]) for i, x in got.items())
    assert sum(len(set(x) & set(want[i])) for i, x in got.items()) >= 0.95 * sum(map(len, want.values()))
    copies = [i for i in want if want[i][0][0] == want[i][-1][0]]
    assert all(got[i] == want[i] for i in copies)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    assert cluster_vectors(vectors).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert cluster_vectors(vectors).count() == nearest_vectors(vectors, F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame(_vectors(8, 5), VECTORS), F.lit(False)).count() == 0
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
