"""Groups of near-copies: MinHash with banding, checks on signatures and full sets, connected components.

Two texts are linked if their sets of five-word shingles overlap by three
quarters or more. Texts with equal sets are one text from the start. Minima
of many universal hashes stand for a set; texts that agree in a band of
minima meet in a bucket. Within a bucket nobody is compared with everybody:
all members are compared with one pivot, links become components, and only
buckets that still hold several components go on, with other pivots. What
the pivots leave apart is then compared across components, so that no link
is missed and none inside a component is looked for.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.components import connected_components
from casemart.llm.storage import stored
from casemart.llm.text import LOWER, Block, map_blocks, mix, range_hashes, windows, within_documents, words

SHINGLE = 5
BANDS, ROWS = 32, 4
PIVOT_ROUNDS = 2
#: The share of equal minima may fall below the similarity by this much, over three standard deviations.
MARGIN = 0.13
BLOCK_ROWS = 1024
BAND_BITS = 5
#: Size of the bitmap of documents whose full sets are wanted.
MARK_BITS = 1 << 26

_seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_seeds[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_seeds[1::2] >> np.uint64(32)).astype(np.uint32)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents, one after the other, and where each begins."""
    lowered = LOWER[block.data]
    found = words(block)
    hashes = range_hashes(lowered, found.starts, found.ends)
    at = windows(found, SHINGLE)
    short = np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE))
    lows = np.concatenate([at, found.first[short]])
    highs = np.concatenate([at + SHINGLE, found.first[short + 1]])
    values, documents = range_hashes(hashes, lows, highs), np.concatenate([found.documents[at], short])
    order = np.argsort(values)
    order = order[np.argsort(documents[order], kind="stable")]
    values, documents = values[order], documents[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (documents[1:] != documents[:-1])
    values, documents = values[new], documents[new]
    return values, np.searchsorted(documents, np.arange(len(block) + 1))


def signatures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size, digest and minima of each document's set of shingles."""

    def work(block: Block) -> pa.RecordBatch:
        values, first = _shingles(block)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        folded = (values >> np.uint64(32)).astype(np.uint32)
        minima = np.zeros((len(block), BANDS * ROWS), np.uint32)
        for k in range(BANDS * ROWS if len(full) else 0):
            minima[full, k] = np.minimum.reduceat(folded * _FACTORS[k] + _SHIFTS[k], first[full])
        digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [block.column(id), pa.array(sizes.astype(np.int64)), pa.array(digests, pa.binary()),
             pa.array([m.tobytes() for m in minima], pa.binary())],
            ["doc_id", "n_shingles", "digest", "minima"])

    kind = docs.schema[id].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {kind}, n_shingles long, digest binary, minima binary", (id, text), text)


def _bands(texts: DataFrame) -> DataFrame:
    """A row for each text and band, keyed by the band's number and a hash of its minima."""

    def run(batches):
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(numbers, minima.shape[:2])
            for k in range(ROWS):
                keys = mix(keys ^ minima[:, :, k])
            keys = keys >> np.uint64(BAND_BITS) | numbers << np.uint64(64 - BAND_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["bucket", "id"])

    return texts.select("id", "minima").mapInArrow(run, f"bucket long, id {texts.schema['id'].dataType.simpleString()}")


def _shingle_sets(docs: DataFrame, ids: DataFrame, id: str, text: str) -> DataFrame:
    """Shingles of the documents that ``ids`` lists, and of a few others.

    A bitmap of fixed size says which ids may be listed, so texts are read
    where they lie instead of being moved to a join.
    """
    mark = lambda c: F.pmod(F.xxhash64(c), F.lit(MARK_BITS))
    # Spark counts the places of a bitmap from one.
    listed = ids.select((mark("id") + 1).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")).collect()
    bitmap = np.zeros((MARK_BITS // 32768 + 2, 4096), np.uint8)
    for row in listed:
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    kind = docs.schema[id].dataType.simpleString()

    def work(block: Block) -> pa.RecordBatch:
        marks = block.column("mark").to_numpy()
        wanted = np.flatnonzero(shared.value[marks // 32768 + 1, marks % 32768 // 8] >> (marks % 8).astype(np.uint8) & 1)
        values, first = _shingles(block)
        cut = [values[first[i] : first[i + 1]].tobytes() for i in wanted.tolist()]
        return pa.RecordBatch.from_arrays([block.column("id").take(pa.array(wanted)), pa.array(cut, pa.binary())], ["id", "shingles"])

    marked = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), mark(id).alias("mark"))
    return map_blocks(marked, work, f"id {kind}, shingles binary", ("id", "text", "mark"))


def _minima(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def _likely(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs whose sizes and minima allow an overlap of ``least``."""
    one, two = (texts.select(F.col("id").alias(n), F.col("minima").alias(f"{n}_minima"), F.col("n_shingles").alias(f"{n}_size")) for n in ("one", "two"))
    kind = texts.schema["id"].dataType.simpleString()

    def agree(batches):
        for batch in batches:
            same = (_minima(batch.column(2)) == _minima(batch.column(3))).mean(axis=1)
            yield batch.select([0, 1]).filter(pa.array(same >= least - MARGIN))

    sized = pairs.join(one, "one").join(two, "two").where(
        F.least("one_size", "two_size") >= least * F.greatest("one_size", "two_size"))
    return sized.select("one", "two", "one_minima", "two_minima").mapInArrow(agree, f"one {kind}, two {kind}")


def _overlap(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two sorted sets share ``least`` of their union or more."""
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return common >= least * (len(a) + len(b) - common)


def _linked(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs whose full sets overlap by ``least`` or more, as links."""
    kind = sets.schema["id"].dataType.simpleString()

    def overlap(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                keep.append(_overlap(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), least))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0)], ["node", "low"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("one", "one_set"), "one").join(sets.toDF("two", "two_set"), "two")
    return both.select("one", "two", "one_set", "two_set").mapInArrow(overlap, f"node {kind}, low {kind}")


def _across_components(open: DataFrame, texts: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links between different components of a bucket, found block by block.

    ``open`` has bucket, id and part. Members outside a bucket's first component
    meet all its members; both sides are dealt into blocks of about
    ``BLOCK_ROWS``, so a large bucket is many small tasks. Pairs never become
    rows: full sets are compared where the blocks meet, only for pairs that agree in
    enough minima, only in the first band they share, and only until a member
    is linked to a component.
    """
    sizes = open.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    others = sizes.groupBy("bucket").agg(
        F.min("part").alias("main"), F.ceil(F.sum("n") / BLOCK_ROWS).alias("all_blocks"),
        F.ceil((F.sum("n") - F.min_by("n", "part")) / BLOCK_ROWS).alias("blocks"))
    rows = open.join(stored(others, "bucket_sizes"), "bucket").join(texts.select("id", "minima"), "id").join(sets, "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (F.col(n) - 1).cast("int")))
    columns = ["id", "part", "minima", "shingles"]
    outside = rows.where("part != main").select("bucket", block("blocks").alias("row"), every("all_blocks").alias("column"), F.lit(True).alias("outside"), *columns)
    inside = rows.select("bucket", every("blocks").alias("row"), block("all_blocks").alias("column"), F.lit(False).alias("outside"), *columns)
    keys = ["bucket", "row", "column"]
    kind = texts.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        parts, minima = group.column("part").to_numpy(), _minima(group.column("minima"))
        outside = group.column("outside").to_numpy()
        band = (np.frombuffer(np.int64(group.column("bucket")[0].as_py()).tobytes(), np.uint64)[0] >> np.uint64(64 - BAND_BITS)).astype(int)
        full = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles").combine_chunks()]
        all, one, two = np.flatnonzero(~outside), [], []
        for i in np.flatnonzero(outside).tolist():
            near = all[parts[all] < parts[i]]
            same = minima[near] == minima[i]
            shared = same.reshape(len(near), BANDS, ROWS).all(axis=2)
            fits = (same.mean(axis=1) >= least - MARGIN) & (shared.argmax(axis=1) == band)
            linked = set()
            for k in near[fits].tolist():
                if parts[k] not in linked and _overlap(full[i], full[k], least):
                    linked.add(parts[k])
                    one.append(i)
                    two.append(k)
        ids = group.column("id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(one, pa.int64())), "b": ids.take(pa.array(two, pa.int64()))})

    def run(batches):
        """Groups are sorted and may go on in the next batch."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            ends = _group_ends(table, keys)
            for low, high in zip([0, *ends[:-2]], ends[:-1]):
                yield from compare(table.slice(low, high - low)).to_batches()
            rest = table.slice(ends[-2] if len(ends) > 1 else 0)
        if rest is not None and len(rest):
            yield from compare(rest).to_batches()

    dealt = outside.union(inside).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, f"a {kind}, b {kind}")


def _group_ends(table: pa.Table, keys: list[str]) -> list[int]:
    """Where each run of equal keys ends."""
    changes = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changes |= values[1:] != values[:-1]
    return [*(np.flatnonzero(changes) + 1).tolist(), len(table)]


def near_duplicates(docs: DataFrame, least: float = 0.75, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Component of each document, and whether it is the one that stays.

    Words are compared in lower case (A to Z). A text of fewer than five words
    has its whole word sequence as its only shingle; null texts and texts
    without words have none and stay alone. Of each component the document
    with the smallest id stays. Ids should be unique: rows that share one
    are taken as the same document, with the text of either.
    """
    signed = stored(signatures(docs, id, text), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    texts = stored(
        signed.join(classes, F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "texts")
    bands = _bands(texts)
    shared = stored(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "buckets")
    members = stored(bands.join(shared, "bucket"), "members")
    sets = stored(_shingle_sets(docs, members, id, text), "shingles")
    links, parts = None, None
    for turn in range(PIVOT_ROUNDS + 1):
        labelled = members.withColumn("part", F.col("id"))
        if parts is not None:
            labelled = members.join(parts, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("low", "id").alias("part"))
        pivots = labelled.groupBy("bucket").agg(
            F.min_by(F.struct("id", "part"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("pivot"),
            F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        open = labelled.join(stored(pivots.select("bucket", "pivot"), "pivots"), "bucket")
        if turn < PIVOT_ROUNDS:
            pairs = open.where("part != pivot.part").select(
                F.least("id", "pivot.id").alias("one"), F.greatest("id", "pivot.id").alias("two")).distinct()
            found = _linked(stored(_likely(stored(pairs, "pairs"), texts, least), "likely_pairs"), sets, least)
        else:
            found = _across_components(stored(open.select("bucket", "id", "part"), "open"), texts, sets, least)
            found = found.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        links = stored(found if links is None else links.union(found), "links")
        parts = connected_components(links)
    grouped = signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    grouped = grouped.join(parts, F.col("first") == F.col("node"), "left")
    component = F.coalesce("low", "first", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
