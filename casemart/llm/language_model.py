"""Score texts by prediction by partial matching (PPM) with a model learned from the corpus.

The model holds all byte contexts of up to five bytes. In each context,
symbols seen there share the probability by their counts; the rest, sized by
how many different symbols the context has had, is left to the next shorter
context, where the symbols of the longer one are excluded. Since the model
doesn't change while it scores, those chains are worked out once for every
context and symbol that the texts have, and a text's code length is a sum of
table entries. All tasks get the entries of frequent contexts; the others
meet their texts in a join, so the model may be larger than any memory.

A unigram model of words is the base line to compare with. Counts of frequent
words go to all tasks; rare words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.text import LOWER, NEWLINE, Block, blocks, map_blocks, range_hashes, words

ORDER = 5
_GRAM_BITS = 8 * (ORDER + 1)
#: Slots for the contexts, each with a symbol, whose scores every task gets: a shortcut that changes no score.
_SLOT_BITS = 22
#: Words whose counts every task gets.
FREQUENT_WORDS = 1 << 17
BORDER = 0  # before and after each text; within a text, byte 0 counts as byte 1 in contexts
_TEXT_BYTES = np.maximum(np.arange(256, dtype=np.uint8), 1)


def _symbols(block: Block) -> np.ndarray:
    """The block's bytes with text bytes 0 as 1."""
    data = _TEXT_BYTES[block.data]
    data[np.append(block.starts - 1, len(data) - 1)] = BORDER
    return data


def _contexts(symbols: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols before each place in one number; before a text there are only borders."""
    packed, inside = np.zeros(len(symbols), np.int64), np.ones(len(symbols), bool)
    for k in range(1, order + 1):
        before = np.full(len(symbols), BORDER, np.uint8)
        before[k:] = symbols[:-k]
        before[~inside] = BORDER
        inside &= before != BORDER
        wide = before.astype(np.int64)
        wide <<= 8 * (k - 1)
        packed |= wide
    return packed


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Each symbol with the context of full length before it."""
    grams = _contexts(symbols, ORDER)
    grams <<= 8
    grams |= symbols
    return grams


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    first = np.flatnonzero(np.diff(joined[order], prepend=-1))
    return joined[order][first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, np.int64)


def context_counts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """How often each symbol follows each context of full length, packed into one number: in all texts, and in those to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for block in blocks(batch, text, BORDER):
                symbols = _symbols(block)
                learned = np.repeat(block.column("learned").to_numpy(zero_copy_only=False), block.ends - block.starts + 1)
                own, n = np.unique(_grams(symbols)[1:] | learned.astype(np.int64) << _GRAM_BITS, return_counts=True)
                keys.append(own)
                counts.append(n)
                if sum(map(len, keys[1:])) > max(1 << 20, len(keys[0])):
                    keys, counts = ([x] for x in _tally(keys, counts))
        keys, counts = _tally(keys, counts)
        for low in range(0, len(keys), 1 << 16):
            part = slice(low, low + (1 << 16))
            own, n = keys[part], counts[part]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own & ((1 << _GRAM_BITS) - 1)), pa.array(n), pa.array(np.where(own >> _GRAM_BITS, n, 0))], ["gram", "n", "learned"])

    marked = docs.select(text, F.coalesce(training, F.lit(False)).alias("learned"))
    return marked.mapInArrow(run, "gram long, n long, learned long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def _lengthen(grams: np.ndarray, learned: np.ndarray, shares: np.ndarray, orders: range) -> np.ndarray:
    """Probability of each gram's symbol after contexts of growing length, from that after the next shorter context.

    All grams that end in the same context of the first length must be there.
    """
    for order in orders:
        own, first, gram = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_index=True, return_inverse=True)
        counts, shorter = np.bincount(gram, learned, len(own)), shares[first]
        _, context = np.unique(own >> 8, return_inverse=True)
        seen = counts > 0
        kinds = np.bincount(context, seen)[context]
        all = np.bincount(context, counts)[context] + kinds
        left = np.maximum(1 - np.bincount(context, np.where(seen, shorter, 0))[context], 1e-30)
        longer = np.where(seen, counts, kinds * shorter / left) / np.maximum(all, 1)
        shares = np.where(all > 0, longer, shorter)[gram]
    return shares


def _slots(grams: np.ndarray) -> np.ndarray:
    hashed = grams.astype(np.uint64)
    hashed *= np.uint64(0x9E3779B97F4A7C15)
    hashed >>= np.uint64(64 - _SLOT_BITS)
    return hashed.view(np.int64)


def context_scores(counted: DataFrame) -> DataFrame:
    """log10 probability of the last symbol of every gram in ``counted``, under the contexts of all lengths.

    Contexts of up to two bytes are worked out at once; there are at most
    2^24 of them with their symbols. Longer ones are dealt out by their last
    three bytes, so that each task has all it needs to know about its own.
    """
    ends = F.col("gram").bitwiseAND(F.lit((1 << 24) - 1))
    short = counted.groupBy(ends.alias("gram")).agg(F.sum("learned").alias("learned")).toArrow().sort_by("gram")
    known, learned = (short.column(c).to_numpy() for c in ("gram", "learned"))
    shared = counted.sparkSession.sparkContext.broadcast((known, _lengthen(known, learned, np.full(len(known), 1 / 256), range(3))))

    def score(grams: np.ndarray, n: np.ndarray, learned: np.ndarray) -> pa.RecordBatch:
        known, shares = shared.value
        shares = _lengthen(grams, learned, shares[np.searchsorted(known, grams & ((1 << 24) - 1))], range(3, ORDER + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(grams), pa.array(n), pa.array(_slots(grams)), pa.array(np.log10(shares).astype(np.float32))], ["gram", "n", "slot", "log"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            waiting.append(np.stack([batch.column(k).to_numpy() for k in range(3)]))
            size += batch.num_rows
            if size >= 1 << 18:
                rows = np.concatenate(waiting, axis=1)
                groups = rows[0] >> 8 & 0xFFFFFF
                cut = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if cut:
                    yield score(*rows[:, :cut])
                waiting, size = [rows[:, cut:]], 0
        if waiting:
            yield score(*np.concatenate(waiting, axis=1))

    group = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFFFF))
    dealt = counted.select("gram", "n", "learned").repartition(group).sortWithinPartitions(group)
    return dealt.mapInArrow(run, "gram long, n long, slot long, log float")


def frequent_scores(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A table of grams and one of their scores, by slot; where grams meet, the most frequent one has the slot."""
    best = scores.groupBy("slot").agg(F.max(F.struct("n", "gram", "log")).alias("best")).select("slot", "best.gram", "best.log").toArrow()
    grams, logs = np.full(1 << _SLOT_BITS, -1, np.int64), np.zeros(1 << _SLOT_BITS, np.float32)
    slots = best.column("slot").to_numpy()
    grams[slots], logs[slots] = best.column("gram").to_numpy(), best.column("log").to_numpy()
    return grams, logs


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count every lower-case word, by its hash."""

    def work(block: Block) -> pa.RecordBatch:
        found, hashes = _hashed_words(block)
        own, n = np.unique(hashes, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], ["word", "n"])

    return map_blocks(docs, work, "word long, n long", (text,), text, BORDER).groupBy("word").agg(F.sum("n").alias("n"))


def _hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    lowered = LOWER[block.data]
    lowered[np.append(block.starts - 1, len(lowered) - 1)] = NEWLINE
    found = words(block, data=lowered)
    return found, range_hashes(lowered, found.starts, found.ends)


def score_texts(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all whole texts by both models, learned from the rows where ``training`` holds.

    A text's tokens are its lower-case words and one end. ``base_score`` sums
    log10 of each token's smoothed share of all training tokens; ``score`` is
    the log10 probability of the text's bytes and its end under the contexts.
    Null texts count as empty: one token, the end. Ids should be unique; rows
    that share one are added up as parts of one document.
    """
    learned = docs.where(training)
    scores = stored(context_scores(stored(context_counts(docs, training, text), "contexts")), "context_scores")
    counted = stored(word_counts(learned, text), "words")
    size, distinct = counted.agg(F.sum("n"), F.count(F.lit(1))).first()
    texts = learned.count()
    size, distinct = (size or 0) + texts, distinct + (texts > 0)
    frequent = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    known, often = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((*frequent_scores(scores), known, np.log10(often + 1.0)))
    kind = docs.schema[id].dataType.simpleString()

    def work(block: Block) -> pa.RecordBatch:
        """A row for each document with what is known here, and one for each rare word and each rare context in it."""
        table, table_logs, known, logs = shared.value
        found, hashes = _hashed_words(block)
        hashes, documents, n = hashes.view(np.int64), found.documents, len(block)
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        here = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        sums = np.bincount(documents[here], logs[at[here]], minlength=n)
        rare = np.flatnonzero(~here) if len(known) == FREQUENT_WORDS else np.zeros(0, np.int64)
        grams = _grams(_symbols(block))[1:]
        slots = _slots(grams)
        missed = np.flatnonzero(table[slots] != grams)
        scores = table_logs[slots]
        scores[missed] = 0
        scores = np.add.reduceat(scores, block.starts - 1, dtype=np.float64)
        owners = np.searchsorted(block.starts, missed + 1, "right") - 1
        order = np.lexsort((grams[missed], owners))
        owners, missed = owners[order], grams[missed[order]]
        first = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(missed, prepend=-1) != 0))
        times = np.diff(first, append=len(missed))
        names, empty = block.column(id), pa.nulls
        of_words, of_grams = len(rare), len(first)
        column = lambda a, b, c, kind: pa.concat_arrays([empty(x, kind) if isinstance(x, int) else pa.array(x, kind) for x in (a, b, c)])
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays([names, names.take(pa.array(documents[rare])), names.take(pa.array(owners[first]))]),
            column(n, hashes[rare], of_grams, pa.int64()),
            column(n, of_words, missed[first], pa.int64()),
            column(n, of_words, times, pa.int64()),
            column(found.counts + 1, of_words, of_grams, pa.int64()),
            column(np.bincount(documents[here], minlength=n), of_words, of_grams, pa.int64()),
            column(sums, of_words, of_grams, pa.float64()),
            column(scores, of_words, of_grams, pa.float64()),
        ], ["doc_id", "word", "gram", "times", "n_tokens", "n_known", "logs", "score"])

    columns = f"doc_id {kind}, word long, gram long, times long, n_tokens long, n_known long, logs double, score double"
    rows = map_blocks(docs, work, columns, (id, text), text, BORDER)
    rows = stored(rows, "scored")
    rare = rows.where("word is not null").select("doc_id", "word").join(counted, "word")
    rare = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    met = rows.where("gram is not null").select("doc_id", "gram", "times").join(scores.select("gram", "log"), "gram")
    met = met.groupBy("doc_id").agg(F.sum(F.col("times") * F.col("log").cast("double")).alias("score"))
    ready = rows.where("n_tokens is not null").select("doc_id", "n_tokens", "n_known", "logs", "score")
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    sums = ready.unionByName(rare.select("doc_id", none.alias("n_tokens"), "n_known", "logs", nothing.alias("score")))
    sums = sums.unionByName(met.select("doc_id", none.alias("n_tokens"), none.alias("n_known"), nothing.alias("logs"), "score"))
    sums = sums.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "score")))
    ends = F.lit(int(texts > 0))
    return sums.select(
        "doc_id", "n_tokens", (F.col("n_known") + ends).alias("n_known"), F.lit(size).cast("long").alias("train_tokens"),
        (F.col("logs") + F.lit(float(np.log10(texts + 1))) - F.col("n_tokens") * F.lit(float(np.log10(size + distinct + 1)))).alias("base_score"),
        "score")
