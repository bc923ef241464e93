"""Find and remove benchmark text in documents with a suffix automaton.

The automaton holds every run of words of every benchmark item. A document's
words stream through it; at each word it knows how many of the last words
occur together in some item. Ten or more, or all words of a shorter item,
mark those words as taken from the benchmark. Words that no item has send the
automaton back to its start, so only stretches of known words are streamed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.text import LOWER, Block, Words, map_blocks, range_hashes, words

WINDOW = 10
#: Bytes of benchmark text that one automaton holds; it is sent to every task and takes about 110 times as much memory.
PART_BYTES = 2 << 20

#: Bytes of a normalised word: digits, lower-case letters and all beyond ASCII.
PLAIN_WORD_BYTES = np.zeros(256, bool)
PLAIN_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class BenchmarkAutomaton:
    """Generalised suffix automaton over the words of all items."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, own in items:
            last = 0
            for word in own:
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = defaultdict(set)  # items by the state of a window
        self.whole: dict[int, dict[int, set[str]]] = {}  # short items by state and length
        for name, own in items:
            state = 0
            for i, word in enumerate(own):
                state = self.next[state][word]
                if i + 1 >= window:
                    state = self.shortened(state)
                    self.owners[state].add(name)
            if 0 < len(own) < window:
                self.whole.setdefault(state, {}).setdefault(len(own), set()).add(name)
        self.shortest = min([window, *(len(own) for _, own in items if own)])
        self.above = [-1] * len(self.next)  # nearest ancestor that holds a short item
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            parent = self.link[state]
            self.above[state] = parent if parent in self.whole else self.above[parent]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            there = self.next[at][word]
            self.link[new] = there if self.length[there] == self.length[at] + 1 else self._split(at, word, there)
        return new

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, there: int) -> int:
        """Give the shorter contexts of a state a state of their own."""
        copy = self._add(dict(self.next[there]), self.length[at] + 1, self.link[there])
        self.link[there] = copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def shortened(self, state: int) -> int:
        """The state of the last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def search(self, stream: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words found in items, and those items' names."""
        state = matched = 0
        ranges, found = [], set()
        for i, word in enumerate(stream):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= self.window:
                ranges.append((i + 1 - matched, i + 1))
                found |= self.owners[self.shortened(state)]
            at = state
            while at > 0:
                for size, names in self.whole.get(at, {}).items():
                    if size <= matched:
                        ranges.append((i + 1 - size, i + 1))
                        found |= names
                at = self.above[at]
        return ranges, found


def _word_hashes(block: Block) -> tuple[Words, np.ndarray]:
    lowered = LOWER[block.data]
    found = words(block, PLAIN_WORD_BYTES, lowered)
    return found, range_hashes(lowered, found.starts, found.ends)


class BenchmarkSearch:
    """The automaton with its vocabulary, as sent to the tasks."""

    def __init__(self, items: list[tuple[str, str]]):
        from casemart.llm.text import blocks

        hashes, names = [], []
        if items:
            batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.large_string())], ["text"])
            for block in blocks(batch):
                found, own = _word_hashes(block)
                hashes += np.split(own, found.first[1:-1])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        names = [name for name, _ in items]
        self.automaton = BenchmarkAutomaton(
            [(n, np.searchsorted(self.vocabulary, h).tolist()) for n, h in zip(names, hashes, strict=True)])

    def __call__(self, block: Block) -> tuple[Words, np.ndarray, list[set[str]]]:
        """Words of the block, which of them are hit, and the items found in each text."""
        found, hashes = _word_hashes(block)
        hit, items = np.zeros(len(hashes), bool), [set() for _ in range(len(block))]
        if not len(self.vocabulary) or not len(hashes):
            return found, hit, items
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        documents = found.documents
        # Stretches of known words end at unknown ones and between documents.
        ends = np.flatnonzero(~known | np.append(documents[1:] != documents[:-1], True)) + 1
        starts = np.append(0, ends[:-1])
        stops = ends - ~known[ends - 1]
        for a, b in zip(*(x[stops - starts >= self.automaton.shortest].tolist() for x in (starts, stops)), strict=True):
            ranges, names = self.automaton.search(at[a:b].tolist())
            for low, high in ranges:
                hit[a + low : a + high] = True
            items[documents[a]] |= names
        return found, hit, items


class Searched:
    """Documents searched for all parts of a benchmark but the last, and the automaton of that one.

    Items are dealt over as many parts as keep an automaton small. Each part
    but the last takes a pass of its own over the documents, which notes in two
    more columns the words hit and the items found.
    """

    def __init__(self, docs: DataFrame, benchmark: DataFrame, text: str):
        self.columns = list(docs.columns)
        self.notes = ["hit_words", "found_items"]
        while set(map(str.lower, self.columns)) & set(self.notes):
            self.notes = [f"{name}_" for name in self.notes]
        size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(1, -(-size // PART_BYTES))
        part = F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(parts))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
        for k in range(parts):
            rows = benchmark.where((part == k) & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct().collect()
            self.search = docs.sparkSession.sparkContext.broadcast(BenchmarkSearch(sorted((r[0] or "", r[1]) for r in rows)))
            if k < parts - 1:
                noted = f"{schema}, {self.notes[0]} binary, {self.notes[1]} array<string>"
                docs = stored(map_blocks(docs, self._pass(), noted, tuple(docs.columns), text), "searched")
        self.docs = docs

    def _pass(self):
        search, notes, count = self.search, self.notes, len(self.columns)

        def work(block: Block) -> pa.RecordBatch:
            found, hit, items = all_hits(search.value, block, notes)
            bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
            return pa.RecordBatch.from_arrays(
                [*block.rows.columns[:count], pa.array(bits, pa.binary()), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                [*block.rows.schema.names[:count], *notes])

        return work


def all_hits(search: BenchmarkSearch, block: Block, notes: list[str]) -> tuple[Words, np.ndarray, list[set[str]]]:
    """What ``search`` finds in a block, with what earlier passes have noted."""
    found, hit, items = search(block)
    if notes[0] in block.rows.schema.names:
        bits, names = (block.column(name).to_pylist() for name in notes)
        for i in np.flatnonzero([bool(x) for x in names]).tolist():
            a, b = found.first[i], found.first[i + 1]
            hit[a:b] |= np.unpackbits(np.frombuffer(bits[i], np.uint8), count=b - a).astype(bool)
            items[i] |= set(names[i])
    return found, hit, items


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its words, the words hit, and the benchmark items found.

    ``items_sha256`` is the digest of the items' ids, sorted as strings and
    joined by commas. Null and empty texts have no words and no hits, and so
    have items without words. Repeated rows are searched each. A large
    benchmark is searched in parts.
    """
    searched = Searched(docs.select(id, text), benchmark, text)
    search, notes = searched.search, searched.notes

    def work(block: Block) -> pa.RecordBatch:
        found, hit, items = all_hits(search.value, block, notes)
        hits = np.bincount(found.documents[hit], minlength=len(block))
        digests = [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items]
        return pa.RecordBatch.from_arrays(
            [block.column(id), pa.array(found.counts), pa.array(hits), pa.array([len(x) for x in items], pa.int64()),
             pa.array(digests, pa.string()), pa.array(hits > 0)],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = docs.schema[id].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return map_blocks(searched.docs, work, schema, tuple(searched.docs.columns), text)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5, text: str = "text") -> DataFrame:
    """Documents without the passages found in the benchmark.

    A hit passage goes from its first to its last word. Documents with more
    than ``max_coverage`` of their words hit are dropped. All other columns and
    all documents without a hit stay as they are, null texts too.
    """
    searched = Searched(docs, benchmark, text)
    search, notes, place, count = searched.search, searched.notes, docs.columns.index(text), len(docs.columns)

    def work(block: Block) -> pa.RecordBatch:
        found, hit, _ = all_hits(search.value, block, notes)
        hits = np.bincount(found.documents[hit], minlength=len(block))
        texts = block.rows.column(place)
        if hits.any():
            new = texts.to_pylist()
            for i in np.flatnonzero(hits).tolist():
                own = hit[found.first[i] : found.first[i + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))) + found.first[i]
                kept, at = [], block.starts[i]
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                    kept.append(block.data[at : found.starts[a]])
                    at = found.ends[b - 1]
                new[i] = np.concatenate([*kept, block.data[at : block.ends[i]]]).tobytes().decode("utf-8", "replace")
            texts = pa.array(new, texts.type)
        rows = pa.RecordBatch.from_arrays(
            [texts if k == place else c for k, c in enumerate(block.rows.columns[:count])], block.rows.schema.names[:count])
        return rows.filter(pa.array(hits <= max_coverage * found.counts))

    return map_blocks(searched.docs, work, docs.schema, tuple(searched.docs.columns), text)
