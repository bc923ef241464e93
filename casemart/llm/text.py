"""Whole texts as numpy arrays inside a task: blocks of documents, words and hashes.

Arrow hands a task its documents in batches. A batch is cut into blocks of
about ``BLOCK_BYTES`` so that the arrays made from it stay small whatever the
batch holds; one longer text is a block of its own. Words, lines and windows
of words are then ranges of one byte array, and the hashes of all of them
come from a single running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 21
NEWLINE = 10

#: Bytes of a word: all but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[32, *range(9, 14)]] = False

#: Each byte, with A to Z as a to z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used alone."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, kept between calls for usual sizes."""
    if "up" not in _powers or len(_powers["up"]) < size:
        n = max(size, BLOCK_BYTES + 1024)
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(n, base & _MASK, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if n > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers["up"], _powers["down"] = tables
    return _powers["up"], _powers["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for every range; equal content gives equal hashes.

    ``values`` holds bytes or the hashes of smaller units.
    """
    up, down = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(_BYTE_CODES[values] if values.dtype == np.uint8 else values, up[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some documents as one byte array: a separator, a text, a separator, a text ... a separator."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.ends] - sums[self.starts]


@dataclass
class Words:
    """Words of a block by byte position; those of document i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(batch: pa.RecordBatch, column: str = "text", separator: int = NEWLINE, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch into blocks of about ``size`` bytes; a null text counts as empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, len(texts), low + size // 64)
        own = offsets[low : high + 1] - offsets[low]
        starts = own[:-1] + np.arange(1, high - low + 1)
        ends = own[1:] + np.arange(1, high - low + 1)
        joined = np.full(own[-1] + high - low + 1, separator, np.uint8)
        for a, b, c in zip(starts.tolist(), ends.tolist(), offsets[low:high].tolist(), strict=True):
            joined[a:b] = data[c : c + b - a]
        yield Block(batch.slice(low, high - low), joined, starts, ends)
        low = high


def words(block: Block, word_bytes: np.ndarray = WORD_BYTES, data: np.ndarray | None = None) -> Words:
    """Runs of word bytes. The separator must not be a word byte."""
    inside = word_bytes[block.data if data is None else data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first = np.append(np.searchsorted(starts, block.starts), len(starts))
    return Words(starts, ends, first)


def windows(found: Words, size: int) -> np.ndarray:
    """Index of the first word of every run of ``size`` words that lies within one text."""
    last = np.repeat(found.first[1:], found.counts)
    at = np.arange(len(found.starts))
    return at[at + size <= last]


def map_blocks(
    docs: DataFrame,
    work: Callable[[Block], pa.RecordBatch | None],
    schema: str,
    columns: tuple[str, ...] = ("doc_id", "text"),
    text: str = "text",
    separator: int = NEWLINE,
) -> DataFrame:
    """Apply ``work`` to every block of ``docs`` within its task, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text, separator):
                made = work(block)
                if made is not None:
                    yield made
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    return docs.select(*columns).mapInArrow(run, schema)


def within_documents(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of the same document."""
    return mix(keys + documents.astype(np.uint64) * np.uint64(_MULTIPLIER))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


@dataclass
class Lines:
    """Lines of a block's texts, without their line feeds."""

    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray


def lines(block: Block) -> Lines:
    """Split texts at line feeds; the block's separator must be a line feed."""
    feeds = np.flatnonzero(block.data == NEWLINE)
    starts = feeds[:-1] + 1
    return Lines(starts, feeds[1:], np.searchsorted(block.starts, starts, "right") - 1)
