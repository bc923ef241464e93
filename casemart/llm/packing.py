"""Pack tokenized documents into training sequences of fixed length.

Overlong documents are first cut into full windows. What remains is placed by
best fit, longest first: a segment tree over the remaining capacities finds
the open window that a piece fills best. At the end, pieces of the emptiest
windows are cut to fill the gaps of the others, so that a pack of documents
leaves at most one window with room. Packs hold a bounded number of tokens
and are made where the documents are read, without a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from casemart.llm.text import Block, blocks, range_hashes

WINDOW = 1024
END = 0
#: Tokens packed together; the memory of a task follows from it.
PACK_TOKENS = 1 << 22


#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts for a byte-level BPE vocabulary, encoding each distinct stretch once.

    Such a tokenizer never joins a blank to the letter before it. So texts are
    cut before single blanks that follow a visible character, and the ids of
    the stretches follow one another as those of the text.
    """

    def __init__(self, vocabulary: bytes, special: str = "<|endoftext|>"):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.special = special
        self.bpe = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={special: len(ranks)})
        self.widths = np.zeros(len(ranks) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.widths[-1] = len(special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the special token's name stands for the token."""
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id after it, and where each text begins."""
        data = block.data
        # A visible character: printing ASCII, or two bytes from U+00C0 on. Other ends may belong to a rare kind of blank.
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        begins = np.zeros(len(data), bool)
        begins[1:-1] = (data[1:-1] == 32) & visible[:-2] & (data[2:] > 32)
        begins[block.starts[block.ends > block.starts]] = True
        starts = np.flatnonzero(begins)
        owner = np.searchsorted(block.starts, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), block.ends[owner])
        _, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        # Most stretches go from a blank to a visible character: in a row, they are encoded as they would be alone.
        usual = (data[starts] == 32) & (data[starts + 1] > 32) & visible[ends - 1]
        lengths = (ends - starts)[usual]
        stops = np.cumsum(lengths)
        row = data[np.repeat(starts[usual] - stops + lengths, lengths) + np.arange(lengths.sum())]
        pieces = [self.encode(row.tobytes().decode("utf-8", "replace"))]
        bounds = np.append(0, np.searchsorted(np.cumsum(self.widths[pieces[0]]), stops) + 1)
        pieces += [self.encode(data[a:b].tobytes().decode("utf-8", "replace"))
                   for a, b in zip(starts[~usual].tolist(), ends[~usual].tolist(), strict=True)]
        pieces.append(np.array([END], np.uint32))
        sizes = np.zeros(len(starts) + 1, np.int64)
        sizes[:-1][usual] = np.diff(bounds)
        sizes[np.append(~usual, True)] = [len(p) for p in pieces[1:]]
        begins = np.zeros(len(starts) + 1, np.int64)
        begins[:-1][usual] = bounds[:-1]
        begins[np.append(~usual, True)] = np.cumsum([len(p) for p in pieces])[:-1]
        # The end id follows the last stretch of each text, or stands alone.
        order = np.argsort(np.concatenate([owner, np.arange(len(block))]), kind="stable")
        chosen = np.concatenate([which, np.full(len(block), len(starts))])[order]
        lengths = sizes[chosen]
        places = np.cumsum(lengths) - lengths
        ids = np.concatenate(pieces)[np.repeat(begins[chosen] - places, lengths) + np.arange(lengths.sum())]
        owners = np.concatenate([owner, np.arange(len(block))])[order]
        return ids, np.append(places[np.searchsorted(owners, np.arange(len(block)))], len(ids))


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)  # windows below each node
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += change
            at >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The window with the least room of ``size`` or more, and its room."""
        at = size + self.leaves
        if not self.tree[at]:
            while at > 1 and (at & 1 or not self.tree[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.tree[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def pack(lengths: list[int], size: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of pieces ``(document, start, length)``; every token lies in one piece."""
    windows, rest = [], []
    for document, length in enumerate(lengths):
        whole = length - length % size
        windows += [[(document, start, size)] for start in range(0, whole, size)]
        if length > whole:
            rest.append((length - whole, document, whole))
    filled, opened = len(windows), OpenWindows(size)
    for length, document, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        window, room = opened.take(length) or (len(windows), size)
        if window == len(windows):
            windows.append([])
        windows[window].append((document, start, length))
        opened.add(window, room - length)
    gaps = sorted((size - sum(x[2] for x in windows[w]), w) for w in range(filled, len(windows)))
    low, high = 0, len(gaps) - 1
    while low < high:
        room, window = gaps[low]
        giver = windows[gaps[high][1]]
        while room and giver:
            document, start, length = giver.pop()
            moved = min(room, length)
            windows[window].append((document, start + length - moved, moved))
            if length > moved:
                giver.append((document, start, length - moved))
            room -= moved
        gaps[low] = room, window
        low += not room
        high -= not giver
    return [w for w in windows if w]


_encoders: dict[bytes, Encoder] = {}


def pack_documents(docs: DataFrame, vocabulary_file: str, size: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` tokens.

    ``vocabulary_file`` has a byte-level BPE vocabulary as ranks: on each line a
    token in base64 and its id. Spark's driver reads it. The id after the last is that of the end-of-text token. Each document ends with id 0; a null text counts as empty and is only
    that id. ``ids`` has a piece's ids as little-endian 32-bit numbers,
    ``start`` how many ids its document has before it, and ``offset`` its
    place in the sequence. Repeated rows are packed each.
    """
    with open(os.fspath(vocabulary_file), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.value not in _encoders:
            _encoders.clear()
            _encoders[model.value] = Encoder(model.value)
        encode, numbers = _encoders[model.value], count(TaskContext.get().partitionId() << 32)
        names, texts, tokens = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            owners = pa.concat_arrays(names)
            rows = [(d, a, n, next_id, offset) for next_id, window in zip(numbers, pack([len(t) for t in texts], size))
                    for (d, a, n), offset in zip(window, np.cumsum([0, *(x[2] for x in window)]).tolist())]
            for low in range(0, len(rows), 4096):
                d, a, n, sequence, offset = (list(x) for x in zip(*rows[low : low + 4096], strict=True))
                ids = [texts[i][s : s + k].tobytes() for i, s, k in zip(d, a, n, strict=True)]
                columns = [owners.take(pa.array(d)), *(pa.array(x, pa.int64()) for x in (a, n, [len(texts[i]) for i in d], sequence, offset))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for block in blocks(batch, text):
                ids, begins = encode(block)
                names.append(block.column(id))
                texts += np.split(ids, begins[1:-1])
                tokens += len(ids)
                if tokens >= PACK_TOKENS:
                    yield from packed()
                    names, texts, tokens = [], [], 0
        if texts:
            yield from packed()

    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(id, text).mapInArrow(run, schema)
