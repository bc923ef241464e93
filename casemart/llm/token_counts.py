"""Token counts by a finite-state machine compiled from a BPE vocabulary.

A sentencepiece BPE model merges neighbouring pieces, best score first. Its
result can be read off from left to right: among the pieces that end at a
position, exactly one follows on the last piece of the text before it without
a merge across the border. What matters for the text to come is therefore
finite: the unfinished pieces that could still grow, and which pieces may
follow at the place where each of them begins. Those are the states. Each
transition (state, character) is annotated with the change in the number of
tokens, so a text's count is the sum along its path.

Transitions are compiled when first needed and kept for the life of the
Python worker. Chunks of text run side by side in numpy. A chunk maps the
state it is entered in to the state it is left in and a token count. Chunks
start over at word borders, where the state is known. Only overlong words are
several chunks, whose state maps are composed by a parallel prefix scan.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.llm.text import Block, map_blocks, mix, range_hashes

SPACE = 32
MARK = "▁"  # stands for a blank in the vocabulary
CHUNK_CHARACTERS = 48
#: Borders are told apart by what may follow them only if that is a short list.
FOLLOWERS = 40
#: Beyond so many transitions the machine starts anew, which bounds its memory.
MAX_TRANSITIONS = 4_000_000
_SHIFT = np.int64(6)
_STATE = np.int64((1 << 32) - 1)


class TokenCounter:
    """Transducer from characters to token counts for one vocabulary."""

    def __init__(self, scores: dict[str, float]):
        self.ranks = {piece: -score for piece, score in scores.items()}
        self.pieces = {p for p in self.ranks if self.merged(p) == [p]}
        self.longer = defaultdict(list)
        for piece in self.pieces:
            for k in range(1, len(piece)):
                self.longer[piece[:k]].append(piece)
        self.characters = {c for c in self.pieces if len(c) == 1}
        self.reset()

    def reset(self) -> None:
        """Forget all states and transitions."""
        self.borders: dict[tuple[str, str], bool] = {}
        self.classes: dict[tuple[str, str], tuple[str, ...]] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.size = 1 << 16
        self.keys = np.full(self.size, -1, np.int64)
        self.values = np.zeros(self.size, np.int64)
        self.filled = 0
        self.start = self.number([("", None, 0)])

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging step by step."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` can come right after the piece ``before``."""
        if before is None:
            return True
        key = before, piece
        if key not in self.borders:
            self.borders[key] = self.merged(before + piece) == [before, piece]
        return self.borders[key]

    def border(self, before: str | None, begun: str) -> object:
        """What tells ``before`` from other pieces for the growth of ``begun``; None if that can't grow."""
        if not begun:
            return before or ""
        longer = self.longer.get(begun)
        if not longer:
            return None
        if before is None or len(longer) > FOLLOWERS:
            return before or ""
        key = before, begun
        if key not in self.classes:
            self.classes[key] = tuple(p for p in longer if self.merged(before + p) == [before, p])
        return self.classes[key] or None

    def number(self, begun: list[tuple[str, str | None, int]]) -> int:
        """Number of a state. begun: unfinished piece, the piece before it, tokens there less tokens now."""
        told = [(x, self.border(x[1], x[0])) for x in begun]
        key = tuple((x[0], border, x[2]) for x, border in told if border is not None)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(tuple(x for x, border in told if border is not None))
        return self.numbers[key]

    def step(self, state: int, character: str) -> tuple[int, int]:
        """The next state, and how many tokens more the text has then."""
        if character not in self.characters:
            return self.start, len(character.encode("utf-8", "replace"))
        grown, last = [], None
        for begun, before, tokens in self.states[state]:
            piece = begun + character
            if last is None and piece in self.pieces and self.follows(before, piece):
                last = piece, tokens + 1
            grown.append((piece, before, tokens))
        piece, more = last
        return self.number([(p, b, t - more) for p, b, t in grown] + [("", piece, 0)]), more

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - (self.size.bit_length() - 1))).astype(np.int64)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 4 * (self.filled + len(keys)) > self.size:
            old = self.keys >= 0
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            while 4 * len(keys) > self.size:
                self.size *= 2
            self.keys, self.values, self.filled = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64), 0
        for key, value, slot in zip(keys.tolist(), values.tolist(), self._slot(keys).tolist(), strict=True):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % self.size
            self.keys[slot], self.values[slot] = key, value
        self.filled += len(keys)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The stored transitions, -1 where there is none yet."""
        slots = self._slot(keys)
        there = self.keys[slots]
        found = self.values[slots]
        off = np.flatnonzero(there != keys)
        while len(off):
            empty = there[off] < 0
            found[off[empty]] = -1
            off = off[~empty]
            slots[off] = (slots[off] + 1) % self.size
            there[off] = self.keys[slots[off]]
            found[off] = self.values[slots[off]]
            off = off[there[off] != keys[off]]
        return found

    def advance(self, states: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of many paths at once."""
        keys = (states << np.int64(21)) | characters
        packed = self._find(keys)
        missing = packed < 0
        if missing.any():
            new = np.unique(keys[missing])
            steps = [self.step(k >> 21, chr(k & 0x1FFFFF)) for k in new.tolist()]
            self._insert(new, np.array([(s << 6) | (n + 32) for s, n in steps], np.int64))
            packed = self._find(keys)
        return packed >> _SHIFT, (packed & np.int64(63)) - 32

    def run(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token count of each chunk, entered in the given state."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        states, counts = entry[order].copy(), np.zeros(len(order), np.int64)
        active = len(order) - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1 if len(order) else 1), "left")
        for k, n in enumerate(active.tolist()):
            states[:n], more = self.advance(states[:n], text[starts[:n] + k])
            counts[:n] += more
        exits, tokens = np.empty_like(states), np.empty_like(counts)
        exits[order], tokens[order] = states, counts
        return exits, tokens

    def state_maps(self, text: np.ndarray, low: np.ndarray, high: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted (chunk, entry state) in one number, and for each the exit state and token count.

        Chunk ``after[i]`` comes right behind ``before[i]`` somewhere; ``before``
        is sorted. A chunk's map has the start state and all states that the
        chunks before it can be left in.
        """
        new = (np.arange(len(low)) << 32) | self.start
        keys = exits = tokens = np.zeros(0, np.int64)
        while len(new):
            chunks = new >> 32
            left, n = self.run(text, low[chunks], high[chunks], new & _STATE)
            keys, exits, tokens = np.append(keys, new), np.append(exits, left), np.append(tokens, n)
            first, last = np.searchsorted(before, chunks), np.searchsorted(before, chunks, "right")
            times = last - first
            behind = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            new = np.setdiff1d((after[behind] << 32) | np.repeat(left, times), keys)
        order = np.argsort(keys)
        return keys[order], exits[order], tokens[order]

    def compose(self, text: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tokens of each chunk of overlong words; ``at`` is a chunk's number in its word.

        Equal chunks share a state map. Each entry of a chunk's map points to the
        entry of the next chunk's map that it leads to. Pointers are doubled, so
        that they span 1, 2, 4, ... chunks, and each chunk is reached from the
        start of its word by the spans that add up to its number.
        """
        _, sample, chunk = np.unique(range_hashes(mix(text), low, high), return_index=True, return_inverse=True)
        later = np.flatnonzero(at > 0)
        pairs = np.unique((chunk[later - 1] << 32) | chunk[later])
        keys, exits, tokens = self.state_maps(text, low[sample], high[sample], pairs >> 32, pairs & _STATE)
        first = np.searchsorted(keys >> 32, np.arange(len(sample) + 1))
        sizes = np.diff(first)[chunk]
        base = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(chunk)), sizes)
        entry = np.arange(len(owner)) + (first[chunk] - base)[owner]
        leads = np.arange(len(owner))
        goes_on = np.flatnonzero(np.append(at[1:] > 0, False)[owner])
        then = owner[goes_on] + 1
        leads[goes_on] = np.searchsorted(keys, (chunk[then] << 32) | exits[entry[goes_on]]) + (base - first[chunk])[then]
        word = np.arange(len(chunk)) - at
        reached = (np.searchsorted(keys, (chunk << 32) | self.start) + base - first[chunk])[word]
        for bit in range(int(at.max()).bit_length()):
            far = np.flatnonzero(at >> bit & 1)
            reached[far] = leads[reached[far]]
            leads = leads[leads]
        return tokens[entry[reached]]

    def count(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each text; ``text`` has code points, with a blank before each text."""
        if self.filled > MAX_TRANSITIONS:
            self.reset()
        blank = (text == SPACE) | (text == ord(MARK))
        head = np.zeros(len(text) + 1, bool)
        head[1:-1] = blank[1:] & ~blank[:-1]
        head[starts - 1] = True
        words = np.flatnonzero(head[:-1])
        lengths = np.diff(np.append(words, len(text)))
        lengths[np.searchsorted(words, starts[1:] - 1) - 1] = starts[1:] - 1 - words[np.searchsorted(words, starts[1:] - 1) - 1]
        parts = -(-lengths // CHUNK_CHARACTERS)
        first = np.cumsum(parts) - parts
        at = np.arange(parts.sum()) - np.repeat(first, parts)
        low = np.repeat(words, parts) + at * CHUNK_CHARACTERS
        high = np.minimum(low + CHUNK_CHARACTERS, np.repeat(words + lengths, parts))
        marked = text.astype(np.int64)
        marked[blank] = ord(MARK)
        tokens = np.zeros(len(low), np.int64)
        whole = np.repeat(parts == 1, parts)
        tokens[whole] = self.run(marked, low[whole], high[whole], np.full(whole.sum(), self.start))[1]
        if not whole.all():
            tokens[~whole] = self.compose(marked, low[~whole], high[~whole], at[~whole])
        sums = np.append(0, np.cumsum(tokens))
        totals = sums[np.searchsorted(low, ends)] - sums[np.searchsorted(low, starts - 1)]
        return np.where(ends > starts, totals, 0)


_counters: dict[bytes, TokenCounter] = {}


def token_counter(model: bytes) -> TokenCounter:
    """The machine for a serialized sentencepiece BPE model; one for each worker."""
    if model not in _counters:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(library.vocab_size()) if not (
            library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i))]
        _counters.clear()
        _counters[model] = TokenCounter({library.id_to_piece(i): library.get_score(i) for i in usual})
    return _counters[model]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    ``model_file`` is a sentencepiece BPE model with byte fallback and no
    normalisation, read by Spark's driver. Counts equal the library's, without begin and
    end tokens. A null text counts as empty: no bytes, no tokens. Repeated
    rows are counted each.
    """
    with open(os.fspath(model_file), "rb") as file:
        model = file.read()

    def work(block: Block) -> pa.RecordBatch:
        characters = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        heads = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
        tokens = token_counter(model).count(characters, heads[block.starts], heads[block.ends])
        return pa.RecordBatch.from_arrays(
            [block.column(id), pa.array(block.ends - block.starts), pa.array(tokens), pa.array(tokens > limit)],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    kind = docs.schema[id].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean", (id, text), text, SPACE)
