"""Find personal data: exact patterns, and a conditional random field for looser forms.

Patterns find e-mail addresses, network addresses, card and phone numbers in
their usual forms. A linear-chain conditional random field over the shapes of
words adds forms that no pattern fits, such as phone numbers without a
country code. It is trained from a small labelled table when a job starts and
decoded with Viterbi's algorithm for all stretches of a block at once.
A stretch is a run of words that hold a digit, an at sign or its spelling
``(at)`` or ``[at]``, with two words on either side; other words can't be personal data here.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.llm.pii_examples import EXAMPLES
from casemart.llm.text import LOWER, Block, map_blocks

KINDS = ("email", "ip", "card", "phone")
MARKS = np.zeros(256, bool)
MARKS[list(b"0123456789@")] = True

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never begins right after a digit: a match would have begun with that digit.
_NETWORK = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]|\(at\)|\[at\]", re.I)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; looks back from each at sign, so long words cost no more than short ones."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((start, last))
        at = text.find("@", last)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of all personal data in its usual form, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _NETWORK.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# The shape of a word: a value for each of these properties.
_SIZES = (10, 3, 4, 4, 3, 2, 2, 3, 2)
_CUES = frozenset("call phone tel mobile number ring reach text fax ruf appelez llame".split())


@lru_cache(1 << 16)
def word_shape(word: str) -> tuple[int, ...]:
    """Digits, letters, dots, hyphens, brackets, at sign, other signs, how it begins, whether it announces a number."""
    core = word.rstrip(".,;:!?")
    digits = sum("0" <= c <= "9" for c in core)
    letters = sum(c.isalpha() for c in core)
    at = "@" in core[1:] or "[at]" in core.lower() or "(at)" in core.lower()
    return (
        digits if digits < 5 else 5 + (digits > 6) + (digits > 8) + (digits > 11) + (digits > 19),
        min(letters, 1) + (letters > 1 and digits > 0), min(core.count("."), 3), min(core.count("-"), 3),
        ("(" in core or "[" in core) + (")" in core or "]" in core), int(at), int(any(c in "=_\"':/%$#," for c in core)),
        1 if core[:1] == "+" else 2 if core[:1] == "0" else 0, int(core.lower() in _CUES))


class ShapeTagger:
    """Linear-chain conditional random field; label 0 is no personal data, the others follow ``KINDS``."""

    def __init__(self, examples: Sequence[str] = EXAMPLES, steps: int = 400, penalty: float = 0.02):
        self.offsets = np.append(0, np.cumsum(_SIZES)[:-1])
        self.width = 3 * sum(_SIZES) + 3
        labels, n = len(KINDS) + 1, len(examples)
        read = [self._example(x) for x in examples]
        longest = max(len(w) for w, _ in read)
        features, gold, mask = np.zeros((n, longest, self.width)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for i, (own, tags) in enumerate(read):
            for k, active in enumerate(self._features(own)):
                features[i, k, active] = 1
            gold[i, : len(tags)], mask[i, : len(tags)] = tags, True
        self.weights, self.moves = np.zeros((self.width, labels)), np.zeros((labels, labels))
        memory = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(steps):
            for slope, weights, seen in zip(self._slopes(features, gold, mask), (self.weights, self.moves), memory, strict=True):
                slope -= penalty * weights
                seen += slope**2
                weights += 0.3 * slope / np.sqrt(seen)

    @staticmethod
    def _example(text: str) -> tuple[list[str], list[int]]:
        words, tags = [], []
        for k, part in enumerate(re.split(r"\{([^}]*)\}", text)):
            kind, value = part.split(":", 1) if k % 2 else ("", part)
            own = value.split()
            words += own
            tags += [KINDS.index(kind) + 1 if kind else 0] * len(own)
        return words, tags

    def _features(self, words: Sequence[str]) -> np.ndarray:
        """Indices of the active features of each word: its own shape and its neighbours'."""
        shapes = np.array([word_shape(w) for w in words]) + self.offsets
        width = sum(_SIZES)
        none = np.full((1, len(_SIZES)), 3 * width)
        before = np.concatenate([none + 1, shapes[:-1] + width])
        after = np.concatenate([shapes[1:] + 2 * width, none + 2])
        return np.concatenate([shapes, before, after], axis=1)

    def _slopes(self, features: np.ndarray, gold: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood by forward and backward sums over all examples at once."""
        scores = features @ self.weights
        n, longest, labels = scores.shape
        total = lambda x: np.logaddexp.reduce(x, axis=1)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, longest):
            step = scores[:, k] + total(ahead[:, k - 1, :, None] + self.moves)
            ahead[:, k] = np.where(mask[:, k, None], step, ahead[:, k - 1])
        for k in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves + (scores[:, k + 1] + back[:, k + 1])[:, None], axis=2)
            back[:, k] = np.where(mask[:, k + 1, None], step, 0)
        whole = total(ahead[:, -1])[:, None, None]
        share = np.exp(ahead + back - whole) * mask[:, :, None]
        slope = np.einsum("ntf,ntl->fl", features, np.eye(labels)[gold] * mask[:, :, None] - share)
        pairs = ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None] - whole[..., None]
        inner = mask[:, 1:]
        moves = -(np.exp(pairs) * inner[..., None, None]).sum((0, 1))
        np.add.at(moves, (gold[:, :-1][inner], gold[:, 1:][inner]), 1)
        return slope, moves

    def tag(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of every stretch, by Viterbi's algorithm over all of them at once."""
        order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
        lengths = np.array([len(stretches[i]) for i in order])
        firsts = np.cumsum(lengths) - lengths
        scores = np.concatenate([self.weights[self._features(stretches[i])].sum(axis=1) for i in order])
        came = np.zeros(scores.shape, np.int8)
        best = scores[firsts]
        live = [int(np.searchsorted(-lengths, -k, "left")) for k in range(lengths[0])]
        for k in range(1, lengths[0]):
            n = live[k]
            paths = best[:n, :, None] + self.moves
            came[firsts[:n] + k] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + scores[firsts[:n] + k]
        labels = np.zeros(len(scores), np.int8)
        labels[firsts + lengths - 1] = best.argmax(axis=1)
        for k in range(lengths[0] - 1, 0, -1):
            at = firsts[: live[k]] + k
            labels[at - 1] = came[at, labels[at]]
        out: list[np.ndarray] = [labels[:0]] * len(stretches)
        for i, a, n in zip(order, firsts, lengths, strict=True):
            out[i] = labels[a : a + n]
        return out


def _stretches(text: str) -> list[list[re.Match]]:
    """Words around digits and at signs, spelt out or not, two further on each side; stretches that meet are one."""
    found, own, recent, after = [], [], [], 0
    for word in _WORD.finditer(text):
        if _MARKED.search(word[0]):
            own += [*recent, word]
            recent, after = [], 2
        elif after:
            own.append(word)
            after -= 1
        else:
            if own:
                found.append(own)
                own = []
            recent = [*recent[-1:], word]
    return [*found, own] if own else found


def _plausible(kind: int, value: str) -> bool:
    """What any form of the kind must have."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        return bool(re.search(r"\w\s*[(\[]at[)\]]\s*[\w-]+\.\w", value, re.I))
    if kind == 1:
        parts = re.split(r"\[\.\]|\.", value)
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[:9]) <= 255 for p in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not re.search(r"[^0-9 ().+-]", value)


def tagged_spans(tagger: ShapeTagger, texts: Sequence[str], known: Sequence[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """What the tagger finds in each text beside the known spans."""
    stretches = [(i, own) for i, text in enumerate(texts) for own in _stretches(text)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, own), labels in zip(stretches, tagger.tag([[m[0] for m in own] for _, own in stretches]) if stretches else [], strict=True):
        edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if not labels[a]:
                continue
            start, end = own[a].start(), own[b - 1].end()
            value = texts[i][start:end].rstrip(".,;:!?")
            end = start + len(value)
            if _plausible(labels[a] - 1, value) and not any(s < end and start < e for s, _, e in known[i]):
                found[i].append((start, int(labels[a]) - 1, end))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _marks(data: np.ndarray) -> np.ndarray:
    """Digits, at signs, and where ``(at)`` or ``[at]`` begins."""
    marks = MARKS[data]
    for sign in (b"(at)", b"[at]"):
        at = np.flatnonzero(data[:-3] == sign[0])
        for k in range(1, 4):
            at = at[LOWER[data[at + k]] == sign[k]]
        marks[at] = True
    return marks


def _search(tagger: ShapeTagger, block: Block) -> tuple[np.ndarray, list[str], list[list], list[list]]:
    """Texts with a digit or an at sign, spelt out or not, and their spans; no other text has any."""
    marked = np.flatnonzero(block.per_document(_marks(block.data)) > 0)
    texts = [block.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(block.starts[marked], block.ends[marked], strict=True)]
    base = [pattern_spans(t) for t in texts]
    return marked, texts, base, tagged_spans(tagger, texts, base)


def find_personal_data(docs: DataFrame, examples: Sequence[str] = EXAMPLES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of the patterns' finds, their digest, and all spans including the tagger's.

    Places are in characters, the end exclusive; spans are in order of their
    start and joined by commas. Null and empty texts have none, so their digest is that of
    an empty string. Repeated rows are searched each.
    """
    tagger = ShapeTagger(examples)

    def work(block: Block) -> pa.RecordBatch:
        counts, digests, spans = np.zeros((4, len(block)), np.int64), [hashlib.sha256(b"").hexdigest()] * len(block), [""] * len(block)
        for i, _, base, more in zip(*_search(tagger, block), strict=True):
            counts[:, i] = np.bincount([k for _, k, _ in base], minlength=4)
            digests[i], spans[i] = hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more))
        return pa.RecordBatch.from_arrays(
            [block.column(id), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", (id, text), text)


def redact_personal_data(docs: DataFrame, examples: Sequence[str] = EXAMPLES, text: str = "text") -> DataFrame:
    """All documents, with personal data replaced by its kind in angle brackets, such as ``<phone>``."""
    tagger, place = ShapeTagger(examples), docs.columns.index(text)

    def work(block: Block) -> pa.RecordBatch:
        texts = block.rows.column(place)
        changed = {}
        for i, own, base, more in zip(*_search(tagger, block), strict=True):
            parts, at = [], 0
            for a, k, b in sorted(base + more):
                if b > at:
                    parts += [own[at : max(a, at)], f"<{KINDS[k]}>" if a >= at else ""]
                    at = b
            if parts:
                changed[int(i)] = "".join(parts) + own[at:]
        if changed:
            texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
        return pa.RecordBatch.from_arrays([texts if k == place else c for k, c in enumerate(block.rows.columns)], schema=block.rows.schema)

    return map_blocks(docs, work, docs.schema, tuple(docs.columns), text)
