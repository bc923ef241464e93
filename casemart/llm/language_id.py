"""Language identification by sparse multinomial logistic regression.

A document is its TF-IDF vector over hashed character n-grams. Document
frequencies cover all documents that may be learned from; the weights are fitted on a bounded
sample of them that has documents of every language, with the follow-the-regularised-leader update and an
elastic-net penalty that leaves most weights at zero. A part of the sample,
kept out of the fit, sets the temperature that makes scores match how often
they are right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.ngrams import buckets, characters
from casemart.llm.sampling import sample_rows
from casemart.llm.text import Block, blocks, map_blocks

ORDERS, BITS = (1, 2, 3), 15
#: Documents that the weights are fitted on, drawn over all languages, and how many each language has at least, if there are so many.
SAMPLE_ROWS, LANGUAGE_ROWS = 4000, 100
UNDETERMINED = "und"


def _counts(block: Block) -> Iterator[np.ndarray]:
    """How often each bucket occurs in each text."""
    points, starts, ends = characters(block)
    hashed = list(buckets(points, ORDERS, BITS))
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        own = np.concatenate([h[a : max(a, b - n + 1)] for n, h in zip(ORDERS, hashed, strict=True)])
        yield np.bincount(own, minlength=1 << BITS)


def _document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """In how many texts each bucket occurs, and at the end how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch, text):
                for counts in _counts(block):
                    total[:-1] += counts > 0
                total[-1] += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["bucket", "n"])

    found = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((1 << BITS) + 1)
    total[found["bucket"]] = found["n"]
    return total


def _vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF with damped counts, of length one."""
    vector = np.log1p(counts) * weights
    return vector / max(np.sqrt(vector @ vector), 1e-12)


class LanguageModel:
    """Weights by bucket and language, and the temperature."""

    def __init__(self, frequencies: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], languages: list[str], sizes: dict[str, int],
                 epochs: int = 3, rate: float = 2.0, l1: float = 0.02, l2: float = 0.01):
        self.idf = np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + 0.1
        self.languages = sorted(set(languages))
        truth = np.searchsorted(self.languages, languages)
        n = len(self.languages)
        shift, seen = np.zeros((1 << BITS, n)), np.zeros((1 << BITS, n))

        def current(at: np.ndarray) -> np.ndarray:
            z = shift[at]
            return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(seen[at])) / rate + l2)

        by_language = np.argsort(truth, kind="stable")
        drawn = np.bincount(truth, minlength=n)
        held = np.zeros(len(vectors), bool)
        held[by_language] = (np.arange(len(vectors)) - np.repeat(np.cumsum(drawn) - drawn, drawn)) % 5 == 4  # the first of each language are learned
        order = np.random.default_rng(7).permutation(np.flatnonzero(~held))
        for i in np.tile(order, epochs):
            at, values = vectors[i]
            weights = current(at)
            slope = values[:, None] * (_softmax(values @ weights) - (np.arange(n) == truth[i]))
            grown = seen[at] + slope**2
            shift[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * weights
            seen[at] = grown
        self.weights = current(np.arange(1 << BITS))
        held = np.flatnonzero(held)
        logits = np.array([vectors[i][1] @ self.weights[vectors[i][0]] for i in held]).reshape(-1, n)
        stands_for = (np.array([sizes[x] for x in self.languages]) / drawn)[truth[held]]  # rare languages have more than their share of the sample
        loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(held)), truth[held]], 1e-12)) @ stands_for if len(held) else t
        self.temperature = min(np.geomspace(0.05, 5, 60), key=loss)

    def __call__(self, counts: np.ndarray) -> tuple[str, float]:
        shares = _softmax(_vector(counts, self.idf) @ self.weights / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train_language_model(docs: DataFrame, rows: int = SAMPLE_ROWS, id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit on documents with a language; None if there are none. Every language among them is learned."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    frequencies = _document_frequencies(known, text)

    def work(block: Block) -> pa.RecordBatch:
        packed = []
        for counts in _counts(block):
            at = np.flatnonzero(counts)
            packed.append(np.stack([at, counts[at]]).astype(np.int32).tobytes())
        return pa.RecordBatch.from_arrays([block.column(id).cast(pa.string()), block.column(lang), pa.array(packed, pa.binary())], ["id", "lang", "counts"])

    sample = map_blocks(sample_rows(known, rows, id, lang, LANGUAGE_ROWS), work, "id string, lang string, counts binary", (id, lang, text), text).collect()
    if not sample:
        return None
    idf, vectors = np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + 0.1, []
    sample.sort(key=lambda r: (r["id"], r["lang"]))
    for row in sample:
        at, counts = np.frombuffer(row["counts"], np.int32).reshape(2, -1)
        vectors.append((at, _vector(counts, idf[at])))
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    return LanguageModel(frequencies, vectors, [r["lang"] for r in sample], sizes)


_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def identify_language(docs: DataFrame, model: LanguageModel | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every whole text, and its calibrated probability.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all if there was nothing to learn from. Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> pa.RecordBatch:
        model = shared.value
        lettered = block.per_document(_LETTERS[block.data]) > 0
        languages, scores = [UNDETERMINED] * len(block), np.zeros(len(block))
        for i, counts in enumerate(_counts(block) if model else ()):
            if lettered[i] or any(map(str.isalpha, block.data[block.starts[i] : block.ends[i]].tobytes().decode("utf-8", "replace"))):
                languages[i], scores[i] = model(counts)
        return pa.RecordBatch.from_arrays([block.column(id), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return map_blocks(docs, work, f"doc_id {docs.schema[id].dataType.simpleString()}, lang_pred string, score double", (id, text), text)
