"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it can't serve as a clean
class. Its risk is corrected with the share of toxic documents (the class
prior), and that correction is kept from falling below zero, where a flexible
model would only overfit (non-negative positive-unlabelled learning).
Features are character n-grams, present or not, that are much commoner in the
toxic examples; they catch words that are built onto toxic stems.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.ngrams import buckets, characters
from casemart.llm.sampling import sample_rows
from casemart.llm.text import Block, map_blocks

ORDERS, BITS = (4, 5), 18
FEATURES = 2048
#: Documents that the classifier is fitted on: confirmed toxic ones and unlabelled ones.
TOXIC_ROWS, UNLABELLED_ROWS = 1500, 3000


def _present(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, bucket) pairs; with ``wanted``, only of those buckets."""
    points, starts, ends = characters(block)
    keys = []
    for order, hashed in zip(ORDERS, buckets(points, ORDERS, BITS), strict=True):
        at = np.flatnonzero(wanted[hashed]) if wanted is not None else np.arange(len(hashed))
        documents = np.searchsorted(starts, at, "right") - 1
        inside = (documents >= 0) & (at + order <= ends[documents] + 1)  # the separator ends the last word
        keys.append((documents[inside] << BITS) | hashed[at[inside]])
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


class ToxicityModel:
    """Weights of the chosen buckets."""

    def __init__(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, penalty: float = 1e-3):
        share = lambda sets: np.bincount(np.concatenate([*sets, np.zeros(0, np.int64)]), minlength=1 << BITS) / max(len(sets), 1)
        common, usual = share(toxic), share(unlabelled)
        told = np.where(common > 0.004, (common - usual) / np.sqrt(usual + 1e-3), 0)
        chosen = np.argsort(-told, kind="stable")[:FEATURES]
        self.slots = np.full(1 << BITS, -1, np.int32)
        self.slots[chosen] = np.arange(len(chosen))
        toxic, unlabelled = self._matrix(toxic), self._matrix(unlabelled)
        weights, mean, square = (np.zeros(len(chosen) + 1, np.float32) for _ in range(3))  # the bias comes last
        weights[-1] = -1
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
        for step in range(1, steps + 1 if len(toxic) and len(unlabelled) else 1):
            on_toxic, on_rest = toxic @ weights, unlabelled @ weights
            clean = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_toxic).mean()
            slope = sigmoid(on_rest) @ unlabelled / len(on_rest) - prior * (sigmoid(on_toxic) @ toxic) / len(on_toxic)
            if clean >= 0:
                slope -= prior * (sigmoid(-on_toxic) @ toxic) / len(on_toxic)
            else:
                slope = -slope  # lift the corrected risk back to zero
            slope[:-1] += penalty * weights[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        self.weights, self.bias = weights[:-1].astype(float), float(weights[-1])

    def _matrix(self, sets: list[np.ndarray]) -> np.ndarray:
        matrix = np.zeros((len(sets), int(self.slots.max()) + 2), np.float32)
        matrix[:, -1] = 1
        for i, own in enumerate(sets):
            at = self.slots[own]
            matrix[i, at[at >= 0]] = 1
        return matrix

    def __call__(self, block: Block) -> np.ndarray:
        documents, found = _present(block, self.slots >= 0)
        sums = np.bincount(documents, self.weights[self.slots[found]], minlength=len(block))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -40, 40)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on documents of ``docs``; ``labels`` says which are toxic, and how common that is.

    The class prior is the share of toxic documents among all labelled ones
    of ``docs``. Documents that aren't confirmed toxic are unlabelled text.
    """

    def work(block: Block) -> pa.RecordBatch:
        documents, found = _present(block)
        cut = np.searchsorted(documents, np.arange(1, len(block)))
        sets = [x.astype(np.int32).tobytes() for x in np.split(found, cut)]
        return pa.RecordBatch.from_arrays([block.column(id).cast(pa.string()), pa.array(sets, pa.binary())], ["id", "found"])

    marks = labels.groupBy(F.col(id).alias("marked")).agg(F.max(label).alias("mark")).where("mark is not null")
    told = docs.select(id).join(marks, F.col(id) == F.col("marked")).select(id, "mark")
    prior = told.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0] or 0.0
    toxic_ids = sample_rows(told.where("mark = 1"), TOXIC_ROWS, id).select(F.col(id).alias("marked"))
    toxic = docs.select(id, text).join(F.broadcast(toxic_ids.distinct()), F.col(id) == F.col("marked"), "left_semi")  # at most TOXIC_ROWS ids
    sets = []
    for rows in (toxic, sample_rows(docs, UNLABELLED_ROWS, id)):
        found = map_blocks(rows, work, "id string, found binary", (id, text), text).collect()
        sets.append([np.frombuffer(r["found"], np.int32) for r in sorted(found)])
    return ToxicityModel(*sets, prior=prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """A score from 0 to 1 for every whole text, and 1 where it reaches 0.5.

    Null and empty texts get the score of a text without any feature.
    Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> pa.RecordBatch:
        scores = shared.value(block)
        return pa.RecordBatch.from_arrays([block.column(id), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_blocks(docs, work, f"doc_id {docs.schema[id].dataType.simpleString()}, score double, predicted int", (id, text), text)
