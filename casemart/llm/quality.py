"""Quality rules whose cutoffs follow the data of each language and source.

Fixed cutoffs fit one kind of text. Here a quantile sketch of every measure
is kept for each pair of language and source, each language and all documents,
merged from all tasks, and a document is an outlier if it lies far outside the
middle half of its group: the narrowest one with enough documents to tell what
is usual. In a group of a few, bad documents would set their own cutoff. Two absolute rules come first: too few words, or mostly repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.text import (
    LOWER, WORD_BYTES, Block, lines, map_blocks, range_hashes, repeated, windows, within_documents, words,
)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_ASCII_MARKS = np.zeros(256, bool)
_ASCII_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
REPEAT_WINDOW = 8
#: Groups with fewer documents that pass the absolute rules are judged by the next wider group.
LEAST_DOCUMENTS = 100

#: Measure, and by how much a document may exceed its group's upper quartile however alike the group is.
MEASURES = {"symbols_per_word": 0.1, "marks_per_word": 0.5, "capitals": 0.2, "duplicate_lines": 0.4, "repetition": 0.25}


def measure_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages of every whole text."""

    def work(block: Block) -> pa.RecordBatch:
        data, n = block.data, len(block)
        found = words(block)
        hashes = range_hashes(data, found.starts, found.ends)
        at = windows(found, REPEAT_WINDOW)
        documents = found.documents
        at = at[repeated(within_documents(range_hashes(hashes, at, at + REPEAT_WINDOW), documents[at]))]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + REPEAT_WINDOW, -1)
        own = lines(block)
        letters = np.append(0, np.cumsum(WORD_BYTES[data]))
        full = letters[own.ends] > letters[own.starts]
        keys = within_documents(range_hashes(data, own.starts[full], own.ends[full]), own.documents[full])
        counts = np.bincount(own.documents[full], minlength=n)
        distinct = np.bincount(own.documents[full][np.unique(keys, return_index=True)[1]], minlength=n)
        heads = (data & 0xC0) != 0x80
        measured = {
            "n_words": found.counts,
            "word_chars": block.per_document(heads & WORD_BYTES[data]),
            "n_symbols": block.per_document(SYMBOLS[data]),
            "n_dup_lines": counts - distinct,
            "n_repeat_words": np.bincount(documents[np.cumsum(edges)[:-1] > 0], minlength=n),
            "n_lines": counts,
            "n_marks": block.per_document(_ASCII_MARKS[data]),
            "n_capitals": block.per_document(LOWER[data] != data),
        }
        return pa.RecordBatch.from_arrays(
            [block.column(c) for c in (id, *groups)] + [pa.array(v.astype(np.int64)) for v in measured.values()],
            ["doc_id", *(f"group_{i}" for i in range(len(groups))), *measured],
        )

    kinds = [docs.schema[c].dataType.simpleString() for c in (id, *groups)]
    columns = ["doc_id", *(f"group_{i}" for i in range(len(groups)))]
    schema = ", ".join(f"{c} {k}" for c, k in zip(columns, kinds, strict=True))
    counts = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_marks, n_capitals".split(", ")
    return map_blocks(docs, work, f"{schema}, {', '.join(f'{c} long' for c in counts)}", (id, text, *groups), text)


def _ratios() -> dict[str, Column]:
    """The measures compared within a group."""
    per = lambda count, all: F.col(count) / F.greatest(F.col(all), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "duplicate_lines": per("n_dup_lines", "n_lines"),
        "repetition": per("n_repeat_words", "n_words"),
    }


def filter_quality(docs: DataFrame, reach: float = 6.0, id: str = "doc_id", text: str = "text",
                   groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Measures, and whether each document is kept.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of
    their words in passages of eight words that recur in the same text.
    Others are kept unless a measure exceeds the upper quartile of its group
    by more than ``reach`` times the distance between the quartiles plus a
    small allowance. A group of fewer than ``LEAST_DOCUMENTS`` takes the cutoffs
    of the next wider one, which leaves out the last of ``groups``. Documents without language or source form groups of
    their own. A null or empty text has no words and fails. Repeated rows
    are judged each.
    """
    measured = stored(measure_quality(docs, id, text, groups), "quality")
    keys = [f"group_{i}" for i in range(len(groups))]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    ratios = _ratios()
    quartiles = [F.percentile_approx(F.when(~failed, v), [0.25, 0.75], 1000).alias(m) for m, v in ratios.items()]
    levels = measured.rollup(*keys).agg(F.grouping_id().alias("level"), F.count(F.when(~failed, 1)).alias("n"), *quartiles)
    most = F.struct(*((F.col(m)[1] + reach * (F.col(m)[1] - F.col(m)[0]) + least).alias(f"most_{m}") for m, least in MEASURES.items()))
    levels = stored(levels.select(*keys, "level", F.when((F.col("n") >= LEAST_DOCUMENTS) | (F.col("level") == (1 << len(keys)) - 1), most).alias("most")), "levels")
    cutoffs = levels.where("level = 0").select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("most").alias("most_0"))
    for k in range(1, len(keys) + 1):
        shared = keys[: len(keys) - k]
        wider = levels.where(F.col("level") == (1 << k) - 1).select(*shared, F.col("most").alias(f"most_{k}"))
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in shared]
        cutoffs = (cutoffs.join(wider, same, "left") if same else cutoffs.crossJoin(F.broadcast(wider))).drop(*shared)  # one row for all documents
    cutoffs = cutoffs.withColumn("most", F.coalesce(*(f"most_{k}" for k in range(len(keys) + 1)))).select(*(f"of_{k}" for k in keys), "most.*")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    fits = F.lit(True)
    for m, value in ratios.items():
        fits = fits & F.coalesce(value <= F.col(f"most_{m}"), F.lit(True))
    return measured.join(stored(cutoffs, "cutoffs"), same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & fits).alias("kept"))
