"""Remove lines, paragraphs and long passages that an earlier document has already.

A unit is a line with a word. Units are compared by digests of their lower-case
words, so other blanks don't matter. Of equal units the first in order of
document id and place stays. Here no line is cut: it goes as a whole or stays.

A short line says too little by itself: "Thank you." may stand anywhere. It is
compared together with the lines after it, and with those before it, up to the
least number of words. So it goes with a repeated paragraph or menu that it is
part of, and stays where it only happens to be the same. What is found again
that way goes as a whole, since all lines in it have stood before.

A long passage may also be quoted within other lines, where no line equals
another. So every run of ``PASSAGE_WORDS`` words that still has a word left is
then looked for in earlier documents, wherever lines begin and end. To find
these runs without sending all of them around, each is known by its mark, the
least digest of the runs of half its length in it. Equal runs have equal marks,
and neighbouring runs mostly share one. Only runs whose mark is in several
documents are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored
from casemart.llm.text import LOWER, NEWLINE, Block, Words, map_blocks, mix, range_hashes, windows, within_documents, words

#: Words that a line, or some lines in a row, must have to be compared.
MIN_WORDS = 20

#: Words of a passage that goes even from within a line.
PASSAGE_WORDS = 50


def _lines(block: Block, found: Words) -> tuple[np.ndarray, ...]:
    """First word, end and document of each line with a word, and its number within the document."""
    feeds = np.cumsum(block.data == NEWLINE)
    last = np.ones(len(found.starts), bool)
    last[:-1] = feeds[found.starts[1:]] != feeds[found.starts[:-1]]
    high = np.flatnonzero(last) + 1
    low = np.append(0, high[:-1])[: len(high)]
    documents = found.documents[low]
    return low, high, documents, np.arange(len(low)) - np.searchsorted(documents, documents)


def _units(block: Block, min_words: int) -> tuple[np.ndarray, ...]:
    """The document of each line, and what is compared: first and last line, number within the document and digest.

    A long line is compared by itself, a short one with the lines after it and
    with those before it.
    """
    lowered = LOWER[block.data]
    found = words(block)
    hashes = range_hashes(lowered, found.starts, found.ends)
    low, high, documents, number = _lines(block, found)
    long = high - low >= min_words
    short = np.flatnonzero(~long)
    after = np.searchsorted(high, low[short] + min_words)
    before = np.searchsorted(low, high[short] - min_words, "right") - 1
    ahead = documents[np.minimum(after, len(low) - 1)] == documents[short]
    ahead &= after < len(low)
    back = (before >= 0) & (documents[before] == documents[short])
    long = np.flatnonzero(long)
    unit = np.concatenate([long, short[ahead], short[back]])
    first = np.concatenate([long, short[ahead], before[back]])
    last = np.concatenate([long, after[ahead], short[back]])
    side = np.repeat(np.arange(3, dtype=np.uint64), [len(long), ahead.sum(), back.sum()])  # the same words on another side are another unit
    order = np.argsort(unit, kind="stable")
    unit, first, last, side = unit[order], first[order], last[order], side[order]
    one = range_hashes(hashes, low[first], high[last]) + side
    two = range_hashes(mix(hashes ^ np.uint64(0x5DEECE66D)), low[first], high[last]) >> np.uint64(33)
    return documents, first, last, number[unit], one.view(np.int64), two.astype(np.int32)


def text_units(docs: DataFrame, min_words: int = MIN_WORDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines, short ones with their neighbours up to ``min_words``: document, number in it, and a digest in two parts."""

    def work(block: Block) -> pa.RecordBatch:
        documents, first, _, number, one, two = _units(block, min_words)
        return pa.RecordBatch.from_arrays(
            [block.column(id).take(pa.array(documents[first])), pa.array(number.astype(np.int32)), pa.array(one), pa.array(two)],
            ["unit_doc", "unit", "digest", "more"])

    kind = docs.schema[id].dataType.simpleString()
    return map_blocks(docs, work, f"unit_doc {kind}, unit int, digest long, more int", (id, text), text)


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every document with the numbers of its lines that stood before."""
    units = text_units(docs, min_words)
    firsts = units.groupBy("digest", "more").agg(
        F.min(F.struct("unit_doc", "unit")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stored(firsts.select("digest", "more", "first"), "repeated_units")
    later = units.join(firsts, ["digest", "more"]).where(F.struct("unit_doc", "unit") != F.col("first"))
    later = later.groupBy("unit_doc").agg(F.collect_list(F.struct("unit", "more")).alias("later_units"))

    def work(block: Block) -> pa.RecordBatch:
        documents, first, last, number, _, two = _units(block, min_words)
        bounds = np.searchsorted(documents, np.arange(len(block) + 1))
        compared = np.searchsorted(documents[first], np.arange(len(block) + 1))
        lines: list[list[int]] = [[] for _ in range(len(block))]
        later = block.column("later_units")
        for i in np.flatnonzero(later.is_valid().to_numpy(zero_copy_only=False)).tolist():
            listed = {(x["unit"], x["more"]) for x in later[i].as_py()}
            gone = np.zeros(bounds[i + 1] - bounds[i], bool)
            for k in range(compared[i], compared[i + 1]):
                if (int(number[k]), int(two[k])) in listed:
                    gone[first[k] - bounds[i] : last[k] + 1 - bounds[i]] = True
            lines[i] = np.flatnonzero(gone).tolist()
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text"), pa.array(lines, pa.list_(pa.int32()))], ["doc_id", "text", "lines"])

    found = docs.join(later, F.col("doc_id") == F.col("unit_doc"), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(found, work, f"doc_id {kind}, text string, lines array<int>", ("doc_id", "text", "later_units"))


def _listed(block: Block, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the document of each."""
    lists = block.column(column)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(block)), sizes)


def _gone_words(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is in a line that stood before, and the line of each word."""
    low, high, documents, _ = _lines(block, found)
    numbers, owners = _listed(block, "lines")
    gone = np.zeros(len(low), bool)
    gone[np.searchsorted(documents, owners) + numbers.astype(np.int64)] = True
    return np.repeat(gone, high - low), np.repeat(np.arange(len(low)), high - low)


def _passages(block: Block, found: Words, gone: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, digest and mark of every run of ``size`` words of one text that has a word left."""
    at = windows(found, size)
    left = np.append(0, np.cumsum(~gone))
    at = at[left[np.minimum(at + size, len(gone))] > left[at]]
    if not len(at):
        return at, np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = range_hashes(LOWER[block.data], found.starts, found.ends)
    half = (size + 1) // 2
    starts = np.arange(len(hashes) - half + 1)
    least, width, count = range_hashes(hashes, starts, starts + half), 1, size - half + 1
    while 2 * width <= count:  # the least of twice as many neighbours each time
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    marks = np.minimum(least[at], least[at + count - width])
    return at, range_hashes(hashes, at, at + size).view(np.int64), marks.view(np.int64)


def _repeated_passages(docs: DataFrame, size: int) -> DataFrame:
    """Digests of the runs of ``size`` words that an earlier document has, for each document with any."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def mark(block: Block) -> pa.RecordBatch:
        found = words(block)
        at, _, marks = _passages(block, found, _gone_words(block, found)[0], size)
        owners = found.documents[at]
        new = np.ones(len(at), bool)
        new[1:] = (marks[1:] != marks[:-1]) | (owners[1:] != owners[:-1])
        return pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(owners[new])), pa.array(marks[new])], ["marked", "mark"])

    def compare(block: Block) -> pa.RecordBatch:
        found = words(block)
        at, digests, marks = _passages(block, found, _gone_words(block, found)[0], size)
        some = np.isin(marks, _listed(block, "marks")[0])
        owners = pa.array(found.documents[at[some]])
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(owners), pa.array(digests[some]), pa.array(marks[some])], ["holder", "digest", "mark"])

    marks = stored(map_blocks(docs, mark, f"marked {kind}, mark long", ("doc_id", "text", "lines")), "passage_marks")
    shared = marks.groupBy("mark").agg(F.min("marked").alias("first"), F.max("marked").alias("last")).where("first < last")
    shared = marks.join(stored(shared.select("mark"), "shared_marks"), "mark")
    shared = stored(shared.groupBy("marked").agg(F.collect_set("mark").alias("marks")), "marked_documents")
    runs = docs.join(shared, F.col("doc_id") == F.col("marked"))
    runs = stored(map_blocks(runs, compare, f"holder {kind}, digest long, mark long", ("doc_id", "text", "lines", "marks")), "passages")
    firsts = runs.groupBy("digest", "mark").agg(F.min("holder").alias("first"), F.max("holder").alias("last")).where("first < last")
    later = runs.join(stored(firsts.drop("last"), "repeated_passages"), ["digest", "mark"]).where("holder > first")
    return stored(later.groupBy("holder").agg(F.collect_set("digest").alias("passages")), "later_passages")


def remove_repeated_text(
    docs: DataFrame, min_words: int = MIN_WORDS, id: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Every document with the text that stays, and where the rest was.

    ``removed`` lists start and end of each removed line, or part of a line, in
    characters of the original text, in order. A null text stays null and an
    empty one empty. Rows that share id and text are one document and get the
    same result; rows that share only the id are each held to their own text.
    """
    kind = docs.schema[id].dataType.simpleString()
    docs = stored(_repeated_lines(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), min_words), "repeated_lines")

    def cut(block: Block) -> pa.RecordBatch:
        found = words(block)
        gone, line = _gone_words(block, found)
        digests, owners = _listed(block, "passages")
        if len(digests):
            at, own, _ = _passages(block, found, gone, passage_words)
            listed = within_documents(digests.view(np.uint64), owners)
            at = at[np.isin(within_documents(own.view(np.uint64), found.documents[at]), listed)]
            edges = np.zeros(len(gone) + 1, np.int64)
            edges[at] += 1
            edges[at + passage_words] -= 1
            gone = gone | (np.cumsum(edges[:-1]) > 0)
        joined = gone[1:] & gone[:-1] & (line[1:] == line[:-1])
        first = np.flatnonzero(gone & ~np.append(False, joined)[: len(gone)])
        last = np.flatnonzero(gone & ~np.append(joined, False)[: len(gone)])
        bounds = np.searchsorted(found.documents[first], np.arange(len(block) + 1))
        texts, removed = block.column("text").to_pylist(), [[] for _ in range(len(block))]
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            kept, at = [], block.starts[i]
            heads = np.append(0, np.cumsum((block.data[at : block.ends[i]] & 0xC0) != 0x80))
            for k in range(bounds[i], bounds[i + 1]):
                start, end = found.starts[first[k]], found.ends[last[k]]
                kept.append(block.data[at:start])
                removed[i].append({"start": int(heads[start - block.starts[i]]), "end": int(heads[end - block.starts[i]])})
                at = end
            texts[i] = np.concatenate([*kept, block.data[at : block.ends[i]]]).tobytes().decode("utf-8", "replace")
        places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, places)], ["doc_id", "text", "removed"])

    found = docs.join(_repeated_passages(docs, passage_words), F.col("doc_id") == F.col("holder"), "left")
    return map_blocks(found, cut, f"doc_id {kind}, text string, removed array<struct<start: int, end: int>>",
                      ("doc_id", "text", "lines", "passages"))
