"""Group spelling variants: words that differ by one letter, tied to the most frequent form.

Two words at one edit agree before or after it, so they share either the
first half or the second half of the shorter one. Words meet by these halves,
once from the front and once reversed. Each meeting is a sorted list. The
edit matrix between a word and the list is worked out along the list: words
with a common prefix share the rows of that prefix, and a range of words
whose prefix already needs more than one edit is left out whole. Only the
three cells around the diagonal can stay within one edit, so a row is three
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words whose rows are worked out at once.
CHUNK = 20_000
#: Rows after which a sorted list ends at the next change of the shared half.
LIST_ROWS = 200_000


def letter_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters of every text, A-Z in lower case.

    Null and empty texts have none. Runs end at any other character, so
    ``don't`` gives two.
    """
    lowered = F.translate(F.col(text), CAPITALS, SMALL)
    return docs.select(F.col(id).alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _matches(codes: np.ndarray, lengths: np.ndarray, shared: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(word, other)`` of rows at exactly one edit whose first ``shared`` letters agree.

    ``codes`` holds sorted, distinct words of ``size`` or ``size + 1`` letters,
    padded with 0. Pairs of two longer words are left out.
    """
    rows = len(codes)
    prefix = np.append(0, (codes[1:] != codes[:-1]).argmax(axis=1))  # letters shared with the word before
    prefix[0] = -1
    # Where each prefix of a given length begins in the list.
    starts = {d: np.flatnonzero(prefix < d) for d in range(shared, size + 2)}
    own = np.searchsorted(starts[shared], np.arange(rows), "right") - 1
    padded = np.pad(codes, ((0, 0), (0, 3)))
    found = []
    for low in range(0, rows, CHUNK):
        word = np.arange(low, min(low + CHUNK, rows))
        node = own[word]
        band = np.tile(np.array([1 if shared else 9, 0, 1], np.int8), (len(word), 1))
        for depth in range(shared, size + 1):
            if depth == size:  # the shorter words end here
                at = starts[depth][node]
                edits = np.take_along_axis(band, (lengths[word] - size + 1)[:, None], 1)[:, 0]
                hit = (edits == 1) & (lengths[at] == size)
                found.append((word[hit], at[hit]))
                keep = lengths[word] == size
                word, node, band = word[keep], node[keep], band[keep]
            # Ranges of words with one letter more, each with a row of its own.
            first = np.searchsorted(starts[depth + 1], starts[depth])
            count = np.diff(np.append(first, len(starts[depth + 1])))[node]
            parent = np.repeat(np.arange(len(word)), count)
            node = first[node][parent] + np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count)
            word, band = word[parent], band[parent]
            letter = codes[starts[depth + 1][node], depth]
            before = padded[word, depth - 1] if depth else np.zeros(len(word), codes.dtype)
            left = np.minimum(band[:, 0] + (letter != before), band[:, 1] + 1)
            middle = np.minimum(np.minimum(band[:, 1] + (letter != padded[word, depth]), band[:, 2] + 1), left + 1)
            right = np.minimum(band[:, 2] + (letter != padded[word, depth + 1]), middle + 1)
            middle = np.where(depth + 1 > lengths[word], 9, middle)
            right = np.where(depth + 2 > lengths[word], 9, right)
            band = np.minimum(np.stack([left, middle, right], axis=1), 9).astype(np.int8)
            keep = (band.min(axis=1) <= 1) & (letter > 0)
            word, node, band = word[keep], node[keep], band[keep]
        at = starts[size + 1][node]  # one letter longer than the word
        hit = band[:, 0] == 1
        found.append((word[hit], at[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _nearest_forms(side: int, size: int, texts: list[str], counts: np.ndarray) -> pa.RecordBatch:
    """For each word of a sorted list: its near words, and the most frequent of them."""
    codes = np.array(texts, f"U{size + 1}").view(np.uint32).reshape(len(texts), size + 1)
    lengths = size + (codes[:, size] > 0)
    half = size // 2
    word, other = _matches(codes, lengths, size - half if side else half, size)
    if side:
        # Words that share the first half too have met from the front.
        columns = np.arange(half)
        heads = [np.take_along_axis(codes[x], lengths[x][:, None] - half + columns, 1) for x in (word, other)]
        apart = (heads[0] != heads[1]).any(axis=1)
        word, other = word[apart], other[apart]
        texts = [x[::-1] for x in texts]
    place = np.empty(len(texts), np.int64)
    place[np.argsort(np.array(texts))] = np.arange(len(texts))
    order = np.lexsort((place[other], -counts[other], word))
    word, other = word[order], other[order]
    found, first, near = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.RecordBatch.from_arrays(
        [pa.array([texts[i] for i in found], pa.string()), pa.array(near, pa.int64()),
         pa.array([texts[i] for i in best], pa.string()), pa.array(counts[best], pa.int64())],
        ["word", "n_near", "form", "form_n"])


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by side, size and text, cut into lists that no pair crosses."""
    list_of, texts, counts, half = None, [], [], None
    for batch in batches:
        for side, size, text, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            shared = text[: size - size // 2 if side else size // 2]
            if (side, size) != list_of or len(texts) >= LIST_ROWS and shared != half:
                if len(texts) > 1:
                    yield _nearest_forms(*list_of, texts, np.array(counts))
                list_of, texts, counts = (side, size), [], []
            texts.append(text)
            counts.append(n)
            half = shared
    if len(texts) > 1:
        yield _nearest_forms(*list_of, texts, np.array(counts))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``, by joining the links with themselves until none leads on.

    Each round doubles the length of the chains followed. A chain has fewer
    than 63 links, because counts at least double along it.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word_links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_links")
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Vocabulary of ``words`` (a column ``word``, one row per occurrence) with each word's usual spelling.

    Words shorter than ``least_length`` letters or rarer than ``least_count``
    are left out, as are nulls. Near words differ by exactly one inserted,
    deleted or replaced letter. ``form`` is the near word with the largest
    count (ties: the smallest in code-point order) if that is at least
    ``ratio`` times the word's own, else null. ``root`` follows forms to the
    last. An empty table gives an empty one.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")

    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda size: size >= least_length)
    meetings = vocabulary.select("word", "n", F.explode(sizes).alias("size")).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("side"), "size", "word", "n")
    text = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.substring(text, F.lit(1), F.when(F.col("side") == 0, half).otherwise(F.col("size") - half))
    lists = meetings.select("side", "size", text.alias("text"), "n", shared.alias("shared")).repartition("side", "size", "shared")
    near = lists.drop("shared").sortWithinPartitions("side", "size", "text").mapInArrow(
        _compare_lists, "word string, n_near long, form string, form_n long")

    best = F.min(F.when(F.col("form_n").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    rows = near.withColumn("n", F.lit(None).cast("long")).unionByName(vocabulary, allowMissingColumns=True)
    grouped = rows.groupBy("word").agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = stored(grouped.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "spellings")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
