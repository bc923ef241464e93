"""Suggest canonical categories for misspelt ones that no rule knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import strip_blanks
from casemart.operators.lookup import CategoryRules, canonicalize_category, prepare_rules


def _pieces(count: int) -> Column:
    """``known`` cut into ``count`` pieces of nearly equal length, with where each begins."""
    length = F.length("known")
    ends = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return F.array(*[
        F.struct(a.alias("start"), F.substring("known", a + 1, b - a).alias("piece")) for a, b in zip(ends, ends[1:], strict=False)])


def suggest_categories(feed: DataFrame, rules: DataFrame | CategoryRules, most_edits: int = 2) -> DataFrame:
    """``spelling, rows, suggestion, edits`` for every category text that no rule matches.

    Spellings are stripped of outer blanks and in lower case. Known texts are
    the rules' spellings and labels; what a prefix rule knows may also be met
    by a beginning of the spelling. The nearest known text within
    ``most_edits`` insertions, deletions or replacements gives the suggestion,
    on ties the least label; without one both are NULL.

    Of a known text cut into one piece more than edits are allowed, at least
    one piece is unharmed and stands nearly where it was. Spellings meet known
    texts by such pieces, so only likely pairs are compared letter by letter.
    """
    book = prepare_rules(rules)
    texts = feed.where(F.col("incident_category").isNotNull()).groupBy("incident_category").agg(F.count(F.lit(1)).alias("n"))
    unknown = canonicalize_category(texts, book, "incident_category", "category").where(~F.col("category_mapped"))
    spellings = unknown.groupBy(F.lower(strip_blanks("incident_category")).alias("spelling")).agg(F.sum("n").alias("rows"))

    known = book.table.select(
        F.explode(F.array("spelling", F.lower("label"))).alias("known"), "label", (F.col("match_kind") == "prefix").alias("is_prefix")).distinct()
    pieces = known.select("*", F.explode(_pieces(most_edits + 1)).alias("p")).select("known", "label", "is_prefix", "p.*")
    sizes = [r[0] for r in pieces.select(F.length("piece")).distinct().collect()]  # a few small numbers
    parts = spellings.select("spelling", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size")).where(F.length("spelling") >= F.col("size"))
    parts = parts.select("spelling", "size", F.explode(F.sequence(F.lit(0), F.length("spelling") - F.col("size"))).alias("at"))
    parts = parts.select("spelling", "at", F.substring("spelling", F.col("at") + 1, F.col("size")).alias("piece"))
    likely = parts.join(pieces, "piece").where(F.abs(F.col("at") - F.col("start")) <= most_edits)
    likely = likely.select("spelling", "known", "label", "is_prefix").distinct()

    beginnings = [F.levenshtein(F.substring("spelling", F.lit(1), F.length("known") + k), "known") for k in range(-most_edits, most_edits + 1)]
    edits = F.when(F.col("is_prefix"), F.least(F.levenshtein("spelling", "known"), *beginnings)).otherwise(F.levenshtein("spelling", "known"))
    near = likely.withColumn("edits", edits).where(F.col("edits") <= most_edits)
    best = near.groupBy("spelling").agg(F.min(F.struct("edits", "label")).alias("best"))
    return spellings.join(best, "spelling", "left").select(
        "spelling", "rows", F.col("best.label").alias("suggestion"), F.col("best.edits").cast("int").alias("edits"))
