"""Rule-table lookups: spelling canonicalization and label classification.

Rule tables are small configuration, but nothing here assumes a size: each
lookup is an equi-join, hinted to broadcast only after the table's row count
has been checked against a bound. Prefix rules become one equi-join per
distinct prefix length (the join key is the text's leading characters), so
even prefix matching never needs a nested-loop join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import strip_blanks
from casemart.rules import OTHER_GROUP

# Largest lookup table that is hinted to broadcast; larger tables are joined
# by shuffle (or broadcast by adaptive execution when their runtime size allows).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap. Use it
    for tables read from storage, not for subplans that are expensive to run.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass(frozen=True)
class CategoryRules:
    """A category rule table with the facts its lookups need, checked once.

    ``broadcast`` is True when the table has at most ``BROADCAST_ROW_LIMIT``
    rows. The prefix lengths are the distinct lengths of prefix spellings and
    of their labels; they are bounded by the longest text, not by the data.
    """

    table: DataFrame
    broadcast: bool
    prefix_spelling_lengths: tuple[int, ...]
    prefix_label_lengths: tuple[int, ...]

    def hint(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcast else df


def prepare_rules(rules: DataFrame | CategoryRules) -> CategoryRules:
    """Check a rule table's size and prefix lengths in one small job."""
    if isinstance(rules, CategoryRules):
        return rules
    is_prefix = F.col("match_kind") == "prefix"
    row = rules.agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(is_prefix, F.length("spelling"))).alias("spelling_lengths"),
        F.collect_set(F.when(is_prefix, F.length("label"))).alias("label_lengths"),
    ).first()
    return CategoryRules(
        table=rules,
        broadcast=row["n"] <= BROADCAST_ROW_LIMIT,
        prefix_spelling_lengths=tuple(sorted(row["spelling_lengths"], reverse=True)),
        prefix_label_lengths=tuple(sorted(row["label_lengths"], reverse=True)),
    )


def canonicalize_category(
    df: DataFrame,
    rules: DataFrame | CategoryRules,
    source_col: str,
    out_col: str,
) -> DataFrame:
    """Map spelling variants of a category to its canonical label.

    The text is stripped of leading and trailing white space (no-break
    spaces included) and lower-cased. An ``exact`` rule matches when the
    normalized text equals its spelling; a ``prefix`` rule when the text
    starts with it (longest prefix first). Exact rules win over prefix
    rules. Unmatched text keeps its stripped spelling, so blanks become ''.
    Also adds ``<out_col>_mapped``: whether a rule matched (NULL for NULL).
    """
    book = prepare_rules(rules)
    norm_col, stripped_col = "_cat_norm", "_cat_stripped"
    out = df.withColumn(stripped_col, strip_blanks(F.col(source_col))).withColumn(
        norm_col, F.lower(F.col(stripped_col))
    )

    exact = book.hint(
        book.table.where(F.col("match_kind") == "exact")
        .groupBy("spelling")
        .agg(F.min("label").alias("_exact_label"))
        .withColumnRenamed("spelling", "_exact_spelling")
    )
    out = out.join(exact, out[norm_col] == exact["_exact_spelling"], "left").drop("_exact_spelling")

    label_cols: list[Column] = [F.col("_exact_label")]
    helpers = [norm_col, stripped_col, "_exact_label"]
    for n in book.prefix_spelling_lengths:
        name, key = f"_prefix_label_{n}", f"_prefix_{n}"
        table = book.hint(
            book.table.where((F.col("match_kind") == "prefix") & (F.length("spelling") == n))
            .groupBy("spelling")
            .agg(F.min("label").alias(name))
            .withColumnRenamed("spelling", key)
        )
        out = out.join(table, F.substring(out[norm_col], 1, n) == table[key], "left").drop(key)
        label_cols.append(F.col(name))
        helpers.append(name)

    matched = F.coalesce(*label_cols)
    return (
        out.withColumn(f"{out_col}_mapped", F.when(F.col(source_col).isNotNull(), matched.isNotNull()))
        .withColumn(out_col, F.coalesce(matched, F.col(stripped_col)))
        .drop(*helpers)
    )


def classify_category(
    df: DataFrame,
    rules: DataFrame | CategoryRules,
    category_col: str,
    group_col: str = "broad_group",
    rank_col: str | None = "severity_rank",
) -> DataFrame:
    """Add the broad group and severity rank of a canonical category.

    A category equal to a rule label (case-sensitive) takes that label's group
    and rank. Otherwise a category starting with the label of a prefix rule
    takes that rule's group and no rank. Anything else is ``Other`` with a
    NULL rank.
    """
    book = prepare_rules(rules)
    labels = book.hint(
        book.table.groupBy("label")
        .agg(F.min("broad_group").alias("_label_group"), F.min("severity_rank").alias("_label_rank"))
        .withColumnRenamed("label", "_label_text")
    )
    out = df.join(labels, df[category_col] == labels["_label_text"], "left").drop("_label_text")

    group_cols: list[Column] = [F.col("_label_group")]
    helpers = ["_label_group", "_label_rank"]
    for n in book.prefix_label_lengths:
        name, key = f"_prefix_group_{n}", f"_plabel_{n}"
        table = book.hint(
            book.table.where((F.col("match_kind") == "prefix") & (F.length("label") == n))
            .groupBy("label")
            .agg(F.min("broad_group").alias(name))
            .withColumnRenamed("label", key)
        )
        out = out.join(table, F.substring(out[category_col], 1, n) == table[key], "left").drop(key)
        group_cols.append(F.col(name))
        helpers.append(name)

    out = out.withColumn(group_col, F.coalesce(*group_cols, F.lit(OTHER_GROUP)))
    if rank_col is not None:
        out = out.withColumn(rank_col, F.col("_label_rank").cast("int"))
    return out.drop(*helpers)
