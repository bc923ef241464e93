"""Generic operators on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from casemart.operators.lookup import bounded_broadcast, canonicalize_category, classify_category, prepare_rules
from casemart.operators.merge import merge_upsert
from casemart.operators.numbering import dense_number
from casemart.operators.topk import top_k, top_k_per_group
from casemart.schemas import RULES_SCHEMA


def test_dense_number_is_gapless_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = [r["n"] for r in dense_number(df, ["v"], "n", start=10).orderBy("v").collect()]
    assert got == list(range(10, 5010))


def test_dense_number_keeps_the_scan_parallel(spark):
    plan = dense_number(spark.range(0, 10, 1, 7), ["id"], "n")._jdf.queryExecution().toString()
    assert "Coalesce" not in plan


def test_dense_number_accepts_sort_expressions(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "v string")
    got = {r["v"]: r["n"] for r in dense_number(df, [F.col("v").asc_nulls_first()], "n").collect()}
    assert got == {None: 1, "a": 2, "b": 3}


def test_merge_replaces_matched_keys_null_safely_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("1", "a", 1), ("1", None, 2), ("2", "b", 3)], "k1 string, k2 string, v int")
    source = spark.createDataFrame([("1", None, 20), ("1", None, 21), ("3", "c", 30)], "k1 string, k2 string, v int")
    got = sorted((tuple(r) for r in merge_upsert(target, source, ["k1", "k2"]).collect()), key=str)
    assert got == sorted([("1", "a", 1), ("2", "b", 3), ("1", None, 20), ("1", None, 21), ("3", "c", 30)], key=str)
    again = merge_upsert(merge_upsert(target, source, ["k1", "k2"]), source, ["k1", "k2"])
    assert sorted((tuple(r) for r in again.collect()), key=str) == got


def _rules(spark):
    # Made-up rules: two prefixes of different lengths and one exact spelling.
    return spark.createDataFrame(
        [("theft", "prefix", "Theft", "Property", 3), ("theft of car", "prefix", "Car Theft", "Property", 2),
         ("theft", "exact", "Plain Theft", "Property", 4), ("fraud", "exact", "Fraud", "Fiscal", 1)],
        RULES_SCHEMA,
    )


def test_exact_rules_win_then_the_longest_prefix(spark):
    rules = prepare_rules(_rules(spark))
    df = spark.createDataFrame([(" THEFT ",), ("Theft of car parts",), ("theft of bike",), ("  ",), (None,),
                                ("Arson",)], "c string")
    got = {r["c"]: (r["out"], r["out_mapped"]) for r in canonicalize_category(df, rules, "c", "out").collect()}
    assert got == {" THEFT ": ("Plain Theft", True), "Theft of car parts": ("Car Theft", True),
                   "theft of bike": ("Theft", True), "  ": ("", False), None: (None, None), "Arson": ("Arson", False)}


def test_classification_by_label_then_prefix_label(spark):
    rules = prepare_rules(_rules(spark))
    df = spark.createDataFrame([("Fraud",), ("Theft, other",), ("FRAUD",)], "c string")
    got = {r["c"]: (r["g"], r["r"]) for r in classify_category(df, rules, "c", "g", "r").collect()}
    assert got == {"Fraud": ("Fiscal", 1), "Theft, other": ("Property", None), "FRAUD": ("Other", None)}


def test_bounded_broadcast_hints_only_small_tables(spark):
    small = bounded_broadcast(spark.range(10), max_rows=100)
    large = bounded_broadcast(spark.range(1000), max_rows=100)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()


def test_top_k_orders_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, n int")
    got = [(r["rank"], r["name"]) for r in top_k(df, [F.col("n").desc(), F.col("name")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    per = top_k_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.col("n").desc(), F.col("name")], 2)
    assert sorted(r["name"] for r in per.collect()) == ["a", "c"]
