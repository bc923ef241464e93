"""The corpus pipeline stage by stage, on a few made-up documents with nulls, repeats and clashing columns."""

from __future__ import annotations

import importlib.util
import random
from pathlib import Path

import pytest

from casemart.sources.store import run_folder

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "dropped_id int, of_group string, last_of_group string, marked int, hit_words int")
PACKED = {"doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"}


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


@pytest.fixture(scope="module")
def folder(spark):
    """Two made-up languages with words of their own; a near copy, a benchmark passage and an address."""
    source = random.Random(4)
    words = {lang: ["".join(source.choice(letters) for _ in range(6)) for _ in range(80)] for lang, letters in (("aa", "abcdeo"), ("bb", "wxyzui"))}
    rows = [(i, " ".join(source.choice(words[lang]) for _ in range(60)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    question = " ".join(rows[2][1].split()[10:25])
    rows += [(100, rows[0][1] + " abcabc", "aa"), (101, None, "aa"), (102, "", None), (103, "12 34 !", "bb"), (104, rows[1][1] + " write to kim@example.org", "bb")]
    rows[1] = (1, rows[3][1][::-1], "bb")
    rows += [rows[5]]  # a row that is there twice
    out = run_folder(spark, "test-pipeline")
    spark.createDataFrame([(*r, "s", len(r[1] or ""), 1, "g", "h", 2, 3) for r in rows], SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, question


def test_each_stage_decides_and_keeps_the_columns(spark, pipeline, folder):
    path, question = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, path)
        docs.write.parquet(f"{run_folder(spark, 'test-stage')}/docs")
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: [r["doc_id"] for r in rows] for name, rows in seen.items()}
    assert not {101, 102, 103} & set(ids["language"]) and {0, 2, 100, 104} <= set(ids["language"])
    assert ids["near duplicates"].count(0) == 1 and 100 not in ids["near duplicates"]
    texts = {r["doc_id"]: r["text"] for r in seen["benchmark"]}
    assert question not in texts[2] and len(texts[2].split()) == 45
    assert all(r["n_chars"] == len(r["text"]) for r in seen["personal data"])
    assert not any("kim@example.org" in r["text"] for r in seen["personal data"])
    assert set(seen["packing"][0].asDict()) >= PACKED and set(ids["packing"]) == set(ids["personal data"])


def test_the_whole_run_and_an_empty_table(spark, pipeline, folder):
    path, _ = folder
    assert pipeline.run(spark, path).count() > 0
    empty = run_folder(spark, "test-pipeline-empty")
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{path}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert pipeline.run(spark, empty).count() == 0
