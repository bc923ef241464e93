"""Prepare a corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the one before
has kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.decontamination import remove_benchmark_text
from casemart.llm.jobs import tokenizer_file
from casemart.llm.language_id import UNDETERMINED, identify_language, train_language_model
from casemart.llm.near_duplicates import near_duplicates
from casemart.llm.packing import pack_documents
from casemart.llm.personal_data import redact_personal_data
from casemart.llm.storage import stored

#: Documents whose likeliest language is less likely than this have no clear language.
LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents by id. Documents without an id stay."""
    return docs.join(stored(ids.toDF("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the text lengths up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    found = identify_language(docs, train_language_model(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)).select("doc_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")).select("doc_id"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those that are mostly benchmark text."""
    return _measured(remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark", remove_benchmark),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
