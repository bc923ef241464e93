"""The corpus jobs with their production settings, over a folder of tables.

Each takes ``(spark, folder)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic)
and ``embeddings`` (vec_id, embedding). Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.centroid_clusters import cluster_vectors
from casemart.llm.decontamination import find_benchmark_text
from casemart.llm.language_id import identify_language, train_language_model
from casemart.llm.language_model import score_texts
from casemart.llm.near_duplicates import near_duplicates
from casemart.llm.nearest_vectors import nearest_vectors
from casemart.llm.packing import pack_documents
from casemart.llm.personal_data import find_personal_data
from casemart.llm.quality import filter_quality
from casemart.llm.repeated_text import remove_repeated_text
from casemart.llm.sampling import remainder
from casemart.llm.token_counts import count_tokens
from casemart.llm.toxicity import score_toxicity, train_toxicity_model


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, judged against its language and source."""
    return filter_quality(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    scored = score_toxicity(docs, train_toxicity_model(docs.where(~held_out), _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = identify_language(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    held_out = remainder("doc_id", 7) == 2
    scored = score_texts(_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text found in each document."""
    return find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return find_personal_data(_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines and long passages that an earlier one has."""
    return remove_repeated_text(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
