"""The corpus operators applied to the tables of one folder, each with its production settings.

Every function takes the session and a folder with ``documents.parquet`` and,
where needed, ``labels.parquet`` and ``benchmark.parquet``, and returns one row
per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import decontamination, embedding_links, licenses, packing, quality_model, quality_rules, simhash, substring_dedup
from geomarts.llm import token_counts, token_files, toxicity
from geomarts.llm.tokens import default_tokenizer
from geomarts.runtime import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether the rules keep it."""
    return quality_rules.quality_rules(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train_quality_model(docs, _table(spark, folder, "labels"))
    return quality_model.quality_scores(docs, model, threshold=0.7)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token files and returns each document's place in them, read back."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, default_tokenizer(), end_id=0)
    return token_files.read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learned toxicity score of every document, with the sentences to blame."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, _table(spark, folder, "labels"))
    return toxicity.toxicity_scores(docs, model, threshold=0.3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document: its place in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer(), capacity=1024, end_id=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds 512."""
    return token_counts.token_counts(_table(spark, folder, "documents"), default_tokenizer(), limit=512)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are cut."""
    left = substring_dedup.without_repeats(_table(spark, folder, "documents"), window=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every vector in ``embeddings.parquet``: cosine of 0.95 or more."""
    return embedding_links.embedding_links(_table(spark, folder, "embeddings"), least=0.95)
