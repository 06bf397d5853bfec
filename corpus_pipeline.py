"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns what it
keeps, in the columns of the documents table; the last returns the packed
sequences.  Between stages the documents are written as Parquet and read again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.decontamination import contaminated
from geomarts.llm.packing import pack_documents
from geomarts.llm.quality_model import train_quality_model, with_quality_score
from geomarts.llm.simhash import near_duplicate_rows, text_hash
from geomarts.llm.substring_dedup import without_repeats
from geomarts.llm.tokens import default_tokenizer
from geomarts.runtime import Scratch, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null, empty and repeated texts are scored like any other."""
    docs = docs.select(*COLUMNS)
    model = train_quality_model(docs, _table(spark, sf_dir, "labels"))
    return with_quality_score(docs, model).where("quality_score >= 0.7").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; a repeated row stays once.

    Different texts under one id are judged each for itself.  Null and blank texts are copies of each
    other; rows with a null id stay as they are; an empty table gives an empty one.
    """
    docs = docs.select(*COLUMNS)
    groups = near_duplicate_rows(docs, shingle_words=3, max_distance=2)
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("is_first").alias("any_first"))
    copies = rows.where("not any_first").select("doc_id")
    repeated = rows.where("any_first and rows > 1").select("doc_id")
    # Of several texts with one id and fingerprint any may stay; it is the one with the smallest hash.
    firsts = groups.where("is_first").join(repeated, "doc_id", "left_semi").groupBy("doc_id", "fingerprint").agg(
        F.min("text_hash").alias("text_hash")
    )
    name = ["doc_id", "text_hash"]
    once = docs.join(repeated, "doc_id", "left_semi").withColumn("text_hash", text_hash(F.col("text"))).join(
        firsts.hint("merge"), name, "left_semi"
    ).dropDuplicates(name).select(*COLUMNS)
    return docs.join(copies.unionByName(repeated), "doc_id", "left_anti").select(*COLUMNS).unionByName(once)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur elsewhere; those left blank by it go.

    A character of which only a part was cut goes whole.  Null and empty texts stay, as empty ones.
    """
    left = without_repeats(docs.select(*COLUMNS), window=200, carried=("lang", "source", "n_chars"))
    # Cuts can split a character; what is left of it is no valid text and reads as U+FFFD.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    changed = left.withColumn("text", cut).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return changed.withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; null and empty texts have none."""
    docs = docs.select(*COLUMNS)
    leaks = contaminated(docs, _table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, default_tokenizer(), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated text removal", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed sequences."""
    docs = _table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            kept = scratch.keep(stage(spark, docs, sf_dir))
            scratch.drop(docs)
            docs = kept
        return materialize(STAGES[-1][1](spark, docs, sf_dir), "sequences")
