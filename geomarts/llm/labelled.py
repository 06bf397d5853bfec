"""Labelled training rows for the document classifiers, and the split that keeps test rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for documents whose labels no model may learn from: a fixed quarter, chosen by the id's CRC-32."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` (binary) and ``label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hash of the id, so the choice is stable and does not
    follow the order or the source of the documents.  Null labels are skipped; of several labels
    of one document the highest counts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows rows of two numbers: the only side that is broadcast.
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(
        F.broadcast(chosen), "doc_id"
    )
