"""Data-quality checks of the staged log: profiles and a quarantine split.

Both start by counting exact copies before the shuffle, so a row delivered many
times is counted, not carried, into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.ids import digits_to_long
from geomarts.functions.timefmt import parse_event_time
from geomarts.operators.normalize import row_digest
from geomarts.schemas import EVENT_TYPES


def _event_ts() -> Column:
    return F.coalesce(parse_event_time(F.col("event.datetime")), parse_event_time(F.col("event.message_ts")))


def _bad_text(c: Column) -> Column:
    return c.isNotNull() & parse_event_time(c).isNull()


def _whole_copy_counts(raw: DataFrame) -> DataFrame:
    """All columns of each distinct raw row with ``n``, the number of times it was delivered.

    A hash table of all rows of a large file would fill a task's memory.  Copies are counted batch by batch
    instead, so a row delivered very often stays cheap, and then among rows sorted by digest.
    """
    rows = raw.withColumn("_digest", row_digest(raw))
    counted = T.StructType([*rows.schema.fields, T.StructField("n", T.LongType())])

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("_digest").dictionary_encode().indices.to_numpy()
            _, first, n = np.unique(digests, return_index=True, return_counts=True)
            yield batch.take(pa.array(first)).append_column("n", pa.array(n, pa.int64()))

    same = Window.partitionBy("_digest").orderBy("_digest")
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.mapInArrow(count_in_batches, counted).withColumns({
        "n": F.sum("n").over(everywhere), "_copy": F.row_number().over(same)
    }).where("_copy = 1").drop("_digest", "_copy")


def copy_counts(raw: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of each distinct raw row with ``n``, the number of times it was delivered.

    Rows are told apart by their digest (``row_digest``), so only it and ``columns`` are
    held in memory and shuffled.  Without ``columns`` the rows are returned whole.
    """
    if not columns:
        return _whole_copy_counts(raw)
    rows = raw.select(*columns, row_digest(raw).alias("_digest"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).drop("_digest")


def event_quality_profile(raw: DataFrame) -> DataFrame:
    """Per staging date and event type: rows, copies, missing and bad times, missing positions, late arrivals."""
    ts = _event_ts()
    lag_days = F.datediff(F.col("date"), F.to_date(ts))
    no_pos = F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")
    flags = copy_counts(
        raw, F.col("date"), F.col("event_type"),
        ts.isNull().alias("no_time"),
        (_bad_text(F.col("event.datetime")) | _bad_text(F.col("event.message_ts"))).alias("bad_time"),
        no_pos.alias("no_position"),
        (ts.isNotNull() & (lag_days > 0)).alias("late"),
        F.when(ts.isNotNull(), F.greatest(lag_days, F.lit(0))).alias("late_days"),
    )

    def w(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    return flags.groupBy("date", "event_type").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("copies"),
        w(F.col("no_time")).alias("no_time"),
        w(F.col("bad_time")).alias("bad_time"),
        w(F.col("no_position")).alias("no_position"),
        w(F.col("late")).alias("late"),
        F.max("late_days").cast("int").alias("max_late_days"),
    )


def failure_reason() -> Column:
    """First failing check of a distinct raw row other than being a copy, or NULL if it passes."""
    kind = F.col("event_type")

    def e(field: str) -> Column:
        return F.col(f"event.{field}")

    no_actor = (
        ((kind == "message") & e("message_from").isNull())
        | ((kind == "reaction") & (digits_to_long(e("reaction_from")).isNull() | e("message_id").isNull()))
        | ((kind == "subscription") & (digits_to_long(e("user")).isNull() | e("subscription_channel").isNull()))
    )
    return (
        F.when(kind.isNull() | ~kind.isin(*EVENT_TYPES), F.lit("bad_type"))
        .when(_event_ts().isNull(), F.lit("no_time"))
        .when(no_actor, F.lit("no_actor"))
    )


# Copies of one row are regenerated in chunks of this size, each chunk in its own task.
COPY_CHUNK = 100_000


def expand_copies(groups: DataFrame, data_cols: list[str], chunk: int = COPY_CHUNK) -> DataFrame:
    """The ``n - 1`` surplus copies of each distinct row, as rows with reason ``copy``.

    A row delivered millions of times would be expanded by one task; the
    surplus is first cut into chunks of at most ``chunk`` copies, the chunks
    are spread over partitions by a hash of (row, chunk), and each is expanded
    where it lands.
    """
    surplus = F.col("n") - 1
    chunks = groups.where(F.col("n") > 1).select(
        *data_cols, "n", F.explode(F.sequence(F.lit(0).cast("long"), ((surplus - 1) / chunk).cast("long"))).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("long"), surplus - F.col("_chunk") * chunk)
    spread = chunks.repartition(*data_cols, "_chunk")
    return spread.select(
        *data_cols, F.lit("copy").alias("reason"), F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")
    ).drop("_copy")


def quarantine_split(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Splits the log into passing rows (one of each set of copies) and failing rows with a ``reason``.

    Of n equal rows, n - 1 fail as ``copy``; the remaining one is checked for
    a known type, a valid time and an actor, in that order.  A missing
    position is not a failure.  Copies are counted map-side and regenerated
    from the count (``expand_copies``), never gathered.  ``keep`` may write the
    grouped rows, which both results read, so the log is scanned once.
    """
    g = keep(copy_counts(raw).withColumn("reason", failure_reason()))
    data_cols = raw.columns
    passing = g.where(F.col("reason").isNull()).select(*data_cols)
    first_fail = g.where(F.col("reason").isNotNull()).select(*data_cols, "reason")
    return passing, first_fail.unionByName(expand_copies(g, data_cols))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Failing rows per staging date, event type and reason, computed from copy counts without expanding them."""
    g = copy_counts(raw, F.col("date"), F.col("event_type"), failure_reason().alias("reason"))
    firsts = g.where(F.col("reason").isNotNull()).select("date", "event_type", "reason", F.lit(1).cast("long").alias("k"))
    copies = g.where(F.col("n") > 1).select("date", "event_type", F.lit("copy").alias("reason"), (F.col("n") - 1).alias("k"))
    return firsts.unionByName(copies).groupBy("date", "event_type", "reason").agg(F.sum("k").cast("long").alias("rows"))
