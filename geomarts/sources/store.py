"""The operational event store: a copy of staging split by ``date`` and ``event_type``.

Ingest copies each day of a trailing window that the store does not hold
yet.  Days already present are skipped (or replaced with ``overwrite``, using
dynamic partition overwrite so other days are untouched).  All selection is
by partition predicates, so only the window's folders are listed and read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.runtime import materialize
from geomarts.schemas import RAW_EVENTS
from geomarts.sources.events import day_window, scan_events
from geomarts.sources.layout import write_partitioned


def scan_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Reads the store with the staged schema; ``date`` and ``event_type`` come from the folder names."""
    return spark.read.schema(RAW_EVENTS).option("basePath", store_path).parquet(store_path)


def _store_exists(spark: SparkSession, store_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def stored_days(spark: SparkSession, store_path: str, first: dt.date, last: dt.date) -> list[dt.date]:
    """Days of ``[first, last]`` present in the store (at most the window's length)."""
    if not _store_exists(spark, store_path):
        return []
    days = scan_store(spark, store_path).where(F.col("date").between(F.lit(first), F.lit(last))).select("date").distinct()
    return sorted(r.date for r in days.collect())


def write_store(df: DataFrame, store_path: str, overwrite: bool = False) -> None:
    """Appends (or dynamically overwrites) ``date``/``event_type`` partitions of the store."""
    write_partitioned(df, store_path, ["date", "event_type"], mode="overwrite" if overwrite else "append",
                      dynamic=overwrite)


def ingest_events(spark: SparkSession, staging_path: str, store_path: str, end_date, depth: int = 27,
                  overwrite: bool = False) -> dict:
    """Copies the ``depth`` staged days ending at ``end_date`` into the store, split by event type.

    Days the store already holds are skipped unless ``overwrite`` is set.
    Returns ``first`` and ``last`` of the window and its days by outcome:
    ``copied``, ``skipped`` (already stored) and ``missing`` (in neither place).
    """
    first, last = day_window(end_date, depth)
    before = stored_days(spark, store_path, first, last)
    staged = scan_events(spark, staging_path).where(F.col("date").between(F.lit(first), F.lit(last)))
    todo = staged if overwrite or not before else staged.where(~F.col("date").isin(before))
    cols = ["event", "lat", "lon", "date", "event_type"]
    write_store(todo.select(*cols), store_path, overwrite=overwrite)
    found = {r.date for r in staged.select("date").distinct().collect()}  # at most the days of the window
    skipped = [] if overwrite else before
    copied = sorted(found - set(skipped))
    window = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    missing = [day for day in window if day not in found and day not in before]
    return {"first": first, "last": last, "copied": copied, "skipped": skipped, "missing": missing}


def resume_ingest(spark: SparkSession, staging_path: str, store_path: str, end_date, depth: int = 27) -> None:
    """Brings every day of the window up to its staged rows, after a copy that stopped partway.

    A row staged n times and stored m times is added n - m times if that is positive, so nothing is lost or
    repeated and a second run adds nothing.  Rows are equal if all values are, missing and NaN ones
    included.  Stored rows and days outside the window stay as they are.
    """
    first, last = day_window(end_date, depth)
    cols = ["event", "lat", "lon", "date", "event_type"]
    lacking = scan_events(spark, staging_path).where(F.col("date").between(F.lit(first), F.lit(last))).select(*cols)
    if _store_exists(spark, store_path):
        stored = scan_store(spark, store_path).where(F.col("date").between(F.lit(first), F.lit(last))).select(*cols)
        lacking = lacking.exceptAll(stored)
    write_store(lacking, store_path)


def store_rows(spark: SparkSession, store_path: str) -> DataFrame:
    """Every row of the store as given, the fields of ``event`` each under its own name."""
    return scan_store(spark, store_path).select("event_type", "date", "lat", "lon", "event.*")


def ingest_audit(spark: SparkSession, staging_path: str, store_path: str, end_date, depth: int = 27,
                 overwrite: bool = False) -> DataFrame:
    """Runs the ingest and reports per window date: staged, stored before and after, status, incomplete.

    ``status`` is ``copied`` (absent before and staged), ``skipped`` (already
    stored) or ``missing`` (neither); ``incomplete`` flags a skipped day that
    holds fewer rows than staging, as left by an interrupted earlier copy.
    """
    first, last = day_window(end_date, depth)
    dates = spark.range(depth).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    staged = scan_events(spark, staging_path).where(F.col("date").between(F.lit(first), F.lit(last)))
    staged_counts = staged.groupBy("date").agg(F.count(F.lit(1)).alias("staged"))
    if _store_exists(spark, store_path):
        before_counts = scan_store(spark, store_path).where(F.col("date").between(F.lit(first), F.lit(last))).groupBy(
            "date"
        ).agg(F.count(F.lit(1)).alias("stored_before"))
    else:
        before_counts = spark.createDataFrame([], T.StructType([T.StructField("date", T.DateType()), T.StructField("stored_before", T.LongType())]))
    before = dates.join(staged_counts, "date", "left").join(before_counts, "date", "left").select(
        "date",
        F.coalesce("staged", F.lit(0)).cast("long").alias("staged"),
        F.coalesce("stored_before", F.lit(0)).cast("long").alias("stored_before"),
    )
    # The counts must describe the store before this run writes to it.
    before = materialize(before)
    ingest_events(spark, staging_path, store_path, end_date, depth, overwrite)
    after_counts = scan_store(spark, store_path).where(F.col("date").between(F.lit(first), F.lit(last))).groupBy(
        "date"
    ).agg(F.count(F.lit(1)).alias("stored_after"))
    status = (
        F.when((F.col("stored_before") > 0) & F.lit(not overwrite), F.lit("skipped"))
        .when(F.col("staged") > 0, F.lit("copied"))
        .otherwise(F.lit("missing"))
    )
    out = before.join(after_counts, "date", "left").select(
        "date", "staged", "stored_before",
        F.coalesce("stored_after", F.lit(0)).cast("long").alias("stored_after"),
        status.alias("status"),
    )
    return out.withColumn(
        "incomplete", (F.col("status") == "skipped") & (F.col("stored_before") < F.col("staged"))
    )
