"""Scans of the event log under a declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.schemas import RAW_EVENTS


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Reads an event log (a Parquet file or a ``date=``/``event_type=`` partitioned folder).

    The schema is declared rather than inferred, so nested-field pruning and
    filter pushdown reach the Parquet reader and unexpected footer types fail
    loudly instead of changing results.
    """
    return spark.read.schema(RAW_EVENTS).parquet(path)


def day_window(end_date, depth: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``depth`` days ending at ``end_date``, inclusive."""
    if depth < 1:
        raise ValueError("depth must be at least 1")
    end = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    return end - dt.timedelta(days=depth - 1), end


def scan_event_days(spark: SparkSession, path: str, end_date, depth: int) -> DataFrame:
    """The days of the window only; on a ``date=`` layout the predicate prunes whole folders."""
    first, last = day_window(end_date, depth)
    return scan_events(spark, path).where(F.col("date").between(F.lit(first), F.lit(last)))
