"""Writing the marts: users, zones and friends, together or one at a time.

Marts are snapshots: each run replaces the folder's content.  The refresh
job deduplicates, flattens and locates the log once, writes that narrow table to
the shared checkpoint folder, and builds all three marts from it, so the
full-width scan, the shuffle of the payload and the zone search happen once per
refresh and a lost executor never forces them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import mobility, quality, social, zones
from geomarts.operators.normalize import distinct_flat_columns
from geomarts.plans.lake import Lake
from geomarts.runtime import Scratch, materialize
from geomarts.sources.layout import write_partitioned
from geomarts.sources.zones import ZoneCatalog

# Columns of the flat event that the marts read.
MART_COLUMNS = ("event_type", "date", "event_ts", "message_from", "message_to", "subscriber", "channel", "lat", "lon")


def write_mart(df: DataFrame, path: str) -> None:
    """Replaces the content of an unpartitioned Parquet mart folder."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Writes a mart and returns the rows as stored, so callers see exactly what was written."""
    write_mart(df, path)
    return df.sparkSession.read.parquet(path)


def located_log(distinct_flat: DataFrame, zone_catalog: ZoneCatalog) -> DataFrame:
    """The flat log with ``near``, each row's nearest zone (see ``ZoneCatalog.with_nearest``), NULL without a position."""
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    # Rows without a position are searched at (0, 0), so that the log is read once.
    searched = distinct_flat.withColumns({"_lat": F.when(placed, F.col("lat")).otherwise(0.0),
                                          "_lon": F.when(placed, F.col("lon")).otherwise(0.0)})
    found = zone_catalog.with_nearest(searched, "_lat", "_lon").drop("_lat", "_lon")
    return found.withColumn("near", F.when(placed, F.col("near")))


def build_marts(log: DataFrame, zone_catalog: ZoneCatalog, as_of=None,
                keep: Callable[[DataFrame], DataFrame] = materialize) -> dict[str, DataFrame]:
    """The three marts from one deduplicated ``located_log`` (best materialised, as each mart reads it).

    ``keep`` writes an intermediate table that a mart reads twice.
    """
    located = log.where("near is not null")
    stays = mobility.city_stays(keep(mobility.located_minutes(mobility.usable_messages(located))))
    zoned = located.withColumn("zone_id", F.col("near.zone_id"))
    points = keep(social.located_subscriptions(zoned, "zone_id").distinct())
    return {
        "users": mobility.user_mart(stays),
        "zones": zones.zone_mart(zoned),
        "friends": social.friend_recommendations(log, zone_catalog, as_of=as_of, points=points),
    }


def refresh_marts(spark: SparkSession, events_path: str, zones_path: str, out_dir: str,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuilds ``users``, ``zones`` and ``friends`` under ``out_dir``; returns ``mart, rows`` as written."""
    lake = Lake(spark, events_path=events_path, zones_path=zones_path)
    catalog = lake.zones
    with Scratch(spark, "refresh") as scratch:
        shared = scratch.keep(located_log(distinct_flat_columns(lake.raw(), *MART_COLUMNS), catalog))
        built = build_marts(shared, catalog, as_of=as_of, keep=scratch.keep)
        paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in built}
        # The marts are independent: submitting the three writes together lets
        # the scheduler fill the cluster with all of their tasks at once.
        with ThreadPoolExecutor(max_workers=len(built)) as pool:
            for f in [pool.submit(write_mart, df, paths[name]) for name, df in built.items()]:
                f.result()
    counts = [
        spark.read.parquet(p).groupBy().count().select(F.lit(name).alias("mart"), F.col("count").alias("rows"))
        for name, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarantine_bad_events(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Writes passing rows to ``clean_path`` and failing rows with ``reason`` to ``quarantine_path``.

    Returns failing rows per ``date, event_type, reason``, counted from the
    quarantine folder as written.
    """
    with Scratch(spark, "quarantine") as scratch:
        passing, failing = quality.quarantine_split(raw, keep=scratch.keep)
        write_partitioned(passing, clean_path, ["date"])
        write_partitioned(failing, quarantine_path, ["reason"])
    # A clean log leaves no file to infer the columns from.
    stored = spark.read.schema(raw.schema.add("reason", "string")).parquet(quarantine_path)
    return stored.groupBy("date", "event_type", "reason").agg(F.count(F.lit(1)).alias("rows"))
