"""Assigning events to their nearest zone, and the distance reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import is_position
from geomarts.operators.normalize import distinct_flat_events
from geomarts.sources.zones import ZoneCatalog


def attach_nearest_zone(df: DataFrame, zones: ZoneCatalog, lat: str = "lat", lon: str = "lon",
                        with_timezone: bool = False) -> DataFrame:
    """Adds ``zone_id, city, distance_km`` (and ``timezone``) of the zone nearest to each position.

    Rows must have a position.  There is no maximum distance.
    """
    out = zones.with_nearest(df, lat, lon, "_near")
    cols = [c for c in df.columns] + [
        F.col("_near.zone_id").alias("zone_id"),
        F.col("_near.city").alias("city"),
        F.col("_near.distance_km").alias("distance_km"),
    ]
    if with_timezone:
        cols.append(F.col("_near.timezone").alias("timezone"))
    return out.select(*cols)


def locate_events(raw: DataFrame, zones: ZoneCatalog, with_timezone: bool = False) -> DataFrame:
    """Distinct raw rows with a position, flattened, each with its nearest zone and distance."""
    flat = distinct_flat_events(raw, located_only=True)
    return attach_nearest_zone(flat, zones, with_timezone=with_timezone)


def event_row_ids(raw: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Every raw row with a position (copies kept), its nearest zone and a unique BIGINT ``event_id``.

    ``monotonically_increasing_id`` is unique across partitions without a
    shuffle; its values depend on the partitioning and are not stable between
    runs, which is why the id never reaches a mart.
    """
    rows = raw.where(is_position("lat", "lon")).select("event_type", "date", "lat", "lon")
    located = attach_nearest_zone(rows, zones)
    return located.select(
        F.monotonically_increasing_id().alias("event_id"), "event_type", "date", "zone_id"
    )


def border_events(located: DataFrame, zones: ZoneCatalog, margin_km: float = 0.5) -> DataFrame:
    """Located rows whose second-nearest zone is less than ``margin_km`` farther than the nearest.

    The second zone is the next in (distance, zone id) order.
    """
    near = zones.with_nearest_two(located.select("event_type", "date", "lat", "lon"), margin_km)
    return near.select(
        "event_type", "date", "lat", "lon",
        F.col("first.zone_id").alias("zone_id"), F.col("second.zone_id").alias("second_zone_id"),
        F.col("first.distance_km").alias("distance_km"), F.col("second.distance_km").alias("second_km"),
    )


def distance_rounded(points: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Every point paired with every zone, the distance rounded to 10 m (halves away from zero)."""
    return zones.with_every_zone(points).select(
        "user_id", "minute", "lat", "lon", "zone_id", F.round("distance_km", 2).alias("distance_km")
    )
