"""Channel reports: audience size, reach per zone and weekly growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.timefmt import week_start
from geomarts.operators.social import located_subscriptions
from geomarts.sources.zones import ZoneCatalog

# A sum of unit vectors shorter than this share of their number has no direction: they cancel out.
NO_DIRECTION = 1e-12


def channel_sizes(distinct_flat: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Per channel: subscription rows, distinct subscribers, located subscribers and zones reached.

    Expects exact copies already removed.  This is the skew report for the
    channel pairing: ``located_subscribers`` squared bounds its work.
    """
    subs = distinct_flat.where((F.col("event_type") == "subscription") & F.col("channel").isNotNull())
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    # The search runs on every row (a missing position is searched as 0, 0) and its result is used where there is one.
    placed = subs.select(
        "channel", "subscriber", located.alias("located"),
        F.coalesce("lat", F.lit(0.0)).alias("lat"), F.coalesce("lon", F.lit(0.0)).alias("lon"),
    )
    rows = zones.with_nearest(placed).withColumn("zone_id", F.when(F.col("located"), F.col("near.zone_id")))
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("subscriber").alias("subscribers"),
        F.count_distinct(F.when(F.col("located"), F.col("subscriber"))).alias("located_subscribers"),
        F.count_distinct("zone_id").alias("zones"),
    )


def channel_zone_audience(points: DataFrame) -> DataFrame:
    """Distinct located subscribers per channel and zone (a user in two zones counts in both)."""
    return points.groupBy("channel", "zone_id").agg(F.count_distinct("user_id").alias("subscribers"))


def channel_weekly_new_subscribers(flat: DataFrame) -> DataFrame:
    """Subscribers joining each channel per week, a join being a user's earliest timed subscription to it."""
    subs = flat.where(
        (F.col("event_type") == "subscription")
        & F.col("channel").isNotNull()
        & F.col("subscriber").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    joins = subs.groupBy("channel", "subscriber").agg(F.min("event_ts").alias("joined"))
    return joins.groupBy("channel", week_start(F.to_date("joined")).alias("week")).agg(
        F.count(F.lit(1)).alias("new_subscribers")
    )


def channel_geo_spread(distinct_flat: DataFrame) -> DataFrame:
    """Per channel: subscription points, their centroid on the sphere, and mean and greatest distance from it.

    The centroid is the direction of the sum of the points' unit vectors, so it needs no map projection
    and sums merge across tasks.  Points that all share one position have it as centroid, exactly.  If
    the vectors cancel out there is no centroid and no distance.  Expects exact copies already removed.
    """
    spots = located_subscriptions(distinct_flat).groupBy("channel", "lat", "lon").agg(F.count("*").alias("n"))
    p, lam, n = F.radians("lat"), F.radians("lon"), F.col("n")
    sums = spots.groupBy("channel").agg(
        F.sum("n").alias("points"), F.count("*").alias("spots"), F.first("lat").alias("lat"), F.first("lon").alias("lon"),
        F.sum(n * F.cos(p) * F.cos(lam)).alias("x"), F.sum(n * F.cos(p) * F.sin(lam)).alias("y"), F.sum(n * F.sin(p)).alias("z"),
    )
    flat_length = F.hypot("x", "y")
    directed = F.hypot(flat_length, "z") > F.col("points") * NO_DIRECTION
    one = F.col("spots") == 1
    centroids = sums.select(
        "channel", "points",
        F.when(one, F.col("lat")).when(directed, F.degrees(F.atan2("z", flat_length))).alias("centroid_lat"),
        F.when(one, F.col("lon")).when(directed, F.degrees(F.atan2("y", "x"))).alias("centroid_lon"),
    )
    km = haversine_km("centroid_lat", "centroid_lon", "lat", "lon")
    return spots.join(centroids, "channel").groupBy("channel", "points", "centroid_lat", "centroid_lon").agg(
        (F.sum(km * n) / F.col("points")).alias("mean_km"), F.max(km).alias("max_km")
    )
