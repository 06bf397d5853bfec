"""Contacts between users and friend recommendations for nearby co-subscribers.

The radius join is the expensive step.  Instead of forming every pair of
subscribers of a channel and measuring each, points are placed in 3-D cubes;
only points of the same channel whose cubes are within the radius are paired,
and the exact distance filter runs on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_cube_cell, unit_cube_reach
from geomarts.functions.timefmt import utc_to_local
from geomarts.operators.locate import attach_nearest_zone
from geomarts.sources.zones import ZoneCatalog

RADIUS_KM = 1.0
# Side of a cube in radii.  Larger cubes copy fewer points to neighbouring cubes, smaller ones form fewer pairs.
_CUBE_RADII = 4


def located_subscriptions(flat: DataFrame, *more: str) -> DataFrame:
    """``channel, user_id, lat, lon`` and ``more`` columns of subscriptions with a position, a channel and a subscriber.

    Rows may repeat.
    """
    return flat.where(
        (F.col("event_type") == "subscription")
        & F.col("channel").isNotNull()
        & F.col("subscriber").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).select("channel", F.col("subscriber").alias("user_id"), "lat", "lon", *more)


def subscription_points(flat: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Distinct located subscriptions with their zone."""
    return attach_nearest_zone(located_subscriptions(flat).distinct(), zones)


def co_subscribers(points: DataFrame) -> DataFrame:
    """Per channel: distinct located subscribers and the number of unordered pairs they form."""
    per = points.groupBy("channel").agg(F.count_distinct("user_id").alias("subscribers"))
    return per.select("channel", "subscribers", (F.col("subscribers") * (F.col("subscribers") - 1) / 2).cast("long").alias("pairs"))


def nearby_point_pairs(points: DataFrame, radius_km: float = RADIUS_KM, carried: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of points on one channel, ``user_left < user_right``, strictly closer than ``radius_km``.

    Columns: ``channel, user_left, user_right, zone_id`` (the zone of
    ``user_left``'s point) and the ``carried`` columns of that point.  The left user's point is looked for in its own
    cube, the right user's in every cube within the radius, so two points are
    compared once.  Users with several points can meet several times; callers
    take distinct rows.
    """
    side = radius_km * _CUBE_RADII

    def filed(name: str, *cube: Column) -> list[Column]:
        # One number stands for a channel's cube; should two share it, the channels are compared below.
        return [F.xxhash64("channel", *cube).alias("cube"),
                *[F.col(c).alias(f"{name}_{c}") for c in ("channel", "user_id", "lat", "lon")]]

    a = points.select(*filed("a", *unit_cube_cell("lat", "lon", side)), "zone_id", *carried)
    near = points.select("channel", "user_id", "lat", "lon")
    for name, cubes in zip(("cx", "cy", "cz"), unit_cube_reach("lat", "lon", side, radius_km)):
        near = near.withColumn(name, F.explode(cubes))
    b = near.select(*filed("b", F.col("cx"), F.col("cy"), F.col("cz")))
    # Spark estimates the copied points at the size of the table; the hint keeps them from being broadcast.
    close = a.join(b.hint("merge"), "cube").where(
        (F.col("a_user_id") < F.col("b_user_id")) & (F.col("a_channel") == F.col("b_channel"))
        & (haversine_km("a_lat", "a_lon", "b_lat", "b_lon") < radius_km)
    )
    return close.select(
        F.col("a_channel").alias("channel"), F.col("a_user_id").alias("user_left"),
        F.col("b_user_id").alias("user_right"), "zone_id", *carried,
    )


def nearby_subscribers(points: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Distinct ``(user_left, user_right, zone_id)`` of nearby co-subscribers, contacts not removed."""
    return nearby_point_pairs(points, radius_km).select("user_left", "user_right", "zone_id").distinct()


def _messages_with_recipient(flat: DataFrame) -> DataFrame:
    return flat.where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
    )


def contact_pairs(flat: DataFrame) -> DataFrame:
    """Distinct directed pairs of users who exchanged a message, in both directions."""
    both = _messages_with_recipient(flat).select(
        F.explode(
            F.array(
                F.struct(F.col("message_from").alias("user_left"), F.col("message_to").alias("user_right")),
                F.struct(F.col("message_to").alias("user_left"), F.col("message_from").alias("user_right")),
            )
        ).alias("p")
    )
    return both.select("p.user_left", "p.user_right").distinct()


def undirected_contacts(flat: DataFrame) -> DataFrame:
    """Distinct ``(user_a < user_b)`` pairs that exchanged a message either way; half the size of the directed set."""
    m = _messages_with_recipient(flat).where(F.col("message_from") != F.col("message_to"))
    return m.select(
        F.least("message_from", "message_to").alias("user_a"),
        F.greatest("message_from", "message_to").alias("user_b"),
    ).distinct()


def last_message_time(flat: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Each sender's latest message time (``ts_col``), with or without a position: ``user_id, last_ts``."""
    m = flat.where((F.col("event_type") == "message") & F.col("message_from").isNotNull() & F.col(ts_col).isNotNull())
    return m.groupBy(F.col("message_from").alias("user_id")).agg(F.max(ts_col).alias("last_ts"))


def _distinct_by_pair(pairs: DataFrame) -> DataFrame:
    """Distinct rows that start with ``user_left, user_right``, dealt and sorted by these two.

    Later steps on pairs need neither shuffle nor sort them again, and no task holds a hash table of its pairs.
    """
    same = Window.partitionBy(*pairs.columns).orderBy("user_left")
    dealt = pairs.repartition("user_left", "user_right")
    return dealt.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def _without_contacts(pairs: DataFrame, flat: DataFrame) -> DataFrame:
    """Rows of ``pairs`` whose two users never exchanged a message."""
    contacts = undirected_contacts(flat)
    return pairs.join(
        contacts,
        (pairs.user_left == contacts.user_a) & (pairs.user_right == contacts.user_b),
        "left_anti",
    )


def friend_recommendations(flat: DataFrame, zones: ZoneCatalog, radius_km: float = RADIUS_KM,
                           as_of: dt.date | str | None = None, points: DataFrame | None = None) -> DataFrame:
    """Nearby co-subscribers who never exchanged a message, with the run date and the left user's local time.

    ``local_time`` is the left user's latest message time as ``HH:mm:ss`` in
    the time zone of the row's zone, NULL if they never sent a timed message.
    ``processed_dttm`` is ``as_of`` (today's date when omitted).  ``points``
    may pass precomputed ``subscription_points``; they are read on both sides
    of the pairing, so a materialised frame avoids computing them twice.
    """
    if points is None:
        points = subscription_points(flat, zones)
    # There are far fewer points than pairs, so the left user's last message is looked up before pairing.
    timed = points.join(last_message_time(flat), "user_id", "left")
    near = _distinct_by_pair(nearby_point_pairs(timed, radius_km, carried=("last_ts",)).drop("channel"))
    recs = zones.with_fields(_without_contacts(near, flat), "zone_id", timezone="timezone")
    run_date: Column = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    local = F.date_format(utc_to_local(F.col("last_ts"), "timezone"), "HH:mm:ss")
    return recs.select(
        "user_left", "user_right", run_date.alias("processed_dttm"), "zone_id", local.alias("local_time")
    )


def recommendations_per_zone(recs: DataFrame) -> DataFrame:
    """Per zone: recommendation rows and distinct users on either side of them."""
    sides = recs.select("zone_id", F.explode(F.array("user_left", "user_right")).alias("user_id"))
    return sides.groupBy("zone_id").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("recommendations"),
        F.count_distinct("user_id").alias("users"),
    )


def shared_channel_counts(flat: DataFrame, points: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For each recommended pair, the channels on which the two subscribed closer than the radius.

    A recommended pair is a nearby pair without contact, so one radius join
    gives both the pairs and their channels.
    """
    shared = _distinct_by_pair(nearby_point_pairs(points, radius_km).select("user_left", "user_right", "channel"))
    counts = shared.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("channels"))
    return _without_contacts(counts, flat)


def user_contact_degree(pairs: DataFrame) -> DataFrame:
    """Distinct other users each user messaged or heard from (from the directed contact pairs)."""
    return pairs.where(F.col("user_left") != F.col("user_right")).groupBy(
        F.col("user_left").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("contacts"))


def contact_pair_strength(distinct_flat: DataFrame) -> DataFrame:
    """Per unordered pair that exchanged messages: volume each way and first and last exchange.

    Expects exact copies already removed.
    """
    m = _messages_with_recipient(distinct_flat).where(F.col("message_from") != F.col("message_to"))
    p = m.select(
        F.least("message_from", "message_to").alias("user_a"),
        F.greatest("message_from", "message_to").alias("user_b"),
        "message_from", "event_ts",
    )
    return p.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("message_from") == F.col("user_a")).alias("a_to_b"),
        F.count_if(F.col("message_from") == F.col("user_b")).alias("b_to_a"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def inactive_users(last: DataFrame, as_of: dt.date | str, quiet_days: int = 14) -> DataFrame:
    """Senders whose latest message is before ``as_of - quiet_days`` (midnight UTC)."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), quiet_days).cast("timestamp_ntz")
    return last.where(F.col("last_ts") < cutoff).select(
        "user_id", "last_ts",
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_ts")).alias("days_quiet"),
    )


def recommendations_per_user(recs: DataFrame) -> DataFrame:
    """Per user in a recommendation: rows naming them (on either side) and distinct partners and zones."""
    # Counting one row of each pair counts partners without gathering every user's partners.
    pair = Window.partitionBy("user_left", "user_right").orderBy("zone_id")
    sides = recs.select("user_left", "user_right", "zone_id", (F.row_number().over(pair) == 1).alias("first")).select(
        F.explode(F.array("user_left", "user_right")).alias("user_id"), "zone_id", "first"
    )
    per_zone = sides.groupBy("user_id", "zone_id").agg(F.count("*").alias("n"), F.count_if("first").alias("partners"))
    return per_zone.groupBy("user_id").agg(
        F.sum("n").alias("recommendations"), F.sum("partners").alias("partners"), F.count("zone_id").alias("zones")
    )
