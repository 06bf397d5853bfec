"""Reaction reports: how each message was received and how far reactions travel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km

SALTS = 16


def _clean_kind(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def reactions_per_message(distinct_flat: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Per reacted message id: reactions, likes, dislikes, distinct reactors and whether the message is in the log.

    Expects reactions without exact copies and with a ``reaction_type`` column.
    Message ids are looked up in ``messages``, which may hold copies, or else
    in ``distinct_flat`` too.  Reactions
    are aggregated before the lookup of message ids, so a very popular message
    is one row by the time it is joined.
    """
    reacts = distinct_flat.where((F.col("event_type") == "reaction") & F.col("message_id").isNotNull())
    kind = _clean_kind(F.col("reaction_type"))
    per = reacts.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.count_if(kind == "like").alias("likes"),
        F.count_if(kind == "dislike").alias("dislikes"),
        F.count_distinct("reaction_from").alias("reactors"),
    )
    known = (distinct_flat if messages is None else messages).where((F.col("event_type") == "message") & F.col("message_id").isNotNull()).select(
        "message_id"
    ).distinct().withColumn("found", F.lit(True))
    return per.join(known, "message_id", "left").select(
        "message_id", "reactions", "likes", "dislikes", "reactors",
        F.coalesce("found", F.lit(False)).alias("message_found"),
    )


def reaction_reach(located: DataFrame) -> DataFrame:
    """Per located message with located reactions: count, greatest and mean distance, reactions in the same zone.

    Expects located rows with exact copies removed.  A message id carried by
    several rows is placed at its earliest timed row (then lowest lat, lon).
    """
    msgs = located.where((F.col("event_type") == "message") & F.col("message_id").isNotNull())
    origin = msgs.groupBy("message_id").agg(
        F.min(F.struct(F.col("event_ts").isNull().alias("no_ts"), "event_ts", "lat", "lon", "zone_id")).alias("o")
    ).select("message_id", F.col("o.lat").alias("m_lat"), F.col("o.lon").alias("m_lon"), F.col("o.zone_id").alias("m_zone"))
    # A popular message's reactions are dealt over several tasks by a salt; the one row per message is copied to each.
    reacts = located.where((F.col("event_type") == "reaction") & F.col("message_id").isNotNull()).select(
        "message_id", F.pmod(F.xxhash64("lat", "lon", "event_ts"), F.lit(SALTS)).cast("int").alias("salt"),
        "lat", "lon", "zone_id",
    )
    copies = origin.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    km = haversine_km("m_lat", "m_lon", "lat", "lon")
    parts = reacts.join(copies, ["message_id", "salt"]).groupBy("message_id", "salt").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.max(km).alias("max_km"),
        F.sum(km).alias("sum_km"),
        F.count_if(F.col("zone_id") == F.col("m_zone")).alias("same_zone"),
    )
    return parts.groupBy("message_id").agg(
        F.sum("reactions").alias("reactions"),
        F.max("max_km").alias("max_km"),
        (F.sum("sum_km") / F.sum("reactions")).alias("mean_km"),
        F.sum("same_zone").alias("same_zone"),
    )
