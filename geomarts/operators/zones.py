"""Activity per zone: event counts by week and month, registrations, the zone mart and related reports.

Weeks do not nest in months, so a week that spans two months appears under
both, each time with the whole week's counts.  Everything is first
aggregated to one row per (zone, month, week) — a table whose size is bounded
by zones times calendar weeks — and only then summed over weeks and months
with windows on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.timefmt import month_start, utc_to_local, week_start
from geomarts.operators.normalize import actor

KINDS = ("message", "reaction", "subscription")


def bucketed(located: DataFrame) -> DataFrame:
    """Adds ``month`` and ``week`` of the staging date."""
    return located.withColumn("month", month_start("date")).withColumn("week", week_start("date"))


def bucket_counts(located: DataFrame) -> DataFrame:
    """Rows of each kind per ``(zone_id, month, week)``."""
    return bucketed(located).groupBy("zone_id", "month", "week").agg(
        *[F.count_if(F.col("event_type") == k).alias(f"n_{k}") for k in KINDS]
    )


def _week_month_sums(buckets: DataFrame, names: list[str], prefixes=("week", "month")) -> DataFrame:
    w_week = Window.partitionBy("zone_id", "week")
    w_month = Window.partitionBy("zone_id", "month")
    cols = []
    for n in names:
        cols.append(F.sum(F.col(f"n_{n}")).over(w_week).cast("long").alias(f"week_{n}"))
    for n in names:
        cols.append(F.sum(F.col(f"n_{n}")).over(w_month).cast("long").alias(f"month_{n}"))
    return buckets.select("month", "week", "zone_id", *cols)


def zone_event_counts(located: DataFrame) -> DataFrame:
    """Messages, reactions and subscriptions per zone for the whole week and the month of each bucket."""
    return zone_event_counts_from_buckets(bucket_counts(located))


def zone_event_counts_from_buckets(buckets: DataFrame) -> DataFrame:
    """Week and month sums over per-(zone, month, week) counts ``n_message, n_reaction, n_subscription``."""
    return _week_month_sums(buckets, list(KINDS))


def user_registrations(located: DataFrame) -> DataFrame:
    """Each sender's first located message: by staging date, then event time (NULLs last), then zone id.

    One aggregation per sender with a struct minimum; map-side partial
    aggregation keeps a heavy sender from flooding a single task.
    """
    msgs = located.where((F.col("event_type") == "message") & F.col("message_from").isNotNull())
    first = msgs.groupBy(F.col("message_from").alias("user_id")).agg(
        F.min(F.struct("date", F.col("event_ts").isNull().alias("no_ts"), "event_ts", "zone_id")).alias("r")
    )
    return first.select(
        "user_id",
        F.col("r.zone_id").alias("zone_id"),
        F.col("r.date").alias("date"),
        F.col("r.event_ts").alias("event_ts"),
    )


def _registration_buckets(located: DataFrame) -> DataFrame:
    regs = bucketed(user_registrations(located))
    return regs.groupBy("zone_id", "month", "week").agg(F.count(F.lit(1)).alias("n_user"))


def zone_registrations(located: DataFrame) -> DataFrame:
    """Registrations per zone and week and per zone and month, on the buckets that hold one."""
    return _week_month_sums(_registration_buckets(located), ["user"])


def zone_mart(located: DataFrame) -> DataFrame:
    """Per ``(month, week, zone_id)``: week and month counts of each kind and of registrations.

    Registrations are joined on the full bucket key, zone included, and
    missing ones count 0 before the sums, so a week without a registration
    still carries the month's total.
    """
    counts = bucket_counts(located)
    regs = _registration_buckets(located)
    both = counts.join(regs, ["zone_id", "month", "week"], "left").fillna(0, subset=["n_user"])
    names = list(KINDS) + ["user"]
    out = _week_month_sums(both, names)
    return out.select(
        "month", "week", "zone_id",
        "week_message", "week_reaction", "week_subscription", "week_user",
        "month_message", "month_reaction", "month_subscription", "month_user",
    )


def timed(located: DataFrame) -> DataFrame:
    return located.where(F.col("event_ts").isNotNull())


def zone_daily_activity(located: DataFrame) -> DataFrame:
    """Events per zone and UTC day of the event time (late arrivals land on their own day)."""
    rows = timed(located).withColumn("day", F.to_date("event_ts"))
    return rows.groupBy("zone_id", "day").agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count_distinct(F.when(F.col("event_type") == "message", F.col("message_from"))).alias("senders"),
    )


def _actor_weeks(located: DataFrame) -> DataFrame:
    rows = timed(located).select("zone_id", week_start(F.to_date("event_ts")).alias("week"), actor().alias("actor"))
    return rows.where(F.col("actor").isNotNull())


def zone_weekly_active_users(located: DataFrame) -> DataFrame:
    """Distinct actors (senders, reactors, subscribers) per zone and week of the event time."""
    return _actor_weeks(located).groupBy("zone_id", "week").agg(
        F.count_distinct("actor").alias("active_users")
    )


def approx_zone_weekly_active_users(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``zone_weekly_active_users`` with a HyperLogLog++ sketch of relative error ``rsd``.

    The sketch merges map-side, so the shuffle carries one small register
    array per (zone, week) and task instead of every distinct actor.
    """
    return _actor_weeks(located).groupBy("zone_id", "week").agg(
        F.approx_count_distinct("actor", rsd).cast("long").alias("active_users")
    )


def zone_hourly_local_activity(located: DataFrame) -> DataFrame:
    """Events per zone, kind and local hour of day in the zone's time zone (needs ``timezone``)."""
    rows = timed(located).withColumn("local_hour", F.hour(utc_to_local("event_ts", "timezone")))
    return rows.groupBy("zone_id", "event_type", "local_hour").agg(F.count(F.lit(1)).alias("events"))


def top_zones_monthly(located: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` zones by message count in each UTC month of the event time; ties to the lower zone id."""
    rows = timed(located).where(F.col("event_type") == "message")
    counts = rows.groupBy(month_start(F.to_date("event_ts")).alias("month"), "zone_id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("month").orderBy(F.col("messages").desc(), F.col("zone_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "zone_id", "messages")


def top_senders_by_zone(located: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` senders per zone by located message rows; ties to the lower user id."""
    rows = located.where((F.col("event_type") == "message") & F.col("message_from").isNotNull())
    counts = rows.groupBy("zone_id", F.col("message_from").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("zone_id").orderBy(F.col("messages").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("zone_id", "rank", "user_id", "messages")


def message_local_times(located: DataFrame) -> DataFrame:
    """Every timed located message with its wall-clock time in its zone (needs ``timezone``)."""
    rows = timed(located).where(F.col("event_type") == "message")
    return rows.select(
        "message_id", F.col("message_from").alias("user_id"), "zone_id", "event_ts",
        utc_to_local("event_ts", "timezone").alias("local_ts"),
    )
