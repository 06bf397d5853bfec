"""Where users are and have been: minutes, stays, current and home city, the user mart.

Skew note: one account may produce a large share of all rows, so no window
here is partitioned by user alone over per-minute rows.  Minute-level windows
are partitioned by (user, UTC day), at most 1,440 rows each; the per-user
windows run over one summary row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.timefmt import floor_minute, utc_to_local, week_start
from geomarts.runtime import materialize
from geomarts.sources.zones import ZoneCatalog

HOME_MIN_DAYS = 28


def usable_messages(flat: DataFrame) -> DataFrame:
    """Rows with a sender, a valid event time and a position (the sender decides, not ``event_type``)."""
    return flat.where(
        F.col("message_from").isNotNull()
        & F.col("event_ts").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )


def message_points(flat: DataFrame) -> DataFrame:
    """Distinct ``(user_id, minute, lat, lon)`` of usable messages."""
    return usable_messages(flat).select(
        F.col("message_from").alias("user_id"),
        floor_minute("event_ts").alias("minute"),
        "lat",
        "lon",
    ).distinct()


def user_locations(flat: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """One zone per user and minute: the zone nearest to any of the minute's positions."""
    rows = usable_messages(flat).select("message_from", "event_ts", "lat", "lon")
    return located_minutes(zones.with_nearest(rows))


def located_minutes(rows: DataFrame) -> DataFrame:
    """``user_locations`` of messages whose nearest zone is known already (column ``near``).

    One aggregation per (user, minute), with map-side partial minimums, keeps the smallest
    (distance, zone id).  Repeated points need no prior ``distinct``.
    """
    best = rows.groupBy(F.col("message_from").alias("user_id"), floor_minute("event_ts").alias("minute")).agg(
        F.min("near").alias("near")
    )
    return best.select(
        "user_id", "minute",
        F.col("near.zone_id").alias("zone_id"),
        F.col("near.city").alias("city"),
        F.col("near.timezone").alias("timezone"),
    )


def current_city(locations: DataFrame) -> DataFrame:
    """The zone of each user's latest minute: ``user_id, act_city, zone_id, last_minute, timezone``."""
    last = locations.groupBy("user_id").agg(
        F.max(F.struct("minute", "zone_id", "city", "timezone")).alias("last")
    )
    return last.select(
        "user_id",
        F.col("last.city").alias("act_city"),
        F.col("last.zone_id").alias("zone_id"),
        F.col("last.minute").alias("last_minute"),
        F.col("last.timezone").alias("timezone"),
    )


def city_stays(locations: DataFrame) -> DataFrame:
    """Maximal runs of one zone in each user's minutes: ``user_id, zone_id, city, timezone, start_ts, end_ts, days``.

    A stay starts at its first minute and ends where the next stay starts, or
    at the user's last minute; ``days`` is the calendar-date difference.
    Zones are compared by id, so two cities sharing a name stay apart.  The
    input is read twice (minute rows and day summaries); pass a materialised
    frame when it is expensive to compute.
    """
    locs = locations.withColumn("day", F.to_date("minute"))
    in_day = Window.partitionBy("user_id", "day").orderBy("minute")
    marked = locs.withColumn("prev_zone", F.lag("zone_id").over(in_day))

    # One summary row per user and active day.
    days = marked.groupBy("user_id", "day").agg(
        F.min_by("zone_id", "minute").alias("first_zone"),
        F.max_by("zone_id", "minute").alias("last_zone"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.min(
            F.when(F.col("prev_zone").isNotNull() & (F.col("prev_zone") != F.col("zone_id")), F.col("minute"))
        ).alias("first_change"),
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    # Newest day first, the days after a row are a growing frame: one pass per user.
    after = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_zone").over(by_day)
    days = days.withColumn(
        "opens_with_start", prev_last.isNull() | (prev_last != F.col("first_zone"))
    ).withColumn(
        "first_start", F.when(F.col("opens_with_start"), F.col("first_minute")).otherwise(F.col("first_change"))
    ).withColumn(
        "next_start_after", F.last("first_start", ignorenulls=True).over(after)
    ).withColumn(
        "user_last_minute", F.max("last_minute").over(Window.partitionBy("user_id"))
    ).select("user_id", "day", "opens_with_start", "next_start_after", "user_last_minute")

    starts = marked.where(
        F.col("prev_zone").isNull() | (F.col("prev_zone") != F.col("zone_id"))
    ).join(days, ["user_id", "day"]).where(
        F.col("prev_zone").isNotNull() | F.col("opens_with_start")
    )
    in_day_starts = Window.partitionBy("user_id", "day").orderBy("minute")
    end_ts = F.coalesce(
        F.lead("minute").over(in_day_starts), F.col("next_start_after"), F.col("user_last_minute")
    )
    stays = starts.select(
        "user_id", "zone_id", "city", "timezone",
        F.col("minute").alias("start_ts"),
        end_ts.alias("end_ts"),
    )
    return stays.withColumn("days", F.datediff(F.to_date("end_ts"), F.to_date("start_ts")))


def home_city(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """The latest-starting stay of at least ``min_days`` days: ``user_id, home_city, zone_id, start_ts``."""
    latest = stays.where(F.col("days") >= min_days).groupBy("user_id").agg(
        F.max(F.struct("start_ts", "city", "zone_id")).alias("home")
    )
    return latest.select(
        "user_id",
        F.col("home.city").alias("home_city"),
        F.col("home.zone_id").alias("zone_id"),
        F.col("home.start_ts").alias("start_ts"),
    )


def travel_count(stays: DataFrame) -> DataFrame:
    """Number of stays per user; the first city and every return count."""
    return stays.groupBy("user_id").agg(F.count(F.lit(1)).alias("travel_count"))


def travel_array(stays: DataFrame, newest_first: bool = False) -> DataFrame:
    """Cities of each user's stays in visit order (oldest first unless ``newest_first``), repeats kept."""
    ordered = F.sort_array(F.collect_list(F.struct("start_ts", "city")), asc=not newest_first)
    return stays.groupBy("user_id").agg(
        F.transform(ordered, lambda s: s["city"]).alias("travel_array")
    )


def user_local_time(current: DataFrame) -> DataFrame:
    """The last minute of each user as wall-clock time in the current zone's time zone."""
    return current.select(
        "user_id", "timezone", utc_to_local("last_minute", "timezone").alias("local_time")
    )


def user_mart(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Per user: ``act_city, home_city, travel_count, travel_array, local_time``.

    One aggregation over the stays replaces separate joins: the last stay gives
    the current city, its time zone and (as its end) the last minute.
    """
    agg = stays.groupBy("user_id").agg(
        F.max(F.struct("start_ts", "city", "timezone", "end_ts")).alias("last"),
        F.max(F.when(F.col("days") >= min_days, F.struct("start_ts", "city"))).alias("home"),
        F.count(F.lit(1)).alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("start_ts", "city"))).alias("visits"),
    )
    return agg.select(
        "user_id",
        F.col("last.city").alias("act_city"),
        F.col("home.city").alias("home_city"),
        "travel_count",
        F.transform("visits", lambda s: s["city"]).alias("travel_array"),
        utc_to_local(F.col("last.end_ts"), F.col("last.timezone")).alias("local_time"),
    )


def city_transitions(stays: DataFrame) -> DataFrame:
    """Moves between consecutive stays: ``from_zone_id, to_zone_id, moves, users``.

    The next stay is the one starting at this stay's end; a self-join on
    ``(user_id, end_ts = start_ts)`` finds it without a per-user window.
    """
    src = stays.select("user_id", F.col("zone_id").alias("from_zone_id"), F.col("end_ts").alias("at"))
    dst = stays.select("user_id", F.col("zone_id").alias("to_zone_id"), F.col("start_ts").alias("at"))
    moves = src.join(dst, ["user_id", "at"]).where(F.col("from_zone_id") != F.col("to_zone_id"))
    return moves.groupBy("from_zone_id", "to_zone_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")
    )


def stay_stats_by_city(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Per zone: stays, users, stays long enough for a home, longest stay and final stays.

    Final stays are counted from each user's latest stay, aggregated per user
    first, so no per-user join of all stays is needed.
    """
    stats = stays.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("days") >= min_days).alias("long_stays"),
        F.max("days").alias("max_days"),
    )
    finals = (
        stays.groupBy("user_id").agg(F.max(F.struct("start_ts", "zone_id")).alias("last"))
        .groupBy(F.col("last.zone_id").alias("zone_id")).agg(F.count(F.lit(1)).alias("final_stays"))
    )
    return stats.join(finals, "zone_id", "left").select(
        "zone_id", "stays", "users", "long_stays", "max_days",
        F.coalesce("final_stays", F.lit(0)).cast("long").alias("final_stays"),
    )


def home_city_population(home: DataFrame, current: DataFrame) -> DataFrame:
    """Per home zone: residents and how many of them are currently in it."""
    j = home.select("user_id", F.col("zone_id").alias("home_zone")).join(
        current.select("user_id", F.col("zone_id").alias("act_zone")), "user_id", "left"
    )
    return j.groupBy(F.col("home_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("residents"),
        F.count_if(F.col("act_zone") == F.col("home_zone")).alias("present"),
    )


def current_city_population(current: DataFrame, home: DataFrame) -> DataFrame:
    """Per current zone: users in it and, of those, visitors (no home, or a home elsewhere)."""
    j = current.select("user_id", F.col("zone_id").alias("act_zone")).join(
        home.select("user_id", F.col("zone_id").alias("home_zone")), "user_id", "left"
    )
    return j.groupBy(F.col("act_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("home_zone").isNull() | (F.col("home_zone") != F.col("act_zone"))).alias("visitors"),
    )


def users_away_from_home(home: DataFrame, current: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Users whose current zone differs from their home zone, with the distance between the centres."""
    j = home.select("user_id", F.col("zone_id").alias("home_zone_id")).join(
        current.select("user_id", F.col("zone_id").alias("act_zone_id")), "user_id"
    ).where(F.col("home_zone_id") != F.col("act_zone_id"))
    return _between_centres(j, zones, "home_zone_id", "act_zone_id").select("user_id", "home_zone_id", "act_zone_id", "km")


def _between_centres(df: DataFrame, zones: ZoneCatalog, a: str, b: str) -> DataFrame:
    """Adds ``km``, the distance between the centres of two zones."""
    both = zones.with_fields(zones.with_fields(df, a, a_lat="zone_lat", a_lon="zone_lon"), b, b_lat="zone_lat", b_lon="zone_lon")
    return both.withColumn("km", haversine_km("a_lat", "a_lon", "b_lat", "b_lon"))


def user_travel_distance(stays: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Per user with a stay: moves between consecutive stays and their total length in km.

    A move goes from a stay's zone centre to the next stay's zone centre
    (found by a self-join on ``end_ts = start_ts``, as in
    ``city_transitions``); users who never moved have 0 moves and 0 km.
    """
    src = stays.select("user_id", F.col("zone_id").alias("from_zone"), F.col("end_ts").alias("at"))
    dst = stays.select("user_id", F.col("zone_id").alias("to_zone"), F.col("start_ts").alias("at"))
    moves = src.join(dst, ["user_id", "at"]).where(F.col("from_zone") != F.col("to_zone"))
    per_user = _between_centres(moves, zones, "from_zone", "to_zone").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("km").alias("travel_km")
    )
    users = stays.select("user_id").distinct()
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("moves", F.lit(0)).cast("long").alias("moves"),
        F.coalesce("travel_km", F.lit(0.0)).alias("travel_km"),
    )


def zone_pair_co_presence(locations: DataFrame) -> DataFrame:
    """Pairs of zones that some user was in during the same week (Monday to Sunday, UTC).

    Returns ``zone_a < zone_b, user_weeks, users``.  Each user's week is one small set of zones, from
    which its pairs are formed; the log is not joined with itself.
    """
    weeks = locations.groupBy("user_id", week_start(F.to_date("minute")).alias("week")).agg(
        F.sort_array(F.collect_set("zone_id")).alias("zones")
    ).where(F.size("zones") > 1)
    first = weeks.select("user_id", "zones", F.posexplode("zones").alias("at", "zone_a"))
    pairs = first.select("user_id", "zone_a", F.explode(F.slice("zones", F.col("at") + 2, F.size("zones"))).alias("zone_b"))
    per_user = pairs.groupBy("zone_a", "zone_b", "user_id").agg(F.count("*").alias("weeks"))
    return per_user.groupBy("zone_a", "zone_b").agg(F.sum("weeks").alias("user_weeks"), F.count("*").alias("users"))


def user_home_distance_profile(distinct_flat: DataFrame, home: DataFrame, zones: ZoneCatalog) -> DataFrame:
    """Per user with a home city: number of located messages and how far from the home centre they were sent.

    ``median_km`` and ``p90_km`` are exact: the smallest distance that at least that share of the messages
    does not exceed.  Distances are counted by value, then by metre, so the one window over a user
    ranks metres and not messages; the value is then looked up among those of one metre.
    Expects exact copies already removed.
    """
    homes = zones.with_fields(home.select("user_id", F.col("zone_id").alias("home_zone_id")), "home_zone_id",
                              home_lat="zone_lat", home_lon="zone_lon")
    sent = distinct_flat.where(
        F.col("message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).groupBy(F.col("message_from").alias("user_id"), "lat", "lon").agg(F.count("*").alias("n"))
    km = haversine_km("lat", "lon", "home_lat", "home_lon")
    values = sent.join(homes, "user_id").groupBy("user_id", "home_zone_id", km.alias("km")).agg(F.sum("n").alias("n"))
    values = values.withColumn("metre", F.floor(F.col("km") * 1000))
    totals = values.groupBy("user_id", "home_zone_id").agg(
        F.sum("n").alias("messages"), (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_km"), F.max("km").alias("max_km")
    )

    user = Window.partitionBy("user_id")
    metres = values.groupBy("user_id", "metre").agg(F.sum("n").alias("n")).withColumns({
        "upto": F.sum("n").over(user.orderBy("metre")), "all": F.sum("n").over(user)
    })
    shares = F.explode(F.array(F.lit(50), F.lit(90)))
    # The rank of the wanted message, counted from 1, and how many messages lie in nearer metres.
    wanted = metres.withColumn("share", shares).withColumn("rank", F.ceil(F.col("all") * F.col("share") / 100)).where(
        (F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))
    ).select("user_id", "metre", "share", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    within = Window.partitionBy("user_id", "share").orderBy("km")
    found = values.join(wanted, ["user_id", "metre"]).withColumn("upto", F.sum("n").over(within)).where("upto >= rank")
    percentiles = found.groupBy("user_id").agg(
        F.min(F.when(F.col("share") == 50, F.col("km"))).alias("median_km"),
        F.min(F.when(F.col("share") == 90, F.col("km"))).alias("p90_km"),
    )
    return totals.join(percentiles, "user_id").select(
        "user_id", "home_zone_id", "messages", "median_km", "p90_km", "mean_km", "max_km"
    )


def minutes_of_two_snapshots(flat: DataFrame, zones: ZoneCatalog, before) -> tuple[DataFrame, DataFrame]:
    """``user_locations`` of the rows staged before a date, and of all rows, from one scan and one zone search.

    Both come from one written table, so the log is not read again for the second.
    """
    rows = zones.with_nearest(usable_messages(flat).select("message_from", "event_ts", "date", "lat", "lon"))
    earlier = F.col("date") < F.lit(str(before)).cast("date")
    best = materialize(rows.groupBy(F.col("message_from").alias("user_id"), floor_minute("event_ts").alias("minute")).agg(
        F.min(F.when(earlier, F.col("near"))).alias("previous"), F.min("near").alias("near")
    ), "minutes")

    def locations(column: str) -> DataFrame:
        fields = [F.col(f"{column}.{name}").alias(name) for name in ("zone_id", "city", "timezone")]
        return best.where(F.col(column).isNotNull()).select("user_id", "minute", *fields)

    return locations("previous"), locations("near")


def user_mart_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Users of the ``current`` users mart who are new or whose current city, home city or travel count changed.

    Missing values equal each other.
    """
    compared = ("act_city", "home_city", "travel_count")
    old = previous.select("user_id", F.lit(True).alias("known"), *[F.col(c).alias(f"previous_{c}") for c in compared])
    same = F.col("known").isNotNull()
    for c in compared:
        same &= F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    return current.join(old, "user_id", "left").where(~same).select(
        "user_id", *[name for c in compared for name in (f"previous_{c}", c)]
    )
