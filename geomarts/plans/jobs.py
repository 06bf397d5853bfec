"""Runnable jobs over a lake folder.

Each job takes ``(spark, lake_dir)``, where ``lake_dir`` holds
``geo_events.parquet`` and ``cities.parquet``, and returns a DataFrame with
the report's columns in order.  Jobs that maintain a mart write it with
overwrite semantics to a fresh folder under the shared checkpoint root and
return the rows read back from it; ``geomarts.plans.marts`` has the variants
that take explicit output folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import activity, channels, graph, locate, mobility, movements, quality, reactions, social, zones
from geomarts.operators.normalize import distinct_flat_events
from geomarts.plans import marts
from geomarts.plans.lake import Lake
from geomarts.runtime import materialize, new_run_folder
from geomarts.schemas import FLAT_EVENT_COLUMNS

# Reporting date of the lake snapshot these jobs report on: the day after the
# log's last event day (the log covers March to May 2022).  It is the friends
# mart's ``processed_dttm`` and the reference point of the inactivity report;
# the operators themselves take the date as a parameter.
SNAPSHOT_DATE = dt.date(2022, 6, 1)
# Staging date from which rows are new to the users mart when its changes are reported.
PREVIOUS_MART_DATE = dt.date(2022, 5, 1)



# ---- inputs -------------------------------------------------------------

def load_zones_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The validated zone table; raises if any row is invalid."""
    return Lake(spark, lake_dir).zone_frame()


def normalize_events_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every staged row as a flat, typed event."""
    return Lake(spark, lake_dir).flat().select(*FLAT_EVENT_COLUMNS)


def event_quality_profile_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality profile per staging date and event type."""
    return quality.event_quality_profile(Lake(spark, lake_dir).raw()).select(
        "date", "event_type", "rows", "copies", "no_time", "bad_time", "no_position", "late", "max_late_days"
    )


def quarantine_bad_events_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Writes clean and quarantined rows to fresh folders; returns failing rows per date, type and reason."""
    lake = Lake(spark, lake_dir)
    out = new_run_folder(spark, "quarantine")
    return marts.quarantine_bad_events(spark, lake.raw(), f"{out}/clean", f"{out}/quarantine")


def locate_events_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct located rows with nearest zone and distance."""
    return Lake(spark, lake_dir).located().select(*FLAT_EVENT_COLUMNS, "zone_id", "city", "distance_km")


def event_row_ids_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every located row, copies included, with a unique id and its zone."""
    lake = Lake(spark, lake_dir)
    return locate.event_row_ids(lake.raw(), lake.zones)


def border_events_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Located rows within 0.5 km of being assigned to another zone."""
    lake = Lake(spark, lake_dir)
    return locate.border_events(lake.located(), lake.zones, margin_km=0.5)


# ---- users ----------------------------------------------------------------

def _locations(lake: Lake) -> DataFrame:
    return mobility.user_locations(lake.flat(), lake.zones)


def _stays(lake: Lake) -> DataFrame:
    """Stays from user-minute locations materialised once (the stay logic reads them twice)."""
    return mobility.city_stays(materialize(_locations(lake)))


def message_points_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.message_points(Lake(spark, lake_dir).flat())


def user_locations_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _locations(Lake(spark, lake_dir)).select("user_id", "minute", "zone_id", "city")


def current_city_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.current_city(_locations(Lake(spark, lake_dir))).select("user_id", "act_city", "zone_id", "last_minute")


def city_stays_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _stays(Lake(spark, lake_dir)).select("user_id", "zone_id", "city", "start_ts", "end_ts", "days")


def home_city_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.home_city(_stays(Lake(spark, lake_dir)))


def travel_count_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.travel_count(_stays(Lake(spark, lake_dir)))


def travel_array_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.travel_array(_stays(Lake(spark, lake_dir)))


def travel_array_newest_first_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.travel_array(_stays(Lake(spark, lake_dir)), newest_first=True)


def user_local_time_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.user_local_time(mobility.current_city(_locations(Lake(spark, lake_dir))))


def distance_rounded_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return locate.distance_rounded(mobility.message_points(lake.flat()), lake.zones)


def user_mart_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Builds the users mart, overwrites its folder and returns the written rows."""
    lake = Lake(spark, lake_dir)
    return marts.write_and_read(mobility.user_mart(_stays(lake)), new_run_folder(spark, "users"))


def user_travel_distance_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return mobility.user_travel_distance(_stays(lake), lake.zones)


def city_transitions_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.city_transitions(_stays(Lake(spark, lake_dir)))


def stay_stats_by_city_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.stay_stats_by_city(_stays(Lake(spark, lake_dir)))


def home_city_population_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    locs = materialize(_locations(lake))
    return mobility.home_city_population(mobility.home_city(mobility.city_stays(locs)), mobility.current_city(locs))


def current_city_population_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    locs = materialize(_locations(lake))
    return mobility.current_city_population(mobility.current_city(locs), mobility.home_city(mobility.city_stays(locs)))


def users_away_from_home_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    locs = materialize(_locations(lake))
    return mobility.users_away_from_home(mobility.home_city(mobility.city_stays(locs)), mobility.current_city(locs), lake.zones)


# ---- zones ------------------------------------------------------------------

def zone_event_counts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.zone_event_counts(Lake(spark, lake_dir).located())


def zone_registrations_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.zone_registrations(Lake(spark, lake_dir).located_rows())


def user_registrations_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.user_registrations(Lake(spark, lake_dir).located_rows())


def zone_mart_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Builds the zones mart, overwrites its folder and returns the written rows."""
    lake = Lake(spark, lake_dir)
    located = materialize(lake.located())
    return marts.write_and_read(zones.zone_mart(located), new_run_folder(spark, "zones"))


def zone_daily_activity_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.zone_daily_activity(Lake(spark, lake_dir).located())


def zone_weekly_active_users_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.zone_weekly_active_users(Lake(spark, lake_dir).located_rows())


def approx_zone_weekly_active_users_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.approx_zone_weekly_active_users(Lake(spark, lake_dir).located_rows())


def zone_hourly_local_activity_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.zone_hourly_local_activity(Lake(spark, lake_dir).located(with_timezone=True))


def top_zones_monthly_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.top_zones_monthly(Lake(spark, lake_dir).located())


def top_senders_by_zone_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.top_senders_by_zone(Lake(spark, lake_dir).located())


def message_local_times_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zones.message_local_times(Lake(spark, lake_dir).located(with_timezone=True))


# ---- social -------------------------------------------------------------------

def _points(lake: Lake) -> DataFrame:
    """Subscription points materialised once; the pairing reads them on both sides."""
    return materialize(social.subscription_points(lake.flat(), lake.zones))


def co_subscribers_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.co_subscribers(social.located_subscriptions(Lake(spark, lake_dir).flat()))


def nearby_subscribers_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.nearby_subscribers(_points(Lake(spark, lake_dir)), radius_km=1.0)


def contact_pairs_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.contact_pairs(Lake(spark, lake_dir).flat())


def last_message_time_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.last_message_time(Lake(spark, lake_dir).flat())


def last_datetime_per_sender_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.last_message_time(Lake(spark, lake_dir).flat(), ts_col="datetime")


def _recommendations(lake: Lake, as_of=SNAPSHOT_DATE) -> DataFrame:
    return social.friend_recommendations(lake.flat(), lake.zones, radius_km=1.0, as_of=as_of, points=_points(lake))


def friend_recommendations_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Builds the friends mart, overwrites its folder and returns the written rows."""
    lake = Lake(spark, lake_dir)
    return marts.write_and_read(_recommendations(lake), new_run_folder(spark, "friends"))


def recommendations_per_zone_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.recommendations_per_zone(_recommendations(Lake(spark, lake_dir)))


def recommendations_per_user_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.recommendations_per_user(_recommendations(Lake(spark, lake_dir)))


def shared_channel_counts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return social.shared_channel_counts(lake.flat(), _points(lake), radius_km=1.0)


def user_contact_degree_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.user_contact_degree(social.contact_pairs(Lake(spark, lake_dir).flat()))


def contact_components_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    pairs = social.contact_pairs(Lake(spark, lake_dir).flat())
    return graph.connected_components(graph.undirected_edges(pairs))


def contact_pair_strength_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    msgs = lake.raw().where(
        (F.col("event_type") == "message") & F.col("event.message_from").isNotNull() & F.col("event.message_to").isNotNull()
    )
    return social.contact_pair_strength(distinct_flat_events(msgs))


def inactive_users_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return social.inactive_users(social.last_message_time(Lake(spark, lake_dir).flat()), as_of=SNAPSHOT_DATE, quiet_days=14)


# ---- channels, reactions, activity -------------------------------------------------

def channel_sizes_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    subs = lake.raw().where((F.col("event_type") == "subscription") & F.col("event.subscription_channel").isNotNull())
    return channels.channel_sizes(distinct_flat_events(subs), lake.zones)


def channel_zone_audience_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return channels.channel_zone_audience(_points(Lake(spark, lake_dir)))


def channel_weekly_new_subscribers_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return channels.channel_weekly_new_subscribers(Lake(spark, lake_dir).flat())


def reactions_per_message_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    rows = lake.raw().where(F.col("event.message_id").isNotNull() & (F.col("event_type") == "reaction"))
    flat = distinct_flat_events(rows, extra={"reaction_type": F.col("event.reaction_type")})
    return reactions.reactions_per_message(flat, messages=lake.flat())


def reaction_reach_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    located = lake.located().where(F.col("message_id").isNotNull() & F.col("event_type").isin("message", "reaction"))
    return reactions.reaction_reach(materialize(located))


def user_activity_summary_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    # Only rows whose actor field is set can have an actor; dropping the rest first keeps the
    # deduplication shuffle small.
    kind = F.col("event_type")
    with_actor_field = (
        ((kind == "message") & F.col("event.message_from").isNotNull())
        | ((kind == "reaction") & F.col("event.reaction_from").isNotNull())
        | ((kind == "subscription") & F.col("event.user").isNotNull())
    )
    return activity.user_activity_summary(distinct_flat_events(lake.raw().where(with_actor_field)))


def weekly_retention_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return activity.weekly_retention(Lake(spark, lake_dir).flat())


def channel_geo_spread_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return channels.channel_geo_spread(distinct_flat_events(lake.raw().where(F.col("event_type") == "subscription")))


# ---- movements -------------------------------------------------------------------

def user_encounters_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of users less than 1 km apart within 15 minutes."""
    return movements.user_encounters(materialize(movements.sightings(Lake(spark, lake_dir).flat())), radius_km=1.0, minutes=15)


def impossible_moves_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Moves of at least 100 km at more than 1,000 km/h."""
    seen = materialize(movements.sightings(Lake(spark, lake_dir).flat()))
    return movements.impossible_moves(seen, least_km=100.0, km_per_hour=1000.0)


def zone_pair_co_presence_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return mobility.zone_pair_co_presence(_locations(Lake(spark, lake_dir)))


def user_home_distance_profile_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    home = mobility.home_city(_stays(lake))
    sent = distinct_flat_events(lake.raw().where(F.col("event.message_from").isNotNull()), located_only=True)
    return mobility.user_home_distance_profile(sent, home, lake.zones)


def user_mart_changes_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the users mart over all rows changes against the one over the rows staged before May."""
    lake = Lake(spark, lake_dir)
    snapshots = mobility.minutes_of_two_snapshots(lake.flat(), lake.zones, PREVIOUS_MART_DATE)
    return mobility.user_mart_changes(*[mobility.user_mart(mobility.city_stays(minutes)) for minutes in snapshots])


# ---- all marts --------------------------------------------------------------------

def refresh_marts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuilds the three marts into a fresh output folder; returns rows written per mart."""
    lake = Lake(spark, lake_dir)
    return marts.refresh_marts(spark, lake.events_path, lake.zones_path, new_run_folder(spark, "marts"), as_of=SNAPSHOT_DATE)
