"""Every report against its brute-force DuckDB statement, on the smallest lake and on the odd one."""

import os

import duckdb
import pytest

from geomarts.operators import (activity_sql, channels_sql, mobility_sql, movements_sql, quality_sql, reactions_sql, social_sql,
                                zones_sql)
from geomarts.plans import jobs, marts_sql
from geomarts.sources import zones_sql as zone_table_sql

from helpers import duck_rows, rows_of

CASES = [
    (mobility_sql, ["message_points", "user_locations", "current_city", "city_stays", "home_city", "travel_count",
                    "travel_array", "travel_array_newest_first", "user_local_time", "user_mart",
                    "city_transitions", "stay_stats_by_city", "home_city_population", "current_city_population",
                    "users_away_from_home", "distance_rounded", "user_travel_distance",
                    "zone_pair_co_presence", "user_home_distance_profile", "user_mart_changes"]),
    (movements_sql, ["user_encounters", "impossible_moves"]),
    (zones_sql, ["locate_events", "normalize_events", "zone_event_counts", "zone_registrations",
                 "user_registrations", "zone_mart", "zone_daily_activity", "zone_weekly_active_users",
                 "zone_hourly_local_activity", "top_zones_monthly", "top_senders_by_zone", "message_local_times",
                 "border_events"]),
    (social_sql, ["co_subscribers", "nearby_subscribers", "contact_pairs", "last_message_time",
                  "last_datetime_per_sender", "friend_recommendations", "recommendations_per_zone",
                  "shared_channel_counts", "user_contact_degree", "contact_pair_strength", "inactive_users",
                  "contact_components", "recommendations_per_user"]),
    (channels_sql, ["channel_sizes", "channel_zone_audience", "channel_weekly_new_subscribers", "channel_geo_spread"]),
    (reactions_sql, ["reactions_per_message", "reaction_reach"]),
    (activity_sql, ["user_activity_summary", "weekly_retention"]),
    (quality_sql, ["event_quality_profile", "quarantine_bad_events"]),
    (zone_table_sql, ["load_zones"]),
]
PARAMS = [(m, n) for m, names in CASES for n in names]


def _lakes(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def lakes(data_root):
    cons = {}
    for lake in _lakes(data_root):
        con = duckdb.connect()
        for t in ("geo_events", "cities", "ods_events"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake}/{t}.parquet')")
        cons[lake] = con
    return cons


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_matches_sql_statement(spark, lakes, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    for lake, con in lakes.items():
        df = getattr(jobs, name + "_job")(spark, lake)
        expected = duck_rows(con, sql)
        got = rows_of(df)
        assert [c for c in df.columns] == [d[0] for d in con.execute(sql).description]
        assert got == expected, f"{name} differs on {lake}: spark-only {list((got - expected).elements())[:3]}, " \
                                f"sql-only {list((expected - got).elements())[:3]}"


def test_refresh_marts_counts(spark, lakes):
    for lake, con in lakes.items():
        got = {r.mart: r.rows for r in jobs.refresh_marts_job(spark, lake).collect()}
        want = {r[0]: r[1] for r in con.execute(marts_sql.REFRESH_MARTS_SQL).fetchall()}
        assert got == want


def test_approximate_weekly_users_within_bounds(spark, lakes):
    for lake, con in lakes.items():
        exact = {(r[0], r[1]): r[2] for r in con.execute(zones_sql.ZONE_WEEKLY_ACTIVE_USERS_SQL).fetchall()}
        approx = {(r.zone_id, r.week): r.active_users for r in jobs.approx_zone_weekly_active_users_job(spark, lake).collect()}
        assert set(approx) == set(exact)
        errors = [abs(approx[k] - v) / v for k, v in exact.items()]
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert max(errors) <= 0.15
        assert all(abs(approx[k] - v) <= 1 for k, v in exact.items() if v < 100)


def test_row_ids_unique_and_rows_complete(spark, lakes):
    from geomarts.operators.base_sql import PRELUDE, km
    copies_sql = PRELUDE + f""",
    rows AS (SELECT *, row_number() OVER () AS rid FROM flat WHERE lat IS NOT NULL AND lon IS NOT NULL)
    SELECT event_type, date, zone_id FROM (
        SELECT r.event_type, r.date, z.zone_id,
               row_number() OVER (PARTITION BY r.rid ORDER BY {km('r.lat', 'r.lon', 'z.zone_lat', 'z.zone_lon')}, z.zone_id) AS rn
        FROM rows r CROSS JOIN zones z) WHERE rn = 1"""
    for lake, con in lakes.items():
        df = jobs.event_row_ids_job(spark, lake)
        rows = df.collect()
        assert len({r.event_id for r in rows}) == len(rows)
        assert rows_of(df.select("event_type", "date", "zone_id")) == duck_rows(con, copies_sql)
