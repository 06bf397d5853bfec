"""Encounters, impossible moves, retention, spread and distance reports on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import unit_cube_cell, unit_cube_reach
from geomarts.operators import activity, channels, mobility
from geomarts.operators.normalize import distinct_flat_events, normalize_events

from helpers import CENTRES, event, events_frame, zone_catalog

T = dt.datetime
SYD = CENTRES["Sydney"]


def _msg(user, when, pos, **more):
    return event("message", when=when, pos=pos, message_from=user, **more)


def test_encounters_copy_few_sightings(spark):
    """Cells of four radii: a point is copied to some three of them, and a neighbour's cell is always among them."""
    here = spark.range(2000).select((F.rand(1) * 180 - 90).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    cells = here.select(F.array(*unit_cube_cell(F.col("lat") + 0.0089, "lon", 4.0)).alias("cell"),
                        F.array(*unit_cube_reach("lat", "lon", 4.0, 1.0)).alias("reach"))
    held = F.forall(F.zip_with("cell", "reach", lambda c, r: F.array_contains(r, c)), lambda x: x)
    copies = F.size(F.col("reach")[0]) * F.size(F.col("reach")[1]) * F.size(F.col("reach")[2])
    row = cells.select(F.min(held).alias("held"), F.avg(copies).alias("copies")).first()
    assert row.held and row.copies < 4


def test_weekly_retention(spark):
    day = dt.date
    rows = [
        _msg(1, T(2022, 5, 4), None, date=day(2022, 4, 25)),            # before registration, without a position
        _msg(1, T(2022, 5, 4), SYD, date=day(2022, 5, 4)),
        event("reaction", reaction_from="1", date=day(2022, 5, 16)),    # two weeks later, no time, no position
        _msg(2, T(2022, 5, 8), SYD, date=day(2022, 5, 8)), _msg(2, T(2022, 5, 8), SYD, date=day(2022, 5, 9)),
        _msg(3, T(2022, 5, 8), None, date=day(2022, 5, 8)),             # never registers
    ]
    got = {tuple(r) for r in activity.weekly_retention(normalize_events(events_frame(spark, rows))).collect()}
    week = day(2022, 5, 2)
    assert got == {(week, 0, 2, 2), (week, 1, 1, 2), (week, 2, 1, 2)}


def _sub(user, channel, pos, hour=1):
    return event("subscription", when=T(2022, 5, 1, hour), pos=pos, user=user, channel=channel)


def test_channel_spread_of_equal_opposite_and_scattered_points(spark):
    rows = [_sub("1", 1, (-33.8688, 151.2093)), _sub("2", 1, (-33.8688, 151.2093)), _sub("2", 1, (-33.8688, 151.2093)),
            _sub("1", 2, (0.0, 0.0)), _sub("2", 2, (0.0, 180.0)),
            _sub("1", 3, (0.0, 179.0)), _sub("1", 3, (0.0, -179.0)), _sub("1", 4, None), _sub("x", 5, SYD)]
    flat = distinct_flat_events(events_frame(spark, rows))
    got = {r.channel: tuple(r)[1:] for r in channels.channel_geo_spread(flat).collect()}
    assert got.keys() == {1, 2, 3}
    assert got[1] == (2, -33.8688, 151.2093, 0.0, 0.0)
    assert got[2] == (2, None, None, None, None)
    assert got[3][0] == 2 and abs(got[3][2]) == pytest.approx(180) and got[3][3:] == pytest.approx((111.1949,) * 2, abs=1e-3)


def test_zones_shared_within_a_week(spark):
    rows = [(1, T(2022, 5, 2, 0), 1), (1, T(2022, 5, 8, 23), 2), (1, T(2022, 5, 5), 17), (1, T(2022, 5, 9), 3),
            (1, T(2022, 5, 10), 1), (2, T(2022, 5, 2), 2), (2, T(2022, 5, 3), 1), (1, T(2022, 5, 17), 2), (1, T(2022, 5, 18), 1)]
    minutes = spark.createDataFrame(rows, "user_id long, minute timestamp_ntz, zone_id int")
    got = {tuple(r) for r in mobility.zone_pair_co_presence(minutes).collect()}
    assert got == {(1, 2, 3, 2), (1, 17, 1, 1), (2, 17, 1, 1), (1, 3, 1, 1)}


def test_home_distance_percentiles_are_values_of_the_data(spark):
    zones = zone_catalog(spark, [("1", "Home", "0", "0", "UTC")])
    rows = [_msg(1, T(2022, 5, 1, 0, k), (0.0, x)) for k, x in enumerate([0.0, 0.0, 0.001, 0.001, 1.0, 1.0, 1.0, 2.0, 2.0, 3.0])]
    rows += [rows[0], _msg(2, T(2022, 5, 1), (0.0, 1.0))]
    home = spark.createDataFrame([(1, 1)], "user_id long, zone_id int")
    got = mobility.user_home_distance_profile(distinct_flat_events(events_frame(spark, rows)), home, zones).collect()
    degree = 111.19492664455873
    assert len(got) == 1 and got[0].messages == 10
    assert tuple(got[0])[3:] == pytest.approx((degree, 2 * degree, 1.0002 * degree, 3 * degree), rel=1e-9)


def test_users_mart_changes_compare_missing_values(spark):
    schema = "user_id long, act_city string, home_city string, travel_count long"
    old = spark.createDataFrame([(1, "A", None, 1), (2, "A", None, 1), (3, "A", "A", 2)], schema)
    new = spark.createDataFrame([(1, "A", None, 1), (2, "A", "A", 1), (3, "A", "A", 2), (4, "B", None, 1)], schema)
    got = {tuple(r) for r in mobility.user_mart_changes(old, new).collect()}
    assert got == {(2, "A", "A", None, "A", 1, 1), (4, None, "B", None, None, None, 1)}


def test_snapshots_split_by_staging_date(spark):
    rows = [_msg(1, T(2022, 4, 1), SYD, date=dt.date(2022, 4, 30)), _msg(1, T(2022, 4, 2), SYD, date=dt.date(2022, 5, 1))]
    before, after = mobility.minutes_of_two_snapshots(
        normalize_events(events_frame(spark, rows)), zone_catalog(spark), dt.date(2022, 5, 1))
    assert (before.count(), after.count()) == (1, 2)
    assert before.select(F.col("city")).first().city == "Sydney"
