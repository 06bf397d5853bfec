"""Friend recommendations hand cases, and the cube radius join against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators import social
from geomarts.operators.normalize import normalize_events

from helpers import CENTRES, IN_SYDNEY, OUT_SYDNEY, event, events_frame, zone_catalog

T = dt.datetime
SYD = CENTRES["Sydney"]


def _sub(user, channel, pos, when=T(2022, 5, 1, 9)):
    return event("subscription", when=when, pos=pos, user=str(user), channel=channel)


def _recs(spark, rows, zones):
    flat = normalize_events(events_frame(spark, rows))
    return {(r.user_left, r.user_right, r.zone_id): (r.processed_dttm, r.local_time)
            for r in social.friend_recommendations(flat, zones, as_of="2022-06-01").collect()}


def test_recommendation_hand_cases(spark):
    zones = zone_catalog(spark)
    rows = [
        _sub(9, 1, SYD), _sub(10, 1, IN_SYDNEY), _sub(9, 2, SYD), _sub(10, 2, IN_SYDNEY),
        event("message", when=T(2022, 4, 2, 15, 30), message_from=9, message_to=99, pos=SYD),
        _sub(11, 3, SYD), _sub(12, 3, OUT_SYDNEY),
        _sub(13, 4, SYD), _sub(14, 4, SYD),
        event("message", when=T(2022, 5, 3, 9), message_from=14, message_to=13),
        _sub(15, 5, SYD), _sub(16, 6, SYD),
    ]
    assert _recs(spark, rows, zones) == {(9, 10, 1): (dt.date(2022, 6, 1), "02:30:00")}


def test_equator_and_antimeridian_pairs(spark):
    zones = zone_catalog(spark, [("1", "West", "0", "-1", "UTC"), ("2", "East", "0", "1", "UTC")])
    rows = [_sub(17, 7, (0.0, -0.001)), _sub(18, 7, (0.0, 0.001)),
            _sub(19, 8, (0.0, 179.999)), _sub(20, 8, (0.0, -179.999))]
    got = _recs(spark, rows, zones)
    assert set(got) == {(17, 18, 1), (19, 20, 2)}
    assert got[(17, 18, 1)][1] is None


def test_ids_compare_as_numbers(spark):
    zones = zone_catalog(spark)
    rows = [_sub(9, 1, SYD), _sub(10, 1, IN_SYDNEY), _sub(100, 1, SYD)]
    got = _recs(spark, rows, zones)
    assert set(got) == {(9, 10, 1), (9, 100, 1), (10, 100, 1)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cube_join_equals_brute_force(spark, seed):
    """Clusters near the poles, the antimeridian and ordinary places; radius 1 km."""
    rnd = random.Random(seed)
    centres = [(89.9995, 10.0), (-89.9999, -120.0), (0.0, 179.9995), (12.0, -179.9999), (-33.87, 151.21)]
    rows = []
    for i in range(300):
        lat0, lon0 = rnd.choice(centres)
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.01, 0.01)))
        lon = lon0 + rnd.uniform(-0.01, 0.01)
        lon = (lon + 180.0) % 360.0 - 180.0
        rows.append((rnd.randint(1, 3), rnd.randint(1, 60), lat, lon, rnd.randint(1, 4)))
    pts = spark.createDataFrame(rows, "channel long, user_id long, lat double, lon double, zone_id int")
    fast = {tuple(r) for r in social.nearby_point_pairs(pts, 1.0).distinct().collect()}
    a, b = pts.alias("a"), pts.alias("b")
    slow = a.join(b, (F.col("a.channel") == F.col("b.channel")) & (F.col("a.user_id") < F.col("b.user_id"))).where(
        haversine_km("a.lat", "a.lon", "b.lat", "b.lon") < 1.0
    ).select("a.channel", F.col("a.user_id").alias("user_left"), F.col("b.user_id").alias("user_right"), "a.zone_id")
    slow = {tuple(r) for r in slow.distinct().collect()}
    assert fast == slow and len(slow) > 0


def test_contact_pairs_are_symmetric(spark):
    rows = [event("message", when=T(2022, 5, 1), message_from=1, message_to=2),
            event("message", when=T(2022, 5, 1), message_from=3, message_to=3),
            event("message", when=None, message_from=4, message_to=None)]
    got = {tuple(r) for r in social.contact_pairs(normalize_events(events_frame(spark, rows))).collect()}
    assert got == {(1, 2), (2, 1), (3, 3)}


def test_components_chain_and_star(spark):
    from geomarts.operators.graph import connected_components, undirected_edges
    chain = [(i, i + 1) for i in range(50, 80)]
    star = [(7, j) for j in range(200, 230)]
    pairs = spark.createDataFrame(chain + star + [(5, 5)], "user_left long, user_right long")
    got = {r.user_id: r.component_id for r in connected_components(undirected_edges(pairs)).collect()}
    assert all(got[i] == 50 for i in range(50, 81))
    assert all(got[j] == 7 for j in [7] + list(range(200, 230)))
    assert 5 not in got


def test_shared_channels_of_pairs_without_contact(spark):
    points = spark.createDataFrame(
        [(1, 10, -33.0, 151.0, 1), (1, 11, -33.001, 151.0, 1),  # near on channel 1
         (2, 10, -33.0, 151.0, 1), (2, 11, -33.0, 151.001, 1), (2, 10, -33.0005, 151.0, 2),  # and on 2, twice
         (3, 10, -33.0, 151.0, 1), (3, 11, -34.0, 151.0, 1),  # far apart on 3
         (1, 12, -33.0, 151.0, 1)],
        "channel long, user_id long, lat double, lon double, zone_id int")
    flat = normalize_events(events_frame(spark, [event("message", when=T(2022, 5, 1), message_from=12, message_to=10)]))
    got = {tuple(r) for r in social.shared_channel_counts(flat, points, 1.0).collect()}
    assert got == {(10, 11, 2), (11, 12, 1)}


def test_recommendations_per_user_counts_a_partner_once(spark):
    recs = spark.createDataFrame([(1, 2, 7), (1, 2, 8), (1, 3, 7)], "user_left long, user_right long, zone_id int")
    per_user = social.recommendations_per_user(recs)
    assert {tuple(r) for r in per_user.collect()} == {(1, 3, 2, 2), (2, 2, 1, 2), (3, 1, 1, 1)}
    # Distinct counts of two columns would copy every pair for each of them.
    assert "Expand" not in per_user._jdf.queryExecution().executedPlan().toString()


def test_copied_points_are_not_broadcast(spark):
    points = spark.createDataFrame([(1, 1, 0.0, 0.0, 7)], "channel long, user_id long, lat double, lon double, zone_id int")
    plan = social.nearby_point_pairs(points)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_pairs_are_shuffled_once(spark):
    """Pairs outnumber all other rows, so taking distinct ones and leaving out contacts must share a shuffle."""
    rows = [event("subscription", T(2022, 5, 1), IN_SYDNEY, user=str(k), channel=1) for k in (1, 2)]
    flat, zones = normalize_events(events_frame(spark, rows)), zone_catalog(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        recs = social.friend_recommendations(flat, zones, as_of="2022-06-01")
        plan = recs._jdf.queryExecution().executedPlan().toString()
        assert recs.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(user_left" in line]
    assert len(shuffles) == 1
