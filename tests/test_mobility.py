"""Stays, home city, travel history and local time on hand-made users."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.operators import mobility
from geomarts.operators.normalize import normalize_events

from helpers import CENTRES, IN_SYDNEY, event, events_frame, zone_catalog

T = dt.datetime


def _msg(user, when, city=None, pos=None):
    return event("message", when=when, pos=pos or (CENTRES[city] if city else None), message_from=user)


STAY_CASES = [
    _msg(1, T(2022, 1, 1, 23, 59), "Sydney"), _msg(1, T(2022, 1, 10, 12), "Sydney"),
    _msg(1, T(2022, 1, 29, 0, 1), "Melbourne"), _msg(1, T(2022, 2, 5, 8), "Perth"),
    _msg(2, T(2022, 1, 1, 8), "Sydney"), _msg(2, T(2022, 1, 28, 8), "Melbourne"),
    _msg(3, T(2022, 1, 1, 8), "Perth"), _msg(3, T(2022, 3, 1, 8), "Perth"),
    _msg(4, T(2022, 1, 1, 8), "Sydney"), _msg(4, T(2022, 3, 1, 8), "Perth"), _msg(4, T(2022, 4, 1, 8), "Sydney"),
    _msg(5, T(2022, 1, 1, 8)),
]

EXPECTED_MART = {
    1: ("Perth", "Sydney", 3, ["Sydney", "Melbourne", "Perth"]),
    2: ("Melbourne", None, 2, ["Sydney", "Melbourne"]),
    3: ("Perth", "Perth", 1, ["Perth"]),
    4: ("Sydney", "Perth", 3, ["Sydney", "Perth", "Sydney"]),
}


@pytest.fixture(scope="module")
def stays(spark):
    zones = zone_catalog(spark)
    flat = normalize_events(events_frame(spark, STAY_CASES))
    return mobility.city_stays(mobility.user_locations(flat, zones)).cache()


def test_user_mart_hand_cases(spark, stays):
    got = {r.user_id: (r.act_city, r.home_city, r.travel_count, r.travel_array)
           for r in mobility.user_mart(stays).collect()}
    assert got == EXPECTED_MART


def test_stay_days_are_calendar_days(stays):
    got = {(r.user_id, r.city): r.days for r in stays.where(F.col("user_id").isin(1, 2)).collect()}
    assert got[(1, "Sydney")] == 28
    assert got[(2, "Sydney")] == 27


def test_newest_first_is_reversed(spark, stays):
    got = {r.user_id: r.travel_array for r in mobility.travel_array(stays, newest_first=True).collect()}
    assert got[1] == ["Perth", "Melbourne", "Sydney"]


def test_closer_point_of_a_minute_wins(spark):
    zones = zone_catalog(spark)
    rows = [_msg(7, T(2022, 5, 1, 10, 0, 5), "Perth"), _msg(7, T(2022, 5, 1, 10, 0, 55), pos=IN_SYDNEY)]
    locs = mobility.user_locations(normalize_events(events_frame(spark, rows)), zones).collect()
    assert [(r.minute, r.city) for r in locs] == [(T(2022, 5, 1, 10, 0), "Perth")]


def test_stays_cross_midnight_and_silent_days(spark):
    """Runs continue across days without messages; a change at midnight starts a stay."""
    zones = zone_catalog(spark)
    rows = [_msg(8, T(2022, 5, 1, 23, 59), "Sydney"), _msg(8, T(2022, 5, 4, 0, 0), "Sydney"),
            _msg(8, T(2022, 5, 5, 0, 0), "Perth"), _msg(8, T(2022, 5, 5, 0, 1), "Sydney"),
            _msg(8, T(2022, 5, 9, 12, 0), "Sydney")]
    flat = normalize_events(events_frame(spark, rows))
    got = [(r.city, r.start_ts, r.end_ts, r.days) for r in
           mobility.city_stays(mobility.user_locations(flat, zones)).orderBy("start_ts").collect()]
    assert got == [
        ("Sydney", T(2022, 5, 1, 23, 59), T(2022, 5, 5, 0, 0), 4),
        ("Perth", T(2022, 5, 5, 0, 0), T(2022, 5, 5, 0, 1), 0),
        ("Sydney", T(2022, 5, 5, 0, 1), T(2022, 5, 9, 12, 0), 4),
    ]


LOCAL = [
    (T(2022, 4, 2, 15, 30), "Sydney", T(2022, 4, 3, 2, 30)),
    (T(2022, 4, 2, 16, 30), "Sydney", T(2022, 4, 3, 2, 30)),
    (T(2022, 4, 2, 15, 30), "Brisbane", T(2022, 4, 3, 1, 30)),
    (T(2022, 4, 2, 15, 30), "Darwin", T(2022, 4, 3, 1, 0)),
    (T(2022, 4, 2, 15, 30), "Perth", T(2022, 4, 2, 23, 30)),
]


@pytest.mark.parametrize("utc,city,wall", LOCAL)
def test_local_time_follows_daylight_saving(spark, utc, city, wall):
    zones = zone_catalog(spark)
    flat = normalize_events(events_frame(spark, [_msg(9, utc, city)]))
    row = mobility.user_local_time(mobility.current_city(mobility.user_locations(flat, zones))).first()
    assert row.local_time == wall


def test_heavy_user_spread_over_many_days(spark):
    """One user with many days and stays gives the same result as a direct per-user computation."""
    zones = zone_catalog(spark)
    cities = ["Sydney", "Sydney", "Perth", "Perth", "Perth", "Melbourne"]
    rows = [_msg(42, T(2022, 3, 1) + dt.timedelta(hours=7 * i), cities[(i // 5) % len(cities)]) for i in range(400)]
    flat = normalize_events(events_frame(spark, rows))
    stays = mobility.city_stays(mobility.user_locations(flat, zones)).orderBy("start_ts").collect()
    seq = [(T(2022, 3, 1) + dt.timedelta(hours=7 * i), cities[(i // 5) % len(cities)]) for i in range(400)]
    expected = []
    for ts, city in seq:
        if not expected or expected[-1][0] != city:
            expected.append([city, ts, None])
    for a, b in zip(expected, expected[1:]):
        a[2] = b[1]
    expected[-1][2] = seq[-1][0]
    assert [(r.city, r.start_ts, r.end_ts) for r in stays] == [tuple(e) for e in expected]
