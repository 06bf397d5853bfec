"""Distance, time parsing and id parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators.normalize import normalize_events

from helpers import CENTRES, IN_SYDNEY, OUT_SYDNEY, event, events_frame

SYD, MEL = CENTRES["Sydney"], CENTRES["Melbourne"]

DISTANCES = [
    ((10.0, 20.0), (10.0, 20.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.1949),
    ((0.0, 0.0), (0.0, 180.0), 20015.0868),
    ((0.0, 179.999), (0.0, -179.999), 0.2224),
    (SYD, MEL, 713.3767),
    (SYD, IN_SYDNEY, 0.9896),
    (SYD, OUT_SYDNEY, 1.0008),
]


@pytest.mark.parametrize("a,b,km", DISTANCES)
def test_haversine_hand_values(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "lat1 double, lon1 double, lat2 double, lon2 double")
    fwd, back = df.select(haversine_km("lat1", "lon1", "lat2", "lon2"), haversine_km("lat2", "lon2", "lat1", "lon1")).first()
    assert fwd == pytest.approx(km, abs=1e-4)
    assert fwd == back


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0] is None


TIMES = [
    ("2022-05-01 10:00:05", dt.datetime(2022, 5, 1, 10, 0, 5)),
    ("2022-05-01 10:00:05.1", dt.datetime(2022, 5, 1, 10, 0, 5, 100000)),
    ("2022-05-01 10:00:05.123456", dt.datetime(2022, 5, 1, 10, 0, 5, 123456)),
    ("2022-05-01 10:00:05.1234567", None),
    ("2022-05-01T10:00:05", None),
    (" 2022-05-01 10:00:05", None),
    ("2022-05-01", None),
    ("2022-02-30 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("unknown", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected", TIMES)
def test_time_text(spark, text, expected):
    raw = events_frame(spark, [event("reaction", when=text, date=dt.date(2022, 5, 1))])
    row = normalize_events(raw).first()
    assert row.datetime == expected
    assert row.event_ts == expected


def test_event_time_falls_back_to_client_time(spark):
    rows = [
        event("message", when=None, message_ts="2022-05-01 09:00:00", message_from=1),
        event("message", when="2022-05-01 09:00:30", message_ts="2022-05-01 09:00:00", message_from=1),
        event("message", when="unknown", message_ts="2022-05-01 09:00:00", message_from=1),
        event("message", when=None, message_ts=None, message_from=1),
    ]
    got = [r.event_ts for r in normalize_events(events_frame(spark, rows)).collect()]
    assert got == [dt.datetime(2022, 5, 1, 9), dt.datetime(2022, 5, 1, 9, 0, 30), dt.datetime(2022, 5, 1, 9), None]


@pytest.mark.parametrize("text,expected", [("12", 12), ("007", 7), (" 12", None), ("12a", None), ("-3", None),
                                           ("99999999999999999999", None), ("", None), (None, None)])
def test_digit_ids(spark, text, expected):
    raw = events_frame(spark, [event("subscription", when="2022-05-01 10:00:00", user=text, reaction_from=text, channel=1)])
    row = normalize_events(raw).first()
    assert row.subscriber == expected
    assert row.reaction_from == expected


def test_nan_position_becomes_null(spark):
    raw = events_frame(spark, [event("message", when="2022-05-01 10:00:00", pos=(float("nan"), 1.0), message_from=1)])
    row = normalize_events(raw).first()
    assert row.lat is None and row.lon == 1.0


def test_minute_floor_ignores_session_time_zone(spark):
    from geomarts.functions.timefmt import floor_minute
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2022-03-13 02:30:05.5",)], "s string")
        got = df.select(floor_minute(F.col("s").cast("timestamp_ntz"))).first()[0]
        assert got == dt.datetime(2022, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_checkpoint_root_falls_back_to_a_private_folder_in_local_mode(spark, monkeypatch):
    import geomarts.runtime as rt

    class NoSetting:
        def get(self, key, default=None):
            return default

    class Ctx:
        master = "local[2]"

        def __init__(self):
            self.dir = None

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, d):
            self.dir = d + "/run"

    class Session:
        conf = NoSetting()
        sparkContext = Ctx()

    s = Session()
    root = rt.checkpoint_root(s)
    assert root.endswith("/run") and rt.checkpoint_root(s) == root
    s.sparkContext.master = "yarn"
    s.sparkContext.dir = None
    with pytest.raises(RuntimeError):
        rt.checkpoint_root(s)


def test_tuning_keeps_an_explicit_setting(spark):
    from geomarts.runtime import tune_session
    key = "spark.sql.codegen.hugeMethodLimit"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "65535")
        tune_session(spark)
        assert spark.conf.get(key) == "8000"
        spark.conf.set(key, "4000")
        tune_session(spark)
        assert spark.conf.get(key) == "4000"
    finally:
        spark.conf.set(key, old)
