"""Stream jobs over a staging folder that fills in two steps, with a restart in between."""

import datetime as dt


from geomarts.operators import social, zones as zone_ops
from geomarts.operators.locate import locate_events
from geomarts.operators.normalize import normalize_events
from geomarts.streaming import jobs

from helpers import CENTRES, event, events_frame, rows_of, zone_catalog

T = dt.datetime
D = dt.date
SYD, PER = CENTRES["Sydney"], CENTRES["Perth"]

# Made-up events for the test: copies, a late arrival and a row without time or position.
ROWS = [
    event("message", when=T(2022, 5, 1, 9), pos=SYD, date=D(2022, 5, 1), message_from=1, message_to=2, message_id=10),
    event("message", when=T(2022, 5, 1, 9), pos=SYD, date=D(2022, 5, 1), message_from=1, message_to=2, message_id=10),
    event("reaction", when=T(2022, 5, 1, 10), pos=PER, date=D(2022, 5, 1), message_id=10, reaction_from="2"),
    event("message", when=T(2022, 5, 2, 9), pos=PER, date=D(2022, 5, 2), message_from=2, message_to=3, message_id=11),
    event("subscription", when=T(2022, 5, 2, 9), pos=SYD, date=D(2022, 5, 2), user="3", channel=5),
    # A late row: it happened on 05-01 but arrives on 05-04, after a later message of the same sender.
    event("message", when=T(2022, 5, 1, 23), pos=SYD, date=D(2022, 5, 4), message_from=2, message_to=1, message_id=12),
    # A copy of the first row arriving in another batch.
    event("message", when=T(2022, 5, 1, 9), pos=SYD, date=D(2022, 5, 4), message_from=1, message_to=2, message_id=10),
    event("message", when=T(2022, 5, 1, 9), pos=SYD, date=D(2022, 5, 1), message_from=1, message_to=2, message_id=10),
    event("message", when=None, pos=None, date=D(2022, 5, 5), message_from=4, message_to=1, message_id=13),
]


def _stage(spark, staging, rows):
    events_frame(spark, rows).write.mode("append").partitionBy("date").parquet(staging)


def _run_in_two_steps(spark, tmp_path, start):
    staging, table, ckpt = str(tmp_path / "staging"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _stage(spark, staging, ROWS[:4])
    start(staging, table, ckpt)
    _stage(spark, staging, ROWS[4:])
    start(staging, table, ckpt)
    start(staging, table, ckpt)
    return table


def test_last_message_time_stream(spark, tmp_path):
    table = _run_in_two_steps(spark, tmp_path, lambda s, t, c: jobs.last_message_time_stream(spark, s, t, c))
    expected = social.last_message_time(normalize_events(events_frame(spark, ROWS)))
    assert rows_of(jobs.read_last_message_time(spark, table)) == rows_of(expected)


def test_contact_pairs_stream(spark, tmp_path):
    table = _run_in_two_steps(spark, tmp_path, lambda s, t, c: jobs.contact_pairs_stream(spark, s, t, c))
    expected = social.contact_pairs(normalize_events(events_frame(spark, ROWS)))
    assert rows_of(jobs.read_contact_pairs(spark, table)) == rows_of(expected)


def test_zone_event_counts_stream_counts_copies_once(spark, tmp_path):
    catalog = zone_catalog(spark)
    table = _run_in_two_steps(spark, tmp_path, lambda s, t, c: jobs.zone_event_counts_stream(spark, s, t, c, catalog))
    expected = zone_ops.zone_event_counts(locate_events(events_frame(spark, ROWS), catalog))
    assert rows_of(jobs.read_zone_event_counts(spark, table)) == rows_of(expected)


def test_zone_search_does_not_shuffle_events(spark):
    catalog = zone_catalog(spark)
    rows = spark.range(10).selectExpr("id", "-33.0 + id as lat", "151.0 as lon")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream, which cannot change its plan
    try:
        plan = catalog.with_nearest(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_zone_counts_keep_their_state_on_disk(spark, tmp_path):
    before = {key: spark.conf.get(key, None) for key in jobs.DISK_STATE}
    catalog = zone_catalog(spark)
    _stage(spark, str(tmp_path / "staging"), ROWS)
    jobs.zone_event_counts_stream(spark, *[str(tmp_path / name) for name in ("staging", "table", "ckpt")], catalog)
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert {key: spark.conf.get(key, None) for key in jobs.DISK_STATE} == before
