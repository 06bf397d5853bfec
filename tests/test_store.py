"""Ingest into the store: window, skip of stored days, dynamic overwrite, audit, quarantine."""

import datetime as dt
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from geomarts.operators import quality
from geomarts.plans import marts
from geomarts.sources import store
from geomarts.sources.store import resume_ingest, store_rows, write_store

from helpers import CENTRES, event, events_frame

D = dt.date


def _staged(spark, path):
    rows = []
    for day in range(18, 22):
        for kind, extra in (("message", {"message_from": day}), ("reaction", {"message_id": day, "reaction_from": "1"}),
                            ("subscription", {"user": "2", "channel": 1})):
            rows.append(event(kind, when=dt.datetime(2022, 5, day, 9), date=D(2022, 5, day), **extra))
    events_frame(spark, rows).write.partitionBy("date").parquet(path)


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_ingest_window_skip_and_overwrite(spark, tmp_path):
    staging, ods = str(tmp_path / "staging"), str(tmp_path / "ods")
    _staged(spark, staging)
    store.ingest_events(spark, staging, ods, "2022-05-21", depth=3)
    days = sorted(p for p in os.listdir(ods) if p.startswith("date="))
    assert days == ["date=2022-05-19", "date=2022-05-20", "date=2022-05-21"]
    assert sorted(os.listdir(os.path.join(ods, "date=2022-05-19"))) == [
        "event_type=message", "event_type=reaction", "event_type=subscription"]
    before = _files(ods)
    store.ingest_events(spark, staging, ods, "2022-05-21", depth=3)
    assert _files(ods) == before
    store.ingest_events(spark, staging, ods, "2022-05-21", depth=1, overwrite=True)
    after = _files(ods)
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    assert changed and all("date=2022-05-21" in p for p in changed)
    assert store.scan_store(spark, ods).count() == 9


def test_plan_reads_only_the_window(spark, tmp_path):
    staging = str(tmp_path / "staging")
    _staged(spark, staging)
    from geomarts.sources.events import scan_event_days
    plan = scan_event_days(spark, staging, "2022-05-21", 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_audit_flags_an_incomplete_day(spark, tmp_path):
    staging, ods = str(tmp_path / "staging"), str(tmp_path / "ods")
    _staged(spark, staging)
    partial = store.scan_events(spark, staging).where((F.col("date") == D(2022, 5, 20)) & (F.col("event_type") == "message"))
    store.write_store(partial.select("event", "lat", "lon", "date", "event_type"), ods)
    got = {r.date: (r.staged, r.stored_before, r.stored_after, r.status, r.incomplete)
           for r in store.ingest_audit(spark, staging, ods, "2022-05-22", depth=5).collect()}
    assert got == {
        D(2022, 5, 18): (3, 0, 3, "copied", False),
        D(2022, 5, 19): (3, 0, 3, "copied", False),
        D(2022, 5, 20): (3, 1, 1, "skipped", True),
        D(2022, 5, 21): (3, 0, 3, "copied", False),
        D(2022, 5, 22): (0, 0, 0, "missing", False),
    }


def test_quarantine_writes_every_failing_copy(spark, tmp_path):
    good = event("message", when="2022-05-01 10:00:00", message_from=1)
    rows = [good, good, good,
            event("reaction", when="2022-05-01 10:00:00", message_id=None, reaction_from="2"),
            event("subscription", when="bad time", user="3", channel=1),
            event("click", when="2022-05-01 10:00:00"),
            event("subscription", when="2022-05-01 10:00:00", user="x", channel=1)]
    raw = events_frame(spark, rows)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    report = {(r.event_type, r.reason): r.rows for r in marts.quarantine_bad_events(spark, raw, clean, quarantine).collect()}
    assert report == {("message", "copy"): 2, ("reaction", "no_actor"): 1, ("subscription", "no_time"): 1,
                      ("click", "bad_type"): 1, ("subscription", "no_actor"): 1}
    assert spark.read.parquet(clean).count() == 1
    assert {(r.event_type, r.reason): r.rows for r in quality.quarantine_report(raw).collect()} == report


def test_copy_expansion_in_chunks(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 2), ("c", 23)], "k string, n long")
    got = quality.expand_copies(groups, ["k"], chunk=5).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"b": 1, "c": 22}


def test_command_line_refresh_and_ingest(spark, tmp_path, data_root):
    from geomarts.__main__ import main

    lake = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "marts")
    assert main(["refresh", f"{lake}/geo_events.parquet", f"{lake}/cities.parquet", out, "--as-of", "2022-06-01"]) == 0
    assert sorted(os.listdir(out)) == ["friends", "users", "zones"]
    assert main(["users", f"{lake}/geo_events.parquet", f"{lake}/cities.parquet", str(tmp_path / "u")]) == 0
    assert spark.read.parquet(str(tmp_path / "u")).count() == spark.read.parquet(f"{out}/users").count()
    staging, store_path = str(tmp_path / "staging"), str(tmp_path / "ods")
    _staged(spark, staging)
    assert main(["ingest", staging, store_path, "--end-date", "2022-05-21", "--depth", "2"]) == 0
    assert sorted(p for p in os.listdir(store_path) if p.startswith("date=")) == ["date=2022-05-20", "date=2022-05-21"]


@pytest.mark.parametrize("command", ["zones", "friends"])
def test_command_line_single_marts(spark, tmp_path, data_root, command):
    from geomarts.__main__ import main

    lake = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / command)
    extra = ["--as-of", "2022-06-01"] if command == "friends" else []
    assert main([command, f"{lake}/geo_events.parquet", f"{lake}/cities.parquet", out] + extra) == 0
    assert spark.read.parquet(out).columns[:2] == (["month", "week"] if command == "zones" else ["user_left", "user_right"])


def test_quality_profile_hand_case(spark):
    d = D(2022, 5, 3)
    copy = event("message", when="2022-05-01 10:00:00", date=d, message_from=1, pos=(1.0, 2.0))
    rows = [
        copy, copy, copy,
        event("message", when="2022-05-03 09:00:00", date=d, message_from=2, pos=(float("nan"), 2.0)),
        event("message", when="unknown", message_ts="2022-04-30 23:00:00", date=d, message_from=3),
        event("message", when="0000-00-00 00:00:00", date=d, message_from=4, pos=(1.0, 2.0)),
    ]
    got = quality.event_quality_profile(events_frame(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(d, "message", 6, 2, 1, 2, 2, 4, 3)]


def test_resumed_copy_loses_and_repeats_nothing(spark, tmp_path):
    """Equal rows are matched one by one, with missing and NaN values; a second run adds nothing."""
    day, other = dt.date(2022, 5, 1), dt.date(2022, 3, 1)
    twice = event("message", pos=(float("nan"), None), date=day, message_from=1, message="a")
    once = event("reaction", pos=CENTRES["Sydney"], date=day, reaction_from="7")
    outside = event("message", date=other, message_from=3)
    only_stored = event("message", date=day, message_from=9)
    staging, ods = str(tmp_path / "staging"), str(tmp_path / "ods")
    events_frame(spark, [twice, twice, twice, once, outside]).write.parquet(staging)
    write_store(events_frame(spark, [twice, once, once, only_stored]), ods)
    for _ in range(2):
        resume_ingest(spark, staging, ods, day, depth=3)
        got = Counter((r.event_type, r.message_from) for r in store_rows(spark, ods).collect())
        assert got == {("message", 1): 3, ("reaction", None): 2, ("message", 9): 1}


def test_resumed_copy_into_a_new_store(spark, tmp_path):
    staging, ods = str(tmp_path / "staging"), str(tmp_path / "ods")
    events_frame(spark, [event("message", date=dt.date(2022, 5, 1), message_from=k) for k in range(5)]).write.parquet(staging)
    resume_ingest(spark, staging, ods, dt.date(2022, 5, 1))
    assert store_rows(spark, ods).count() == 5
