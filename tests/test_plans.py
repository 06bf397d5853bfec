"""Physical plans: no Python evaluation, no cartesian products, filters and pruning in the scan."""

import datetime as dt
import os

from helpers import event, events_frame

from geomarts.llm import simhash
from geomarts.operators import graph
from geomarts.operators.quality import copy_counts, event_quality_profile
from geomarts.plans import jobs
from geomarts.runtime import Scratch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_marts_stay_on_the_jvm(spark, data_root):
    lake = os.path.join(data_root, "sf0.001")
    for job in (jobs.city_stays_job, jobs.zone_event_counts_job, jobs.nearby_subscribers_job,
                jobs.recommendations_per_zone_job, jobs.distance_rounded_job, jobs.border_events_job):
        plan = _plan(job(spark, lake))
        for word in BANNED:
            assert word not in plan, (job.__name__, word)


def test_locating_shuffles_no_events(spark, data_root):
    """The zones of each cube are sent to the events, or tiny event tables to them; nothing is sorted to be joined."""
    plan = _plan(jobs.locate_events_job(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_position_filter_and_pruning_reach_the_scan(spark, data_root):
    lake = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.user_locations_job(spark, lake))
    assert "PushedFilters: [IsNotNull(event.message_from)" in plan or "IsNotNull(event.message_from)" in plan
    assert "message:string" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(jobs.locate_events_job(spark, lake))
    assert "IsNotNull(lat)" in plan and "IsNotNull(lon)" in plan


def test_copies_are_found_without_shuffling_payloads(spark):
    """Whole payloads as grouping keys fill the memory of a task and the shuffle."""
    raw = events_frame(spark, [event("message", dt.datetime(2022, 5, 1, 12), message_from=1)])
    plan = _plan(event_quality_profile(raw))
    keys = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert keys and not any("event#" in line for line in keys)


def test_rows_that_differ_in_any_field_are_no_copies(spark):
    day = dt.datetime(2022, 5, 1, 12)
    rows = [
        event("message", day, (0.0, 1.0), message_from=1, message=None),
        event("message", day, (-0.0, 1.0), message_from=1, message=None),  # equal to the first
        event("message", day, (0.0, 1.0), message_from=1, message=""),
        event("message", day, (0.0, 1.0), message_from=1, message="-"),
        event("message", day, (0.0, 1.0), message_from=1, message_to=1, message=None),
        event("message", day, (0.0, 1.0), message_from=1, message=None, user="1"),
        event("message", day, (0.0, 1.0), message_from=1, message=None, user="01"),
        event("message", day, (float("nan"), 1.0), message_from=1, message=None),
        event("message", day, (float("nan"), 1.0), message_from=1, message=None),
    ]
    profile = event_quality_profile(events_frame(spark, rows)).first()
    assert (profile.rows, profile.copies, profile.no_position) == (9, 2, 2)


def test_whole_rows_are_counted_without_a_table_of_them(spark):
    """A hash table of whole rows grows with the file that a task reads."""
    noon = dt.datetime(2022, 5, 1, 12)
    often, twice, once = (event("message", noon, message_from=k, message="x" * k) for k in (1, 2, 3))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        raw = events_frame(spark, [often] * 9 + [twice, once, twice] + [often] * 8)
        counts = copy_counts(raw)
        assert {(r.event.message_from, r.event.message, r.n) for r in counts.collect()} == {
            (1, "x", 17), (2, "xx", 2), (3, "xxx", 1)}
        assert counts.columns == [*raw.columns, "n"] and "HashAggregate" not in _plan(counts)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_near_duplicate_groups_are_joined_without_broadcasts(spark, monkeypatch):
    """A broadcast table per round would fill the memory of Spark's driver."""
    plans, keep = [], Scratch.keep

    def recorded(self, df):
        plans.append(_plan(df))
        return keep(self, df)

    monkeypatch.setattr(Scratch, "keep", recorded)
    links = graph.undirected_edges(spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long"), "a", "b")
    assert {tuple(r) for r in graph.connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, "four")], "doc_id long, text string")
    plans.append(_plan(simhash.near_duplicates(docs)))
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("BroadcastHashJoin" in p for p in plans)
