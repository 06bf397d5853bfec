"""Laws the reports must satisfy on real tables, and independence from the input partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from geomarts.operators import mobility, social, zones
from geomarts.operators.locate import locate_events
from geomarts.operators.normalize import normalize_events
from geomarts.plans.lake import Lake

from helpers import rows_of


@pytest.fixture(scope="module")
def lake(spark, data_root):
    return Lake(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def stays(lake):
    return mobility.city_stays(mobility.user_locations(lake.flat(), lake.zones)).cache()


def test_travel_count_is_array_size_and_last_city_is_current(lake, stays):
    mart = mobility.user_mart(stays)
    assert mart.where(F.size("travel_array") != F.col("travel_count")).count() == 0
    assert mart.where(F.element_at("travel_array", -1) != F.col("act_city")).count() == 0
    current = mobility.current_city(mobility.user_locations(lake.flat(), lake.zones))
    last = stays.groupBy("user_id").agg(F.max(F.struct("start_ts", "zone_id")).alias("s")).select(
        "user_id", F.col("s.zone_id").alias("last_zone"))
    assert current.join(last, "user_id").where(F.col("zone_id") != F.col("last_zone")).count() == 0


def test_consecutive_stays_differ_and_moves_add_up(stays):
    moves = mobility.city_transitions(stays)
    assert moves.where(F.col("from_zone_id") == F.col("to_zone_id")).count() == 0
    total = moves.agg(F.sum("moves")).first()[0] or 0
    assert total == stays.count() - stays.select("user_id").distinct().count()


def test_registrations_sum_to_located_senders(lake):
    located = locate_events(lake.raw(), lake.zones)
    regs = zones.zone_registrations(located)
    per_week = regs.select("week", "zone_id", "week_user").distinct().agg(F.sum("week_user")).first()[0]
    senders = located.where((F.col("event_type") == "message") & F.col("message_from").isNotNull()).select(
        "message_from").distinct().count()
    assert per_week == senders


def test_no_recommended_pair_has_been_in_contact(lake):
    flat = lake.flat()
    recs = social.friend_recommendations(flat, lake.zones, as_of="2022-06-01")
    contacts = social.contact_pairs(flat)
    assert recs.join(contacts, ["user_left", "user_right"]).count() == 0
    assert recs.where(F.col("user_left") >= F.col("user_right")).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, lake):
    raw = lake.raw()
    shuffled = raw.repartition(13, F.rand(seed=5))
    for build in (
        lambda r: mobility.user_mart(mobility.city_stays(mobility.user_locations(normalize_events(r), lake.zones))),
        lambda r: zones.zone_mart(locate_events(r, lake.zones)),
        lambda r: social.friend_recommendations(normalize_events(r), lake.zones, as_of="2022-06-01"),
    ):
        assert rows_of(build(raw)) == rows_of(build(shuffled))
