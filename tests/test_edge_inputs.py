"""Inputs at the edge of what the zone table, the event parsing and the reports accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions.ids import digits_to_long
from geomarts.functions.timefmt import parse_event_time
from geomarts.operators.channels import channel_sizes
from geomarts.operators.locate import border_events
from geomarts.operators.normalize import distinct_flat_events
from geomarts.operators.reactions import reaction_reach
from geomarts.plans.marts import quarantine_bad_events
from geomarts.sources.store import ingest_events
from geomarts.sources.zones import InvalidZoneTable, ZoneCatalog, load_zones, read_zone_csv
from helpers import CENTRES, event, events_frame, zone_catalog

SCHEMA = "id STRING, city STRING, lat STRING, lng STRING, timezone STRING"
NOON = dt.datetime(2022, 5, 1, 12)


def test_trailing_newline_is_no_time_and_no_id(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2022-05-01 10:00:00\n")).alias("t"), digits_to_long(F.lit("123\n")).alias("n"),
        parse_event_time(F.lit("2022-05-01 10:00:00")).alias("good"),
    ).first()
    assert row.t is None and row.n is None and row.good is not None


@pytest.mark.parametrize("text", ["-33,5d", "0x1p3", "-33,5\n", "1e1", "NaN", ""])
def test_coordinates_are_plain_decimals(spark, text):
    with pytest.raises(InvalidZoneTable):
        load_zones(spark.createDataFrame([("1", "A", text, "10,0", "UTC")], SCHEMA))


def test_coordinate_with_a_dot_is_accepted(spark):
    assert load_zones(spark.createDataFrame([("1", "A", "-33.5", "10", "UTC")], SCHEMA)).first().zone_lat == -33.5


def test_large_zone_table_loads(spark):
    rows = spark.range(50_001).select(
        F.col("id").cast("string"), F.lit("A").alias("city"), F.lit("1,5").alias("lat"), F.lit("2,5").alias("lng"),
        F.lit("UTC").alias("timezone"),
    )
    assert load_zones(rows).count() == 50_001


def test_equal_distances_go_to_the_lower_zone(spark):
    rows = [("4", "B", "-34,0", "152,0", "UTC"), ("3", "A", "-34,0", "150,0", "UTC"), ("9", "C", "10,0", "0,0", "UTC")]
    catalog = ZoneCatalog.load(spark.createDataFrame(rows, SCHEMA))
    points = spark.createDataFrame([("message", NOON.date(), -32.25, 151.0)], "event_type string, date date, lat double, lon double")
    assert catalog.with_nearest(points).first().near.zone_id == 3
    edge = border_events(points, catalog).first()
    assert (edge.zone_id, edge.second_zone_id) == (3, 4)


def test_border_margin(spark):
    # Zones 100 km apart on the equator; moving by x from the middle makes the distances differ by 2x.
    degree = 111.19492664455873
    rows = [("1", "A", "0,0", "0,0", "UTC"), ("2", "B", "0,0", str(100 / degree).replace(".", ","), "UTC")]
    catalog = ZoneCatalog.load(spark.createDataFrame(rows, SCHEMA))
    inside, outside = (50 - 0.24) / degree, (50 - 0.26) / degree
    points = spark.createDataFrame([("message", NOON.date(), 0.0, x) for x in (inside, outside)],
                                   "event_type string, date date, lat double, lon double")
    assert [r.lon for r in border_events(points, catalog, margin_km=0.5).collect()] == [inside]


def test_derived_time_zones(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text("id;city;lat;lng\n11;Geelong;-38,15;144,36\n24;Bunbury;-33,33;115,64\n", encoding="utf-8")
    zones = {r.city: r.timezone for r in load_zones(read_zone_csv(spark, str(path))).collect()}
    assert zones == {"Geelong": "Australia/Melbourne", "Bunbury": "Australia/Perth"}
    path.write_text("id;city;lat;lng\n1;Atlantis;-38,15;144,36\n", encoding="utf-8")
    with pytest.raises(InvalidZoneTable):
        load_zones(read_zone_csv(spark, str(path)))


def test_quarantine_of_a_clean_log(spark, tmp_path):
    raw = events_frame(spark, [event("message", NOON, CENTRES["Sydney"], message_from=1, message_id=1)])
    found = quarantine_bad_events(spark, raw, str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert found.collect() == [] and spark.read.parquet(str(tmp_path / "clean")).count() == 1


def test_reach_of_a_very_popular_message(spark):
    sydney, melbourne = CENTRES["Sydney"], CENTRES["Melbourne"]
    rows = [event("message", NOON, sydney, message_from=1, message_id=m) for m in (1, 2)]
    rows += [event("reaction", NOON + dt.timedelta(seconds=k), melbourne if k % 4 == 0 else sydney, message_id=1,
                   reaction_from=str(k)) for k in range(400)]
    rows += [event("reaction", NOON, sydney, message_id=2, reaction_from="7")]
    located = zone_catalog(spark).with_nearest(distinct_flat_events(events_frame(spark, rows), located_only=True))
    got = {r.message_id: r for r in reaction_reach(located.withColumn("zone_id", F.col("near.zone_id"))).collect()}
    assert (got[1].reactions, got[1].same_zone) == (400, 300) and (got[2].reactions, got[2].max_km) == (1, 0.0)
    assert got[1].mean_km == pytest.approx(got[1].max_km / 4)


def test_channel_without_positions(spark):
    rows = [event("subscription", NOON, None, user="5", channel=3), event("subscription", NOON, CENTRES["Perth"], user="6", channel=3)]
    got = channel_sizes(distinct_flat_events(events_frame(spark, rows)), zone_catalog(spark)).first()
    assert (got.subscriptions, got.subscribers, got.located_subscribers, got.zones) == (2, 2, 1, 1)


def test_ingest_names_the_days(spark, tmp_path):
    days = [dt.date(2022, 5, d) for d in (1, 2, 3)]
    staged = [event("message", NOON, CENTRES["Sydney"], message_from=1, message_id=k, date=d) for k, d in enumerate(days[:2])]
    staging, store = str(tmp_path / "staging"), str(tmp_path / "store")
    events_frame(spark, staged).write.parquet(staging)
    first = ingest_events(spark, staging, store, days[0], depth=1)
    assert (first["copied"], first["skipped"], first["missing"]) == ([days[0]], [], [])
    second = ingest_events(spark, staging, store, days[2], depth=3)
    assert (second["copied"], second["skipped"], second["missing"]) == ([days[1]], [days[0]], [days[2]])
