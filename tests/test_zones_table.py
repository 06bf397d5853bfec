"""Validation of the city table and the nearest-zone search."""

import random

import numpy as np
import pytest

from geomarts.operators.locate import attach_nearest_zone, locate_events
from geomarts.sources.zones import InvalidZoneTable, ZoneCatalog, load_zones

from helpers import CENTRES, HAND_ZONES, event, events_frame, zone_catalog

SCHEMA = "id STRING, city STRING, lat STRING, lng STRING, timezone STRING"


def test_decimal_comma_and_names_kept(spark):
    rows = [("1", " Éstrelle Bay ", "-33,7900", "151,0200", "Australia/Sydney"),
            ("2", "Éstrelle Bay ", "-30", "150,5", "Australia/Lord_Howe")]
    got = load_zones(spark.createDataFrame(rows, SCHEMA)).orderBy("zone_id").collect()
    assert [tuple(r) for r in got] == [(1, " Éstrelle Bay ", -33.79, 151.02, "Australia/Sydney"),
                                       (2, "Éstrelle Bay ", -30.0, 150.5, "Australia/Lord_Howe")]


@pytest.mark.parametrize("bad", [
    ("x", "A", "1,0", "1,0", "Australia/Perth"),
    ("1.5", "A", "1,0", "1,0", "Australia/Perth"),
    ("9", "A", "abc", "1,0", "Australia/Perth"),
    ("9", "A", "1,0", "1,0,0", "Australia/Perth"),
    ("9", "A", "95,0", "1,0", "Australia/Perth"),
    ("9", "A", "1,0", "-181", "Australia/Perth"),
    ("9", "A", "NaN", "1,0", "Australia/Perth"),
    ("9", "A", "1,0", "1,0", "Mars/Olympus"),
    ("1", "Duplicate", "1,0", "1,0", "Australia/Perth"),
])
def test_any_bad_row_rejects_the_table(spark, bad):
    with pytest.raises(InvalidZoneTable):
        load_zones(spark.createDataFrame(HAND_ZONES + [bad], SCHEMA))


def test_equal_distance_goes_to_lower_zone_id(spark):
    zones = zone_catalog(spark, [("2", "East", "0", "1", "UTC"), ("1", "West", "0", "-1", "UTC")])
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    assert attach_nearest_zone(df, zones).first().zone_id == 1


def test_no_maximum_distance(spark):
    zones = zone_catalog(spark)
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    row = attach_nearest_zone(df, zones).first()
    assert row.zone_id == 4 and row.distance_km > 12000


def test_copies_at_different_positions_stay_apart(spark):
    zones = zone_catalog(spark)
    syd, per = CENTRES["Sydney"], CENTRES["Perth"]
    rows = [event("reaction", when="2022-05-01 10:00:00", pos=p, message_id=5, reaction_from="7") for p in (syd, per)]
    rows.append(event("reaction", when="2022-05-01 10:00:00", message_id=5, reaction_from="7"))
    rows.append(rows[0])
    got = sorted(r.zone_id for r in locate_events(events_frame(spark, rows), zones).collect())
    assert got == [1, 4]


def _brute_force(points, rows):
    """Nearest zone id per point by measuring every zone."""
    lat, lon, ids = (np.array([float(r[k].replace(",", ".")) for r in rows]) for k in (2, 3, 0))
    p, q = np.radians(lat), np.radians(lon)
    out = []
    for a, b in np.radians(points):
        h = np.sin((p - a) / 2) ** 2 + np.cos(a) * np.cos(p) * np.sin((q - b) / 2) ** 2
        out.append(int(ids[np.lexsort((ids, h))[0]]))
    return out


def _random_zones(rnd, count, south=-90.0, north=90.0, west=-180.0, east=180.0):
    return [(str(i), f"z{i}", f"{rnd.uniform(south, north):.6f}", f"{rnd.uniform(west, east):.6f}", "UTC")
            for i in range(1, count + 1)]


@pytest.mark.parametrize("count,crowd", [(1, 0), (40, 0), (30, 60)])
def test_search_matches_measuring_every_zone(spark, count, crowd):
    """Points all over the globe, the poles, the antimeridian and zones crowded into one place included."""
    rnd = random.Random(count)
    rows = _random_zones(rnd, count)
    rows += [(str(1000 + i), *r[1:]) for i, r in enumerate(_random_zones(rnd, crowd, 10, 10.3, 20, 20.3))]
    zones = zone_catalog(spark, rows)
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(1500)]
    points += [(rnd.uniform(9.9, 10.4), rnd.uniform(19.9, 20.4)) for _ in range(500)]
    points += [(90.0, 0.0), (-90.0, 33.0), (0.0, 180.0), (0.0, -180.0), (45.0, 180.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i long, lat double, lon double")
    got = [r.zone_id for r in attach_nearest_zone(df, zones).orderBy("i").collect()]
    assert got == _brute_force(points, rows)


def test_zones_a_few_metres_apart(spark):
    """The nearer of two close centres wins, whichever has the lower id."""
    zones = zone_catalog(spark, [("1", "A", "0,0", "0,0", "UTC"), ("2", "B", "0,0", "0,00008", "UTC")])
    row = attach_nearest_zone(spark.createDataFrame([(0.0, 0.00006)], "lat double, lon double"), zones).first()
    assert row.zone_id == 2 and row.distance_km == pytest.approx(0.002224, rel=1e-3)


def test_positions_off_the_usual_range(spark):
    """Longitude 541 is longitude -179, and latitude 95 is latitude 85 across the pole; infinity loses no row."""
    zones = zone_catalog(spark, [("1", "A", "0", "-179", "UTC"), ("2", "B", "85", "10", "UTC"), ("3", "C", "0", "0", "UTC")])
    df = spark.createDataFrame([(0.0, 541.0), (95.0, -170.0), (float("inf"), 0.0)], "lat double, lon double")
    got = [r.zone_id for r in attach_nearest_zone(df, zones).collect()]
    assert got[:2] == [1, 2] and len(got) == 3


def test_more_zones_than_a_search_could_measure_one_by_one(spark):
    rnd = random.Random(3)
    places = _random_zones(rnd, 200)
    rows = [(str(i), *places[i % 200][1:]) for i in range(50_001)]
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i long, lat double, lon double")
    got = attach_nearest_zone(df, zone_catalog(spark, rows)).orderBy("i").collect()
    assert [r.zone_id for r in got] == _brute_force(points, rows)


def test_many_zones_at_one_place(spark):
    rows = spark.range(1, 50_002).selectExpr("cast(id as string) id", "'A' city", "'1,5' lat", "'2,5' lng", "'UTC' timezone")
    df = spark.createDataFrame([(50.0, 60.0)], "lat double, lon double")
    assert attach_nearest_zone(df, ZoneCatalog.load(rows)).first().zone_id == 1


def test_city_csv_with_and_without_time_zones(spark, tmp_path):
    from geomarts.plans.lake import Lake
    from geomarts.sources.zones import read_zone_csv

    # Made-up city file in the semicolon, decimal-comma layout.
    plain = tmp_path / "cities.csv"
    plain.write_text("id;city;lat;lng\n1;Sydney;-33,87;151,21\n6;Gold Coast;-28,02;153,40\n", encoding="utf-8")
    got = {r.zone_id: (r.city, r.zone_lat, r.zone_lon, r.timezone)
           for r in load_zones(read_zone_csv(spark, str(plain))).collect()}
    assert got == {1: ("Sydney", -33.87, 151.21, "Australia/Sydney"),
                   6: ("Gold Coast", -28.02, 153.4, "Australia/Brisbane")}
    typed = tmp_path / "typed.csv"
    typed.write_text("id;city;lat;lng;timezone\n2;Melbourne;-37,81;144,96;Australia/Melbourne\n", encoding="utf-8")
    lake = Lake(spark, events_path=str(tmp_path / "none.parquet"), zones_path=str(typed))
    assert [(z.zone_id, z.timezone) for z in lake.zones.frame.collect()] == [(2, "Australia/Melbourne")]
