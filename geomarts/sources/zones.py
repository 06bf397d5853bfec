"""The zone dimension: city centres with their time zones.

A nearest-zone search looks only at zones that can be nearest.  The earth's surface
is cut into cubes, and a table gives each cube the zones that are nearest to some
point of it.  A position finds its cube by arithmetic, joins that table and measures
the exact distance to the few zones of the cube.  Spark sends the table to the events
while it is small and shuffles both when it is not.
"""

from __future__ import annotations

import math
import zoneinfo
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km
from geomarts.runtime import materialize
from geomarts.schemas import RAW_ZONES

# The first cubes are as small as FIRST_PAIRS pairs of cube and zone allow; a cube with more than CANDIDATES
# zones is then cut in eight, down to FINEST_LEVEL (24 m).  All of it steers speed, never results.
FIRST_PAIRS = 1 << 18
CANDIDATES = 32
FINEST_LEVEL = 19
# In earth radii; added to every reach, far above the rounding error of a distance.
SLACK = 1e-7

# Zones measured against each copy of a point when all of them are wanted.
BLOCK_ZONES = 64

# Time zones for city files without a time-zone column.
CITY_TIMEZONES = {
    "Australia/Adelaide": ["Adelaide"],
    "Australia/Brisbane": ["Brisbane", "Cairns", "Gold Coast", "Ipswich", "Mackay", "Rockhampton", "Toowoomba", "Townsville"],
    "Australia/Darwin": ["Darwin"],
    "Australia/Hobart": ["Hobart", "Launceston"],
    "Australia/Melbourne": ["Ballarat", "Bendigo", "Cranbourne", "Geelong", "Melbourne"],
    "Australia/Perth": ["Bunbury", "Perth"],
    "Australia/Sydney": ["Canberra", "Maitland", "Newcastle", "Sydney", "Wollongong"],
}


class InvalidZoneTable(ValueError):
    """Raised when any row of the city table is unusable; no zones are returned then."""


def read_zone_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Reads the city CSV (header row, ``;`` delimiter) with every column as text."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    if "timezone" not in raw.columns:
        raw = raw.withColumn("timezone", derived_timezone(F.col("city")))
    return raw.select(*[F.col(f.name).cast("string") for f in RAW_ZONES.fields])


def read_zone_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet copy of the city table, columns as text."""
    raw = spark.read.parquet(path)
    if "timezone" not in raw.columns:
        raw = raw.withColumn("timezone", derived_timezone(F.col("city")))
    return raw.select(*[F.col(f.name).cast("string") for f in RAW_ZONES.fields])


def derived_timezone(city: Column) -> Column:
    """Time zone of a listed city, for city tables that carry none; NULL, hence invalid, for any other name."""
    return F.coalesce(*[F.when(city.isin(names), F.lit(zone)) for zone, names in CITY_TIMEZONES.items()])


def _decimal_comma(c: Column) -> Column:
    """A plain decimal number with a comma or a dot; any other text gives NULL."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+([.,][0-9]+)?\z"), F.regexp_replace(text, ",", ".").try_cast("double"))


def typed_zones(raw: DataFrame) -> DataFrame:
    """Typed zone columns plus ``problem``: the reason a row is invalid, or NULL."""
    known = sorted(zoneinfo.available_timezones())
    zone_id = F.when(F.trim(F.col("id")).rlike(r"^[+-]?[0-9]+\z"), F.trim(F.col("id")).try_cast("int"))
    lat = _decimal_comma(F.col("lat"))
    lon = _decimal_comma(F.col("lng"))
    typed = raw.select(
        zone_id.alias("zone_id"),
        F.col("city"),
        lat.alias("zone_lat"),
        lon.alias("zone_lon"),
        F.col("timezone"),
        F.col("id").alias("raw_id"),
    )
    problem = (
        F.when(F.col("zone_id").isNull(), F.lit("id is not an integer"))
        .when(F.col("city").isNull(), F.lit("city is missing"))
        .when(~F.col("zone_lat").between(-90.0, 90.0) | F.col("zone_lat").isNull(), F.lit("bad latitude"))
        .when(~F.col("zone_lon").between(-180.0, 180.0) | F.col("zone_lon").isNull(), F.lit("bad longitude"))
        .when(F.col("timezone").isNull() | ~F.col("timezone").isin(known), F.lit("unknown time zone"))
    )
    return typed.withColumn("problem", problem)


def load_zones(raw: DataFrame) -> DataFrame:
    """Validated zones: ``zone_id INT, city, zone_lat, zone_lon DOUBLE, timezone``.

    Coordinates use a decimal comma.  The whole table is rejected
    (``InvalidZoneTable``) if an id is not an integer or repeats, a coordinate
    does not parse or is out of range, or a time zone is not a known IANA id,
    because a single bad centre would silently misplace events.  The checks
    run as Spark aggregates, so a table of any size can be loaded; the error
    names the first few faults.
    """
    typed = typed_zones(raw)
    faults = typed.groupBy("zone_id").agg(
        F.count("*").alias("rows"), F.min(F.when(F.col("problem").isNotNull(), F.struct("raw_id", "problem"))).alias("bad")
    ).where("bad is not null or rows > 1").limit(20).collect()
    if faults:
        raise InvalidZoneTable("invalid zone rows: " + "; ".join(
            f"{r.bad.raw_id!r}: {r.bad.problem}" if r.bad else f"{r.zone_id}: id repeats" for r in faults
        ))
    return typed.select("zone_id", "city", "zone_lat", "zone_lon", "timezone")


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    p, lam = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)]


def _cube_id(i: Column, j: Column, k: Column, level: int) -> Column:
    """One number for a cube; level ``level`` cuts each axis of the earth into 2^level."""
    return ((i * (1 << level) + j) * (1 << level) + k) * 32 + level


def _cube_of(vector: list[Column], level: int) -> Column:
    steps = 1 << level
    return _cube_id(*[F.least(F.floor((c + 1) * (steps / 2)), F.lit(steps - 1)) for c in vector], level)


def _on_surface(level: int) -> Column:
    """Whether the cube ``i, j, k`` holds points of the sphere."""
    side = 2.0 / (1 << level)
    low = [F.col(axis) * side - 1 for axis in "ijk"]
    nearest = sum(F.pow(F.greatest(c, -(c + side), F.lit(0.0)), 2) for c in low)
    farthest = sum(F.pow(F.greatest(F.abs(c), F.abs(c + side)), 2) for c in low)
    return (nearest <= 1 + SLACK) & (farthest >= 1 - SLACK)


class ZoneCells:
    """For every cube the zones that are nearest, or less than ``margin_km`` farther, for some point of it.

    Of zones with the same centre only the ``per_place`` lowest ids are kept.
    """

    def __init__(self, zones: DataFrame, count: int, margin_km: float = 0.0, per_place: int = 1):
        vector = dict(zip(("x", "y", "z"), _unit_vector(F.col("zone_lat"), F.col("zone_lon"))))
        place = Window.partitionBy("zone_lat", "zone_lon").orderBy("zone_id")
        zones = zones.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= per_place).drop("rank")
        points = zones.select("zone_id", *[c.alias(axis) for axis, c in vector.items()], F.lit(0).alias("one"))
        # A level has about five cubes on the surface for each square of an axis' steps.
        level = min(max((FIRST_PAIRS // (5 * count)).bit_length() // 2, 2), 6)
        cubes = zones.sparkSession.range(1 << (3 * level)).select(
            F.shiftright("id", 2 * level).alias("i"), F.shiftright("id", level).bitwiseAND((1 << level) - 1).alias("j"),
            F.col("id").bitwiseAND((1 << level) - 1).alias("k"), (F.col("id") * 0).cast("int").alias("one"),
        ).where(_on_surface(level))
        pairs = cubes.join(points, "one")
        levels, done = [], None
        while True:
            levels.append(level)
            kept = materialize(self._candidates(pairs, level, margin_km), "zone-cells")
            # So few zones crowd no cube; then nothing needs to be read to know it.
            last = level == FINEST_LEVEL or count <= CANDIDATES or kept.where("crowded").isEmpty()
            settled = kept if last else kept.where("not crowded")
            done = settled if done is None else done.unionByName(settled)
            if last:
                break
            eighths = F.explode(F.sequence(F.lit(0), F.lit(7)))
            pairs = kept.where("crowded").withColumn("part", eighths).withColumns(
                {axis: F.col(axis) * 2 + F.shiftright("part", n).bitwiseAND(1) for n, axis in enumerate("ijk")}
            ).where(_on_surface(level + 1))
            level += 1
        # Every search would run this plan again.  Spark also knows the size of a written table, so it sends
        # a small one to the events instead of shuffling them by cube, where a large city fills one task.
        self.cells = materialize(done.join(zones, "zone_id").groupBy(F.col("cube").alias("_cube")).agg(
            F.collect_list(F.struct(*ZoneCatalog.COLUMNS)).alias("_candidates")
        ), "zone-cells")
        if len(levels) > 1:
            levels = sorted(r[0] for r in self.cells.select(F.col("_cube") % 32).distinct().collect())
        self.levels = levels

    @staticmethod
    def _candidates(pairs: DataFrame, level: int, margin_km: float) -> DataFrame:
        """The pairs of cube and zone in which the zone is a candidate, and whether the cube is ``crowded``.

        No point of a cube is farther from its centre than a corner is, so a zone that is farther from the
        centre than the nearest one by more than a diagonal is nearest to no point of the cube.
        """
        side = 2.0 / (1 << level)
        apart = F.sqrt(sum(F.pow((F.col(axis) + 0.5) * side - 1 - F.col(c), 2) for axis, c in zip("ijk", "xyz")))
        placed = pairs.withColumn("cube", _cube_id(F.col("i"), F.col("j"), F.col("k"), level)).repartition("cube")
        cube = Window.partitionBy("cube")
        diagonal = math.sqrt(3) * side
        near = placed.withColumn("apart", apart).withColumn("least", F.min("apart").over(cube)).where(
            F.col("apart") <= F.col("least") + diagonal + margin_km / EARTH_RADIUS_KM + SLACK
        )
        # Smaller cubes tell zones apart only if their distances differ by something like a cube's size.
        crowded = (F.count("*").over(cube) > CANDIDATES) & (F.max("apart").over(cube) - F.col("least") > diagonal / 4)
        return near.select("cube", "i", "j", "k", "x", "y", "z", "zone_id", crowded.alias("crowded"))

    def with_distances(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """Adds ``_scored``: ``distance_km, zone_id, city, timezone`` of every candidate of the row's position."""
        # An infinite coordinate has no place; it is searched at 0 so that its row stays.
        vector = _unit_vector(*[F.when(F.abs(c) < float("inf"), F.col(c)).otherwise(0.0) for c in (lat, lon)])
        step = df.withColumns(dict(zip(("_x", "_y", "_z"), vector)))
        # Exactly one of the levels has the position in a cube that was not cut further.
        cubes = [_cube_of([F.col("_x"), F.col("_y"), F.col("_z")], level) for level in self.levels]
        placed = step.withColumn("_cube", cubes[0] if len(cubes) == 1 else F.explode(F.array(*cubes)))
        return placed.join(self.cells, "_cube").withColumn("_scored", F.transform("_candidates", lambda z: F.struct(
            haversine_km(F.col(lat), F.col(lon), z["zone_lat"], z["zone_lon"]).alias("distance_km"),
            z["zone_id"].alias("zone_id"), z["city"].alias("city"), z["timezone"].alias("timezone"),
        ))).drop("_cube", "_candidates", "_x", "_y", "_z")


class ZoneCatalog:
    """A validated zone table of any size, with nearest-zone search and lookups by zone id."""

    COLUMNS = ("zone_id", "city", "zone_lat", "zone_lon", "timezone")

    def __init__(self, zones: DataFrame):
        """From an already validated zone frame (``load_zones`` output)."""
        # Written once, so that no search parses the table's texts again.
        self.frame = materialize(zones.select(*self.COLUMNS), "zones")
        self.count = self.frame.count()
        if not self.count:
            raise InvalidZoneTable("the zone table is empty")
        self._wider: dict[float, ZoneCells] = {}

    @classmethod
    def load(cls, raw: DataFrame) -> ZoneCatalog:
        """Validates a raw city table."""
        return cls(load_zones(raw))

    @cached_property
    def _index(self) -> ZoneCells:
        return ZoneCells(self.frame, self.count)

    def with_nearest(self, df: DataFrame, lat: str = "lat", lon: str = "lon", name: str = "near") -> DataFrame:
        """Adds struct column ``name``: ``distance_km, zone_id, city, timezone`` of the nearest zone.

        The distance is the haversine distance to the centre; equal distances go to the lower zone id.
        Structs order by distance, then zone id, so the minimum of several is the nearest zone over all
        of their points.  Positions must not be NULL.
        """
        return self._index.with_distances(df, lat, lon).withColumn(name, F.array_min("_scored")).drop("_scored")

    def with_nearest_two(self, df: DataFrame, margin_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Adds ``first`` and ``second``, the nearest and second-nearest zone as in :meth:`with_nearest`.

        Rows stay only if the second zone is less than ``margin_km`` farther than the first.
        """
        if margin_km not in self._wider:
            self._wider[margin_km] = ZoneCells(self.frame, self.count, margin_km, per_place=2)
        ranked = self._wider[margin_km].with_distances(df, lat, lon).withColumn("_two", F.slice(F.sort_array("_scored"), 1, 2))
        both = ranked.withColumns({"first": F.get("_two", F.lit(0)), "second": F.get("_two", F.lit(1))})
        return both.where(F.col("second.distance_km") - F.col("first.distance_km") < margin_km).drop("_scored", "_two")

    def with_every_zone(self, df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """One row per row of ``df`` and zone, with ``zone_id`` and the haversine ``distance_km``.

        The zones are dealt over blocks and each row is copied once to every block.
        """
        blocks = -(-self.count // BLOCK_ZONES)
        zones = self.frame.select("zone_id", "zone_lat", "zone_lon",
                                  F.pmod(F.xxhash64("zone_id"), F.lit(blocks)).cast("int").alias("_block"))
        copies = df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return copies.join(zones, "_block").withColumn(
            "distance_km", haversine_km(F.col(lat), F.col(lon), "zone_lat", "zone_lon")
        ).drop("_block", "zone_lat", "zone_lon")

    def with_fields(self, df: DataFrame, zone_id: str, **fields: str) -> DataFrame:
        """Adds fields of the zone that column ``zone_id`` names: ``new_name="field"``; NULL for an unknown id."""
        zones = self.frame.select(
            F.col("zone_id").alias("_key"), *[F.col(field).alias(name) for name, field in fields.items()]
        )
        return df.join(zones, F.col(zone_id) == F.col("_key"), "left").drop("_key")
