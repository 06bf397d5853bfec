"""Access to a lake folder holding ``geo_events``, ``cities`` and ``ods_events``."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators.locate import attach_nearest_zone
from geomarts.runtime import tune_session
from geomarts.operators.normalize import distinct_flat_events, normalize_events, with_position
from geomarts.sources.events import scan_events
from geomarts.sources.zones import ZoneCatalog, load_zones, read_zone_csv, read_zone_parquet


class Lake:
    """Tables of one lake folder, read lazily with declared schemas.

    ``events_path`` and ``zones_path`` may point anywhere; by default they are
    ``geo_events.parquet`` and ``cities.parquet`` inside ``root``.  A zone
    path ending in ``.csv`` is read as the ``;``-separated city file.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, events_path: str | None = None,
                 zones_path: str | None = None):
        tune_session(spark)
        self.spark = spark
        self.root = root
        self.events_path = events_path or os.path.join(root, "geo_events.parquet")
        self.zones_path = zones_path or os.path.join(root, "cities.parquet")

    def raw(self) -> DataFrame:
        return scan_events(self.spark, self.events_path)

    def flat(self) -> DataFrame:
        """Every row flattened, copies kept (for idempotent aggregates such as max or distinct)."""
        return normalize_events(self.raw())

    def distinct_flat(self, **kw) -> DataFrame:
        """Flattened rows with exact copies once."""
        return distinct_flat_events(self.raw(), **kw)

    def raw_zones(self) -> DataFrame:
        path = self.zones_path
        return read_zone_csv(self.spark, path) if path.endswith(".csv") else read_zone_parquet(self.spark, path)

    def zone_frame(self) -> DataFrame:
        return load_zones(self.raw_zones())

    @cached_property
    def zones(self) -> ZoneCatalog:
        return ZoneCatalog.load(self.raw_zones())

    def located_rows(self) -> DataFrame:
        """Every row with a position, copies kept, with its nearest zone: for distinct counts and minima."""
        return attach_nearest_zone(normalize_events(with_position(self.raw())), self.zones)

    def located(self, with_timezone: bool = False) -> DataFrame:
        """Distinct rows with a position, flattened, with nearest zone and distance."""
        flat = distinct_flat_events(self.raw(), located_only=True)
        return attach_nearest_zone(flat, self.zones, with_timezone=with_timezone)
