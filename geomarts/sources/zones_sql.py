"""Brute-force DuckDB statements of the typed zone table."""

from geomarts.operators.base_sql import ZONE_TABLE

LOAD_ZONES_SQL = "SELECT zone_id, city, zone_lat, zone_lon, timezone FROM (" + ZONE_TABLE + ")"
