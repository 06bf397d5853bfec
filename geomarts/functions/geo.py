"""Great-circle geometry as Spark column expressions.

All functions take and return ``Column`` objects, so they stay inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``2 R asin(min(1, sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2))))``
    with R = 6371 km.  The argument of ``asin`` is clamped to 1 without turning
    a NULL into 1 (``least(1, NULL)`` would), so a missing coordinate gives NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(clamped)


def is_position(lat, lon) -> Column:
    """True when both coordinates are present and neither is NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def _on_sphere(lat, lon) -> list[Column]:
    """Cartesian coordinates in km of a point on the sphere of radius R."""
    p = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(p) * F.cos(lam), r * F.cos(p) * F.sin(lam), r * F.sin(p)]


def unit_cube_cell(lat, lon, side_km: float) -> list[Column]:
    """Integer cube of side ``side_km`` holding the point on the 3-D sphere of radius R.

    Unlike a latitude/longitude grid, cubes have no seam at the poles and the antimeridian.
    """
    return [F.floor(c / F.lit(side_km)).cast("long") for c in _on_sphere(lat, lon)]


def unit_cube_reach(lat, lon, side_km: float, reach_km: float) -> list[Column]:
    """Per axis, the cubes of side ``side_km`` within ``reach_km`` of the point, as an array.

    A chord is never longer than its arc, so every point closer than ``reach_km`` along the surface lies
    in a cube whose three numbers are in these arrays.
    """
    reach = F.lit(reach_km * (1.0 + 1e-9))  # room for rounding in the coordinates
    side = F.lit(side_km)
    return [F.sequence(F.floor((c - reach) / side).cast("long"), F.floor((c + reach) / side).cast("long"))
            for c in _on_sphere(lat, lon)]
