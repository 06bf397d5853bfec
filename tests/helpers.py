"""Builders of small event logs and zone tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from geomarts.schemas import RAW_EVENTS
from geomarts.sources.zones import ZoneCatalog, load_zones

# Made-up zone centres for the hand cases (not a real city table).
HAND_ZONES = [
    ("1", "Sydney", "-33,87", "151,21", "Australia/Sydney"),
    ("2", "Melbourne", "-37,81", "144,96", "Australia/Melbourne"),
    ("3", "Brisbane", "-27,47", "153,03", "Australia/Brisbane"),
    ("4", "Perth", "-31,95", "115,86", "Australia/Perth"),
    ("17", "Darwin", "-12,46", "130,84", "Australia/Darwin"),
]
CENTRES = {name: (float(lat.replace(",", ".")), float(lon.replace(",", "."))) for _, name, lat, lon, _ in HAND_ZONES}
IN_SYDNEY = (-33.8789, 151.21)
OUT_SYDNEY = (-33.8790, 151.21)


def zone_catalog(spark, rows=HAND_ZONES) -> ZoneCatalog:
    raw = spark.createDataFrame(rows, "id STRING, city STRING, lat STRING, lng STRING, timezone STRING")
    return ZoneCatalog(load_zones(raw))


def event(kind, when=None, pos=None, date=None, message_from=None, message_to=None, message_id=None,
          user=None, channel=None, reaction_from=None, reaction_type=None, message_ts=None, message="text"):
    """One raw event row; ``when`` is a UTC ``datetime`` written to the server-time field."""
    lat, lon = pos if pos else (None, None)
    text = when.strftime("%Y-%m-%d %H:%M:%S") if isinstance(when, dt.datetime) else when
    day = date or (when.date() if isinstance(when, dt.datetime) else dt.date(2022, 5, 1))
    payload = (message_from, message_to, message_id, message, message_ts, text, reaction_from,
               reaction_type, user, channel)
    return (payload, kind, lat, lon, day)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
