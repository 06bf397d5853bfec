"""Shared parts of the DuckDB statements over views ``geo_events`` and ``cities``.

The statements say what each report returns in the plainest way: every row
is measured against every zone and every pair of a channel's points is
formed, so they check the optimised Spark plans independently.
"""

# Accepted time text: yyyy-MM-dd HH:mm:ss, optionally a dot and one to six digits.
TIME_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km between two points in degrees, as SQL text."""
    return (
        f"(2 * 6371.0 * asin(least(1.0, sqrt("
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def _time(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{TIME_RE}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _digits(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


def _flat_select(source: str) -> str:
    return f"""
    SELECT event_type, date,
           coalesce({_time('event.datetime')}, {_time('event.message_ts')}) AS event_ts,
           {_time('event.datetime')} AS datetime,
           event.message_from AS message_from,
           event.message_to AS message_to,
           event.message_id AS message_id,
           {_digits('event."user"')} AS subscriber,
           {_digits('event.reaction_from')} AS reaction_from,
           event.subscription_channel AS channel,
           CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
           CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
           event.reaction_type AS reaction_type
    FROM {source}"""


ZONE_TABLE = """
    SELECT CAST(trim(id) AS INTEGER) AS zone_id, city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zone_lat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zone_lon,
           timezone
    FROM cities"""

# zones: typed zone table.  flat: every row flattened.  dflat: exact copies
# once, flattened.  located: dflat rows with a position and their nearest zone.
PRELUDE = f"""
WITH zones AS ({ZONE_TABLE}),
flat AS ({_flat_select('geo_events')}),
dflat AS ({_flat_select('(SELECT DISTINCT * FROM geo_events)')}),
located AS (
    SELECT * EXCLUDE (rid, rn) FROM (
        SELECT d.*, z.zone_id, z.city, z.timezone,
               {km('d.lat', 'd.lon', 'z.zone_lat', 'z.zone_lon')} AS distance_km,
               row_number() OVER (PARTITION BY d.rid
                                  ORDER BY {km('d.lat', 'd.lon', 'z.zone_lat', 'z.zone_lon')}, z.zone_id) AS rn
        FROM (SELECT *, row_number() OVER () AS rid FROM dflat
              WHERE lat IS NOT NULL AND lon IS NOT NULL) d
        CROSS JOIN zones z)
    WHERE rn = 1)
"""


def local(ts: str, tz: str) -> str:
    """UTC wall-clock timestamp to the wall clock of time zone ``tz``, as SQL text."""
    return f"timezone({tz}, ({ts}) AT TIME ZONE 'UTC')"
