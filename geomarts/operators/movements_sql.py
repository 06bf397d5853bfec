"""Brute-force DuckDB statements of the movement reports: every pair of sightings is compared."""

from geomarts.operators.base_sql import PRELUDE, km

_SEEN = PRELUDE + """,
seen AS (
    SELECT DISTINCT * FROM (
        SELECT CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                               WHEN 'subscription' THEN subscriber END AS user_id, event_ts, lat, lon
        FROM flat)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
"""

USER_ENCOUNTERS_SQL = _SEEN + f""",
met AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, greatest(a.event_ts, b.event_ts) AS ts
    FROM seen a JOIN seen b ON a.user_id < b.user_id
        AND b.event_ts BETWEEN a.event_ts - INTERVAL 15 MINUTE AND a.event_ts + INTERVAL 15 MINUTE
    WHERE {km('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 1)
SELECT user_a, user_b, count(DISTINCT CAST(ts AS DATE)) AS days, min(ts) AS first_ts, max(ts) AS last_ts
FROM met GROUP BY ALL"""

IMPOSSIBLE_MOVES_SQL = _SEEN + f""",
moves AS (
    SELECT user_id, event_ts AS from_ts, lat AS from_lat, lon AS from_lon,
           lead(event_ts) OVER w AS to_ts, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon
    FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, lat, lon)),
far AS (SELECT *, {km('from_lat', 'from_lon', 'to_lat', 'to_lon')} AS km FROM moves WHERE to_ts IS NOT NULL)
SELECT * FROM far
WHERE km >= 100 AND km > (epoch_us(to_ts) - epoch_us(from_ts)) / 3.6e9 * 1000"""
