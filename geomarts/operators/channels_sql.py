"""Brute-force DuckDB statements of the channel reports."""

from geomarts.operators.base_sql import PRELUDE, km

CHANNEL_SIZES_SQL = PRELUDE + f""",
subs AS (SELECT *, row_number() OVER () AS rid FROM dflat
         WHERE event_type = 'subscription' AND channel IS NOT NULL),
near AS (
    SELECT rid, zone_id FROM (
        SELECT s.rid, z.zone_id,
               row_number() OVER (PARTITION BY s.rid
                                  ORDER BY {km('s.lat', 's.lon', 'z.zone_lat', 'z.zone_lon')}, z.zone_id) AS rn
        FROM subs s CROSS JOIN zones z WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL)
    WHERE rn = 1)
SELECT s.channel, count(*) AS subscriptions, count(DISTINCT s.subscriber) AS subscribers,
       count(DISTINCT s.subscriber) FILTER (WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL) AS located_subscribers,
       count(DISTINCT n.zone_id) AS zones
FROM subs s LEFT JOIN near n USING (rid)
GROUP BY s.channel"""

CHANNEL_ZONE_AUDIENCE_SQL = PRELUDE + """
SELECT channel, zone_id, count(DISTINCT subscriber) AS subscribers FROM located
WHERE event_type = 'subscription' AND channel IS NOT NULL AND subscriber IS NOT NULL
GROUP BY ALL"""

CHANNEL_WEEKLY_NEW_SUBSCRIBERS_SQL = PRELUDE + """,
joins AS (SELECT channel, subscriber, min(event_ts) AS joined FROM flat
          WHERE event_type = 'subscription' AND channel IS NOT NULL AND subscriber IS NOT NULL
            AND event_ts IS NOT NULL GROUP BY ALL)
SELECT channel, CAST(date_trunc('week', CAST(joined AS DATE)) AS DATE) AS week, count(*) AS new_subscribers
FROM joins GROUP BY ALL"""

CHANNEL_GEO_SPREAD_SQL = PRELUDE + f""",
points AS (
    SELECT channel, lat, lon, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y,
           sin(radians(lat)) AS z
    FROM dflat WHERE event_type = 'subscription' AND channel IS NOT NULL AND subscriber IS NOT NULL
                 AND lat IS NOT NULL AND lon IS NOT NULL),
sums AS (
    SELECT channel, count(*) AS points, count(DISTINCT (lat, lon)) AS spots, any_value(lat) AS a, any_value(lon) AS b,
           sum(x) AS x, sum(y) AS y, sum(z) AS z
    FROM points GROUP BY channel),
centres AS (
    SELECT channel, points,
           CASE WHEN spots = 1 THEN a WHEN sqrt(x * x + y * y + z * z) > 1e-12 * points
                THEN degrees(atan2(z, sqrt(x * x + y * y))) END AS centroid_lat,
           CASE WHEN spots = 1 THEN b WHEN sqrt(x * x + y * y + z * z) > 1e-12 * points
                THEN degrees(atan2(y, x)) END AS centroid_lon
    FROM sums)
SELECT channel, any_value(c.points) AS points, any_value(centroid_lat) AS centroid_lat, any_value(centroid_lon) AS centroid_lon,
       avg({km('centroid_lat', 'centroid_lon', 'p.lat', 'p.lon')}) AS mean_km,
       max({km('centroid_lat', 'centroid_lon', 'p.lat', 'p.lon')}) AS max_km
FROM points p JOIN centres c USING (channel) GROUP BY channel"""
