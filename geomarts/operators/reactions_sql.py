"""Brute-force DuckDB statements of the reaction reports."""

from geomarts.operators.base_sql import PRELUDE, km

REACTIONS_PER_MESSAGE_SQL = PRELUDE + """
SELECT r.message_id, count(*) AS reactions,
       count(*) FILTER (WHERE lower(regexp_replace(r.reaction_type, '^\\s+|\\s+$', '', 'g')) = 'like') AS likes,
       count(*) FILTER (WHERE lower(regexp_replace(r.reaction_type, '^\\s+|\\s+$', '', 'g')) = 'dislike') AS dislikes,
       count(DISTINCT r.reaction_from) AS reactors,
       r.message_id IN (SELECT message_id FROM flat WHERE event_type = 'message' AND message_id IS NOT NULL)
           AS message_found
FROM dflat r WHERE r.event_type = 'reaction' AND r.message_id IS NOT NULL
GROUP BY r.message_id"""

REACTION_REACH_SQL = PRELUDE + f""",
origin AS (
    SELECT message_id, lat, lon, zone_id FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY event_ts NULLS LAST, lat, lon) AS rn
        FROM located WHERE event_type = 'message' AND message_id IS NOT NULL)
    WHERE rn = 1)
SELECT o.message_id, count(*) AS reactions,
       max({km('o.lat', 'o.lon', 'r.lat', 'r.lon')}) AS max_km,
       avg({km('o.lat', 'o.lon', 'r.lat', 'r.lon')}) AS mean_km,
       count(*) FILTER (WHERE r.zone_id = o.zone_id) AS same_zone
FROM origin o JOIN located r ON r.message_id = o.message_id AND r.event_type = 'reaction'
GROUP BY o.message_id"""
