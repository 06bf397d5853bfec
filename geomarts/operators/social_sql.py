"""Brute-force DuckDB statements of contacts, co-subscribers and friend recommendations.

Pairs are formed as a plain self-join on the channel, every pair measured.
"""

from geomarts.operators.base_sql import PRELUDE, km, local

_PAIRS = PRELUDE + f""",
pts AS (
    SELECT DISTINCT channel, subscriber AS user_id, lat, lon FROM flat
    WHERE event_type = 'subscription' AND channel IS NOT NULL AND subscriber IS NOT NULL
      AND lat IS NOT NULL AND lon IS NOT NULL),
ptz AS (
    SELECT channel, user_id, lat, lon, zone_id FROM (
        SELECT p.*, z.zone_id,
               row_number() OVER (PARTITION BY p.channel, p.user_id, p.lat, p.lon
                                  ORDER BY {km('p.lat', 'p.lon', 'z.zone_lat', 'z.zone_lon')}, z.zone_id) AS rn
        FROM pts p CROSS JOIN zones z)
    WHERE rn = 1),
close_pairs AS (
    SELECT a.channel, a.user_id AS user_left, b.user_id AS user_right, a.zone_id
    FROM ptz a JOIN ptz b ON a.channel = b.channel AND a.user_id < b.user_id
    WHERE {km('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 1.0),
nearby AS (SELECT DISTINCT user_left, user_right, zone_id FROM close_pairs),
msgs AS (SELECT * FROM flat WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL),
contacts AS (
    SELECT message_from AS user_left, message_to AS user_right FROM msgs
    UNION
    SELECT message_to, message_from FROM msgs),
last_msg AS (
    SELECT message_from AS user_id, max(event_ts) AS last_ts FROM flat
    WHERE event_type = 'message' AND message_from IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1),
recs AS (
    SELECT n.user_left, n.user_right, DATE '2022-06-01' AS processed_dttm, n.zone_id,
           strftime({local('l.last_ts', 'z.timezone')}, '%H:%M:%S') AS local_time
    FROM nearby n
    LEFT JOIN last_msg l ON l.user_id = n.user_left
    JOIN zones z ON z.zone_id = n.zone_id
    WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = n.user_left AND c.user_right = n.user_right))
"""

CO_SUBSCRIBERS_SQL = _PAIRS + """
SELECT channel, count(DISTINCT user_id) AS subscribers,
       CAST(count(DISTINCT user_id) * (count(DISTINCT user_id) - 1) / 2 AS BIGINT) AS pairs
FROM pts GROUP BY channel"""

NEARBY_SUBSCRIBERS_SQL = _PAIRS + "SELECT user_left, user_right, zone_id FROM nearby"

CONTACT_PAIRS_SQL = _PAIRS + "SELECT user_left, user_right FROM contacts"

LAST_MESSAGE_TIME_SQL = _PAIRS + "SELECT user_id, last_ts FROM last_msg"

LAST_DATETIME_PER_SENDER_SQL = PRELUDE + """
SELECT message_from AS user_id, max(datetime) AS last_ts FROM flat
WHERE event_type = 'message' AND message_from IS NOT NULL AND datetime IS NOT NULL GROUP BY 1"""

FRIEND_RECOMMENDATIONS_SQL = _PAIRS + "SELECT user_left, user_right, processed_dttm, zone_id, local_time FROM recs"

RECOMMENDATIONS_PER_ZONE_SQL = _PAIRS + """
SELECT r.zone_id, count(*) AS recommendations,
       (SELECT count(DISTINCT u) FROM (SELECT user_left AS u FROM recs x WHERE x.zone_id = r.zone_id
                                       UNION ALL SELECT user_right FROM recs x WHERE x.zone_id = r.zone_id)) AS users
FROM recs r GROUP BY r.zone_id"""

SHARED_CHANNEL_COUNTS_SQL = _PAIRS + """
SELECT p.user_left, p.user_right, count(DISTINCT c.channel) AS channels
FROM (SELECT DISTINCT user_left, user_right FROM recs) p
JOIN close_pairs c USING (user_left, user_right)
GROUP BY p.user_left, p.user_right"""

USER_CONTACT_DEGREE_SQL = _PAIRS + """
SELECT user_left AS user_id, count(DISTINCT user_right) AS contacts
FROM contacts WHERE user_left <> user_right GROUP BY 1"""

CONTACT_PAIR_STRENGTH_SQL = PRELUDE + """
SELECT least(message_from, message_to) AS user_a, greatest(message_from, message_to) AS user_b,
       count(*) AS messages,
       count(*) FILTER (WHERE message_from < message_to) AS a_to_b,
       count(*) FILTER (WHERE message_from > message_to) AS b_to_a,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM dflat
WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
  AND message_from <> message_to
GROUP BY 1, 2"""

INACTIVE_USERS_SQL = _PAIRS + """
SELECT user_id, last_ts, CAST(datediff('day', CAST(last_ts AS DATE), DATE '2022-06-01') AS INTEGER) AS days_quiet
FROM last_msg WHERE last_ts < TIMESTAMP '2022-05-18 00:00:00'"""

CONTACT_COMPONENTS_SQL = _PAIRS + """,
edges AS (SELECT DISTINCT user_left AS src, user_right AS dst FROM contacts WHERE user_left <> user_right),
reach AS (
    WITH RECURSIVE r(src, dst) AS (
        SELECT src, dst FROM edges
        UNION
        SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src)
    SELECT * FROM r)
SELECT src AS user_id, least(src, min(dst)) AS component_id FROM reach GROUP BY src"""

RECOMMENDATIONS_PER_USER_SQL = _PAIRS + """,
sides AS (SELECT user_left AS user_id, user_right AS partner, zone_id FROM recs
          UNION ALL SELECT user_right, user_left, zone_id FROM recs)
SELECT user_id, count(*) AS recommendations, count(DISTINCT partner) AS partners, count(DISTINCT zone_id) AS zones
FROM sides GROUP BY user_id"""
