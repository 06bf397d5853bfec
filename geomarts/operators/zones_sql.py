"""Brute-force DuckDB statements of locating events and the zone reports."""

from geomarts.operators.base_sql import PRELUDE, km, local

_FLAT_COLS = ("event_type, date, event_ts, datetime, message_from, message_to, message_id, "
              "subscriber, reaction_from, channel, lat, lon")

LOCATE_EVENTS_SQL = PRELUDE + f"SELECT {_FLAT_COLS}, zone_id, city, distance_km FROM located"

NORMALIZE_EVENTS_SQL = PRELUDE + f"SELECT {_FLAT_COLS} FROM flat"

_BUCKETS = PRELUDE + """,
b AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
             CAST(date_trunc('week', date) AS DATE) AS week FROM located),
counts AS (
    SELECT zone_id, month, week,
           count(*) FILTER (WHERE event_type = 'message') AS n_message,
           count(*) FILTER (WHERE event_type = 'reaction') AS n_reaction,
           count(*) FILTER (WHERE event_type = 'subscription') AS n_subscription
    FROM b GROUP BY ALL),
regs AS (
    SELECT user_id, zone_id, date, event_ts FROM (
        SELECT message_from AS user_id, zone_id, date, event_ts,
               row_number() OVER (PARTITION BY message_from ORDER BY date, event_ts NULLS LAST, zone_id) AS rn
        FROM located WHERE event_type = 'message' AND message_from IS NOT NULL)
    WHERE rn = 1),
reg_buckets AS (
    SELECT zone_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS n_user
    FROM regs GROUP BY ALL)
"""


def _sums(names, src):
    parts = []
    for period in ("week", "month"):
        for n in names:
            parts.append(
                f"CAST(sum(n_{n}) OVER (PARTITION BY zone_id, {period}) AS BIGINT) AS {period}_{n}"
            )
    return f"SELECT month, week, zone_id, {', '.join(parts)} FROM {src}"


ZONE_EVENT_COUNTS_SQL = _BUCKETS + _sums(["message", "reaction", "subscription"], "counts")

ZONE_REGISTRATIONS_SQL = _BUCKETS + _sums(["user"], "reg_buckets")

USER_REGISTRATIONS_SQL = _BUCKETS + "SELECT user_id, zone_id, date, event_ts FROM regs"

ZONE_MART_SQL = _BUCKETS + """,
both_ AS (SELECT c.*, coalesce(r.n_user, 0) AS n_user
          FROM counts c LEFT JOIN reg_buckets r USING (zone_id, month, week)),
sums AS (""" + _sums(["message", "reaction", "subscription", "user"], "both_") + """)
SELECT month, week, zone_id, week_message, week_reaction, week_subscription, week_user,
       month_message, month_reaction, month_subscription, month_user FROM sums"""

ZONE_DAILY_ACTIVITY_SQL = PRELUDE + """
SELECT zone_id, CAST(event_ts AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS senders
FROM located WHERE event_ts IS NOT NULL GROUP BY ALL"""

_ACTORS = PRELUDE + """,
actors AS (
    SELECT zone_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week,
           CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                           WHEN 'subscription' THEN subscriber END AS actor
    FROM located WHERE event_ts IS NOT NULL)
"""

ZONE_WEEKLY_ACTIVE_USERS_SQL = _ACTORS + """
SELECT zone_id, week, count(DISTINCT actor) AS active_users
FROM actors WHERE actor IS NOT NULL GROUP BY ALL"""

ZONE_HOURLY_LOCAL_ACTIVITY_SQL = PRELUDE + f"""
SELECT zone_id, event_type, CAST(hour({local('event_ts', 'timezone')}) AS INTEGER) AS local_hour,
       count(*) AS events
FROM located WHERE event_ts IS NOT NULL GROUP BY ALL"""

TOP_ZONES_MONTHLY_SQL = PRELUDE + """,
m AS (SELECT CAST(date_trunc('month', CAST(event_ts AS DATE)) AS DATE) AS month, zone_id, count(*) AS messages
      FROM located WHERE event_type = 'message' AND event_ts IS NOT NULL GROUP BY ALL)
SELECT month, rank, zone_id, messages FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY messages DESC, zone_id) AS INTEGER) AS rank FROM m)
WHERE rank <= 3"""

TOP_SENDERS_BY_ZONE_SQL = PRELUDE + """,
s AS (SELECT zone_id, message_from AS user_id, count(*) AS messages
      FROM located WHERE event_type = 'message' AND message_from IS NOT NULL GROUP BY ALL)
SELECT zone_id, rank, user_id, messages FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY messages DESC, user_id) AS INTEGER) AS rank FROM s)
WHERE rank <= 10"""

MESSAGE_LOCAL_TIMES_SQL = PRELUDE + f"""
SELECT message_id, message_from AS user_id, zone_id, event_ts, {local('event_ts', 'timezone')} AS local_ts
FROM located WHERE event_type = 'message' AND event_ts IS NOT NULL"""

BORDER_EVENTS_SQL = PRELUDE + """,
ranked AS (
    SELECT l.rid, l.event_type, l.date, l.lat, l.lon, z.zone_id, d.km,
           row_number() OVER (PARTITION BY l.rid ORDER BY d.km, z.zone_id) AS rn
    FROM (SELECT *, row_number() OVER () AS rid FROM located) l
    CROSS JOIN zones z
    CROSS JOIN LATERAL (SELECT """ + km("l.lat", "l.lon", "z.zone_lat", "z.zone_lon") + """ AS km) d)
SELECT a.event_type, a.date, a.lat, a.lon, a.zone_id, b.zone_id AS second_zone_id,
       a.km AS distance_km, b.km AS second_km
FROM ranked a JOIN ranked b ON a.rid = b.rid AND a.rn = 1 AND b.rn = 2
WHERE b.km - a.km < 0.5"""
