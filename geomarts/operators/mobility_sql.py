"""Brute-force DuckDB statements of the mobility reports, written with plain per-user windows."""

from geomarts.operators.base_sql import PRELUDE, km, local

_STAYS = f"""{PRELUDE},
points AS (
    SELECT DISTINCT message_from AS user_id, date_trunc('minute', event_ts) AS minute, lat, lon
    FROM flat
    WHERE message_from IS NOT NULL AND event_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
locs AS (
    SELECT user_id, minute, zone_id, city, timezone FROM (
        SELECT p.user_id, p.minute, z.zone_id, z.city, z.timezone,
               row_number() OVER (PARTITION BY p.user_id, p.minute
                                  ORDER BY {km('p.lat', 'p.lon', 'z.zone_lat', 'z.zone_lon')}, z.zone_id) AS rn
        FROM points p CROSS JOIN zones z)
    WHERE rn = 1),
marks AS (
    SELECT *, lag(zone_id) OVER (PARTITION BY user_id ORDER BY minute) AS prev_zone,
           max(minute) OVER (PARTITION BY user_id) AS last_minute
    FROM locs),
starts AS (SELECT * FROM marks WHERE prev_zone IS NULL OR prev_zone <> zone_id),
stays AS (
    SELECT user_id, zone_id, city, timezone, start_ts, end_ts,
           CAST(datediff('day', CAST(start_ts AS DATE), CAST(end_ts AS DATE)) AS INTEGER) AS days
    FROM (SELECT user_id, zone_id, city, timezone, minute AS start_ts,
                 coalesce(lead(minute) OVER (PARTITION BY user_id ORDER BY minute), last_minute) AS end_ts
          FROM starts)),
current AS (
    SELECT user_id, arg_max(city, minute) AS act_city, arg_max(zone_id, minute) AS zone_id,
           max(minute) AS last_minute, arg_max(timezone, minute) AS timezone
    FROM locs GROUP BY user_id),
home AS (
    SELECT user_id, arg_max(city, start_ts) AS home_city, arg_max(zone_id, start_ts) AS zone_id,
           max(start_ts) AS start_ts
    FROM stays WHERE days >= 28 GROUP BY user_id)
"""

MESSAGE_POINTS_SQL = _STAYS + "SELECT user_id, minute, lat, lon FROM points"

USER_LOCATIONS_SQL = _STAYS + "SELECT user_id, minute, zone_id, city FROM locs"

CURRENT_CITY_SQL = _STAYS + "SELECT user_id, act_city, zone_id, last_minute FROM current"

CITY_STAYS_SQL = _STAYS + "SELECT user_id, zone_id, city, start_ts, end_ts, days FROM stays"

HOME_CITY_SQL = _STAYS + "SELECT user_id, home_city, zone_id, start_ts FROM home"

TRAVEL_COUNT_SQL = _STAYS + "SELECT user_id, count(*) AS travel_count FROM stays GROUP BY user_id"

TRAVEL_ARRAY_SQL = _STAYS + "SELECT user_id, list(city ORDER BY start_ts) AS travel_array FROM stays GROUP BY user_id"

TRAVEL_ARRAY_NEWEST_FIRST_SQL = (
    _STAYS + "SELECT user_id, list(city ORDER BY start_ts DESC) AS travel_array FROM stays GROUP BY user_id"
)

USER_LOCAL_TIME_SQL = _STAYS + f"""
SELECT user_id, timezone, {local('last_minute', 'timezone')} AS local_time FROM current"""

USER_MART_SQL = _STAYS + f"""
SELECT c.user_id, c.act_city, h.home_city, t.travel_count, t.travel_array,
       {local('c.last_minute', 'c.timezone')} AS local_time
FROM current c
LEFT JOIN home h USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS travel_count, list(city ORDER BY start_ts) AS travel_array
           FROM stays GROUP BY user_id) t USING (user_id)"""

CITY_TRANSITIONS_SQL = _STAYS + """,
moves AS (
    SELECT user_id, zone_id AS from_zone_id,
           lead(zone_id) OVER (PARTITION BY user_id ORDER BY start_ts) AS to_zone_id
    FROM stays)
SELECT from_zone_id, to_zone_id, count(*) AS moves, count(DISTINCT user_id) AS users
FROM moves WHERE to_zone_id IS NOT NULL GROUP BY from_zone_id, to_zone_id"""

STAY_STATS_BY_CITY_SQL = _STAYS + """,
last_stay AS (SELECT user_id, max(start_ts) AS last_start FROM stays GROUP BY user_id)
SELECT s.zone_id, count(*) AS stays, count(DISTINCT s.user_id) AS users,
       count(*) FILTER (WHERE s.days >= 28) AS long_stays, max(s.days) AS max_days,
       count(*) FILTER (WHERE s.start_ts = l.last_start) AS final_stays
FROM stays s JOIN last_stay l USING (user_id)
GROUP BY s.zone_id"""

HOME_CITY_POPULATION_SQL = _STAYS + """
SELECT h.zone_id, count(*) AS residents, count(*) FILTER (WHERE c.zone_id = h.zone_id) AS present
FROM home h LEFT JOIN current c USING (user_id)
GROUP BY h.zone_id"""

CURRENT_CITY_POPULATION_SQL = _STAYS + """
SELECT c.zone_id, count(*) AS users,
       count(*) FILTER (WHERE h.zone_id IS NULL OR h.zone_id <> c.zone_id) AS visitors
FROM current c LEFT JOIN home h USING (user_id)
GROUP BY c.zone_id"""

USERS_AWAY_FROM_HOME_SQL = _STAYS + f"""
SELECT h.user_id, h.zone_id AS home_zone_id, c.zone_id AS act_zone_id,
       {km('hz.zone_lat', 'hz.zone_lon', 'az.zone_lat', 'az.zone_lon')} AS km
FROM home h JOIN current c USING (user_id)
JOIN zones hz ON hz.zone_id = h.zone_id
JOIN zones az ON az.zone_id = c.zone_id
WHERE h.zone_id <> c.zone_id"""

DISTANCE_ROUNDED_SQL = _STAYS + f"""
SELECT p.user_id, p.minute, p.lat, p.lon, z.zone_id,
       round({km('p.lat', 'p.lon', 'z.zone_lat', 'z.zone_lon')}, 2) AS distance_km
FROM points p CROSS JOIN zones z"""

USER_TRAVEL_DISTANCE_SQL = _STAYS + f""",
moves AS (
    SELECT user_id, zone_id AS from_zone,
           lead(zone_id) OVER (PARTITION BY user_id ORDER BY start_ts) AS to_zone
    FROM stays)
SELECT u.user_id, coalesce(m.moves, 0) AS moves, coalesce(m.travel_km, 0.0) AS travel_km
FROM (SELECT DISTINCT user_id FROM stays) u
LEFT JOIN (
    SELECT mv.user_id, count(*) AS moves,
           sum({km('fz.zone_lat', 'fz.zone_lon', 'tz.zone_lat', 'tz.zone_lon')}) AS travel_km
    FROM moves mv JOIN zones fz ON fz.zone_id = mv.from_zone JOIN zones tz ON tz.zone_id = mv.to_zone
    WHERE mv.to_zone IS NOT NULL GROUP BY mv.user_id) m USING (user_id)"""

ZONE_PAIR_CO_PRESENCE_SQL = _STAYS + """,
weeks AS (SELECT DISTINCT user_id, date_trunc('week', minute) AS week, zone_id FROM locs)
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS user_weeks, count(DISTINCT user_id) AS users
FROM weeks a JOIN weeks b USING (user_id, week) WHERE a.zone_id < b.zone_id GROUP BY a.zone_id, b.zone_id"""

USER_HOME_DISTANCE_PROFILE_SQL = _STAYS + f""",
sent AS (
    SELECT h.user_id, h.zone_id, {km('d.lat', 'd.lon', 'z.zone_lat', 'z.zone_lon')} AS km
    FROM dflat d JOIN home h ON d.message_from = h.user_id JOIN zones z ON z.zone_id = h.zone_id
    WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY km) AS n, count(*) OVER (PARTITION BY user_id) AS messages
    FROM sent)
SELECT user_id, zone_id AS home_zone_id, any_value(messages) AS messages,
       min(km) FILTER (2 * n >= messages) AS median_km, min(km) FILTER (10 * n >= 9 * messages) AS p90_km,
       avg(km) AS mean_km, max(km) AS max_km
FROM ranked GROUP BY user_id, zone_id"""

# The same mart over the rows staged before May, as a statement of its own.
_PREVIOUS_MART_SQL = USER_MART_SQL.replace("geo_events", "(SELECT * FROM geo_events WHERE date < DATE '2022-05-01')")

USER_MART_CHANGES_SQL = f"""
SELECT user_id, p.act_city AS previous_act_city, c.act_city, p.home_city AS previous_home_city, c.home_city,
       p.travel_count AS previous_travel_count, c.travel_count
FROM ({USER_MART_SQL}) c LEFT JOIN ({_PREVIOUS_MART_SQL}) p USING (user_id)
WHERE (p.act_city, p.home_city, p.travel_count) IS DISTINCT FROM (c.act_city, c.home_city, c.travel_count)"""
