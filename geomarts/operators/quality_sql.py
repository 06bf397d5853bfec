"""Brute-force DuckDB statements of the data-quality reports, numbering copies with a window."""

from geomarts.operators.base_sql import PRELUDE, TIME_RE



def _valid(expr: str) -> str:
    return f"regexp_matches({expr}, '{TIME_RE}') AND TRY_CAST({expr} AS TIMESTAMP) IS NOT NULL"


EVENT_QUALITY_PROFILE_SQL = PRELUDE + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event, event_type, lat, lon, date) AS k,
           coalesce(
               CASE WHEN """ + _valid("event.datetime") + """ THEN CAST(event.datetime AS TIMESTAMP) END,
               CASE WHEN """ + _valid("event.message_ts") + """ THEN CAST(event.message_ts AS TIMESTAMP) END
           ) AS event_ts
    FROM geo_events)
SELECT date, event_type, count(*) AS rows, count(*) FILTER (WHERE k > 1) AS copies,
       count(*) FILTER (WHERE event_ts IS NULL) AS no_time,
       count(*) FILTER (WHERE (event.datetime IS NOT NULL AND NOT (""" + _valid("event.datetime") + """))
                           OR (event.message_ts IS NOT NULL AND NOT (""" + _valid("event.message_ts") + """)))
           AS bad_time,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)) AS no_position,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND CAST(event_ts AS DATE) < date) AS late,
       CAST(max(greatest(datediff('day', CAST(event_ts AS DATE), date), 0)) AS INTEGER) AS max_late_days
FROM numbered GROUP BY date, event_type"""

QUARANTINE_BAD_EVENTS_SQL = PRELUDE + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event, event_type, lat, lon, date) AS k,
           coalesce(
               CASE WHEN """ + _valid("event.datetime") + """ THEN CAST(event.datetime AS TIMESTAMP) END,
               CASE WHEN """ + _valid("event.message_ts") + """ THEN CAST(event.message_ts AS TIMESTAMP) END
           ) AS event_ts
    FROM geo_events),
reasons AS (
    SELECT date, event_type,
           CASE WHEN k > 1 THEN 'copy'
                WHEN event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription') THEN 'bad_type'
                WHEN event_ts IS NULL THEN 'no_time'
                WHEN (event_type = 'message' AND event.message_from IS NULL)
                  OR (event_type = 'reaction' AND (NOT coalesce(regexp_matches(event.reaction_from, '^[0-9]+$'), false)
                                                   OR event.message_id IS NULL))
                  OR (event_type = 'subscription' AND (NOT coalesce(regexp_matches(event."user", '^[0-9]+$'), false)
                                                       OR event.subscription_channel IS NULL))
                THEN 'no_actor' END AS reason
    FROM numbered)
SELECT date, event_type, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""
