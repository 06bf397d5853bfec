"""Brute-force DuckDB statements of the per-user activity summary."""

from geomarts.operators.base_sql import PRELUDE

USER_ACTIVITY_SUMMARY_SQL = PRELUDE + """,
a AS (SELECT *, CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                                WHEN 'subscription' THEN subscriber END AS user_id FROM dflat)
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located_rows
FROM a WHERE user_id IS NOT NULL GROUP BY user_id"""

WEEKLY_RETENTION_SQL = PRELUDE + """,
acts AS (
    SELECT *, CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                              WHEN 'subscription' THEN subscriber END AS user_id
    FROM flat),
regs AS (
    SELECT user_id, CAST(date_trunc('week', min(date)) AS DATE) AS cohort_week FROM acts
    WHERE event_type = 'message' AND user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY user_id),
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM acts),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM regs GROUP BY cohort_week)
SELECT cohort_week, CAST(datediff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM regs JOIN weeks USING (user_id) JOIN sizes USING (cohort_week)
WHERE week >= cohort_week GROUP BY cohort_week, weeks_later"""
