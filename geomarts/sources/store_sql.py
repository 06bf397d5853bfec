"""Brute-force DuckDB statements of the ingest audit over ``geo_events`` (staging) and ``ods_events`` (the store).

Window: the 27 days ending 2022-05-21.  A day the store holds is skipped and
keeps its rows; any other staged day is copied whole.
"""

INGEST_AUDIT_SQL = """
WITH dates AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2022-04-25', TIMESTAMP '2022-05-21', INTERVAL 1 DAY) t(d)),
staged AS (SELECT date, count(*) AS n FROM geo_events GROUP BY date),
stored AS (SELECT date, count(*) AS n FROM ods_events GROUP BY date)
SELECT d.date,
       coalesce(s.n, 0) AS staged,
       coalesce(o.n, 0) AS stored_before,
       CASE WHEN coalesce(o.n, 0) > 0 THEN o.n ELSE coalesce(s.n, 0) END AS stored_after,
       CASE WHEN coalesce(o.n, 0) > 0 THEN 'skipped' WHEN coalesce(s.n, 0) > 0 THEN 'copied' ELSE 'missing' END
           AS status,
       coalesce(o.n, 0) > 0 AND coalesce(o.n, 0) < coalesce(s.n, 0) AS incomplete
FROM dates d LEFT JOIN staged s USING (date) LEFT JOIN stored o USING (date)
"""

_COLUMNS = "event_type, date, lat, lon, unnest(event)"
_STAGED = "(SELECT * FROM geo_events WHERE date BETWEEN DATE '2022-04-25' AND DATE '2022-05-21')"

INGEST_EVENTS_SQL = f"""
SELECT {_COLUMNS} FROM ods_events
UNION ALL SELECT {_COLUMNS} FROM {_STAGED} WHERE date NOT IN (SELECT date FROM ods_events)"""

RESUME_INGEST_SQL = f"""
SELECT {_COLUMNS} FROM ods_events
UNION ALL (SELECT {_COLUMNS} FROM {_STAGED} EXCEPT ALL SELECT {_COLUMNS} FROM ods_events)"""
