"""Brute-force DuckDB statements of the row counts a full mart refresh writes."""

from geomarts.operators.mobility_sql import USER_MART_SQL
from geomarts.operators.social_sql import FRIEND_RECOMMENDATIONS_SQL
from geomarts.operators.zones_sql import ZONE_MART_SQL

REFRESH_MARTS_SQL = f"""
SELECT 'users' AS mart, (SELECT count(*) FROM ({USER_MART_SQL})) AS rows
UNION ALL
SELECT 'zones', (SELECT count(*) FROM ({ZONE_MART_SQL}))
UNION ALL
SELECT 'friends', (SELECT count(*) FROM ({FRIEND_RECOMMENDATIONS_SQL}))
"""
