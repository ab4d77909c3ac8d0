"""DuckDB SQL equivalents of the streaming ingestion jobs' final output tables."""

from tunefold.plans.inputs_sql import build_query

INDEXED_EVENTS_SQL = build_query("""
SELECT event_id, u_id, t_id, played_at
FROM events JOIN user_index USING (user_id) JOIN track_index USING (track_id)""")

EVENT_COUNTS_SQL = build_query("""
SELECT user_id, track_id, count(*) AS count, min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM events WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL""")
