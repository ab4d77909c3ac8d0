"""DuckDB SQL equivalents of the streaming monitoring jobs' final daily metrics."""

from tunefold.plans.inputs_sql import SERVING_MODEL_SQL, top_k_ctes, build_query

_DATED_EVENTS_CTE = """
dated AS (SELECT *, make_timestamp(epoch_us(played_at))::DATE AS play_date FROM events WHERE played_at IS NOT NULL)"""

DAILY_CHARTS_SQL = build_query(
    """
SELECT play_date,
       row_number() OVER (PARTITION BY play_date ORDER BY count(DISTINCT user_id) DESC, track_id)::INT
           AS chart_position,
       track_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM dated
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND received_at <= played_at + INTERVAL 24 HOURS
GROUP BY play_date, track_id QUALIFY chart_position <= 10""",
    _DATED_EVENTS_CTE,
)

DAILY_HIT_RATES_SQL = build_query(
    """
SELECT play_date, count(*) AS plays, count(x) AS served_plays, count(rating) AS hits,
       count(rating) / nullif(count(x), 0) AS hit_rate
FROM dated LEFT JOIN user_index USING (user_id) LEFT JOIN track_index USING (track_id)
LEFT JOIN (SELECT u_id, x FROM users JOIN models USING (model_name)) USING (u_id)
LEFT JOIN lists USING (u_id, t_id) GROUP BY play_date""",
    _DATED_EVENTS_CTE,
    top_k_ctes(SERVING_MODEL_SQL),
)
