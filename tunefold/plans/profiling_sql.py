"""DuckDB SQL equivalents of the profiling jobs, including exact values for their approximate statistics."""

from tunefold.plans.inputs_sql import build_query

SPLIT_PROFILE_SQL = build_query(
    """
SELECT split_name,
    (SELECT count(*) FROM plays p WHERE p.split_name = s.split_name) AS n_rows,
    (SELECT count(*) FROM plays p
     WHERE p.split_name = s.split_name AND (user_id IS NULL OR track_id IS NULL)) AS null_key_rows,
    (SELECT count(*) FROM plays p WHERE p.split_name = s.split_name AND coalesce(count, 0) < 1) AS bad_count_rows,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT track_id) AS n_tracks,
    count(copies) AS n_pairs,
    count(*) FILTER (copies > 1) AS repeated_pairs,
    count(DISTINCT track_id) FILTER (NOT catalogued) AS uncatalogued_tracks,
    count(DISTINCT user_id) FILTER (NOT user_in_train) AS users_not_in_train,
    count(*) FILTER (pair_in_train) AS pairs_in_train
FROM (VALUES ('train'), ('validation'), ('test')) s(split_name) LEFT JOIN compared USING (split_name)
GROUP BY s.split_name""",
    """
keyed AS (
    SELECT split_name, user_id, track_id, count(*) AS copies FROM plays
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *,
        EXISTS (FROM track_catalog c WHERE c.track_id = k.track_id) AS catalogued,
        EXISTS (FROM keyed t WHERE t.split_name = 'train' AND t.user_id = k.user_id) AS user_in_train,
        EXISTS (FROM keyed t WHERE t.split_name = 'train' AND t.user_id = k.user_id
                AND t.track_id = k.track_id) AS pair_in_train
    FROM keyed k)""",
)

THRESHOLD_IMPACT_SQL = build_query("""
SELECT min_count::INT AS min_count, count(count) AS n_pairs, count(DISTINCT user_id) AS n_users,
       count(DISTINCT track_id) AS n_tracks, coalesce(sum(count), 0)::BIGINT AS total_count,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM plays_validation)) AS validation_users
FROM range(1, 11) thresholds(min_count) LEFT JOIN observed ON count >= min_count
GROUP BY thresholds.min_count""")

TRACK_CHART_SQL = build_query(
    """
SELECT *, row_number() OVER chart AS chart_position,
       sum(listeners) OVER chart / nullif(sum(listeners) OVER (), 0) AS cumulative_share
FROM totals WINDOW chart AS (ORDER BY listeners DESC, track_id)""",
    """
totals AS (
    SELECT track_id, count(catalogued) > 0 AS in_catalog, count(count) AS listeners,
           coalesce(sum(count), 0)::BIGINT AS plays
    FROM observed FULL JOIN (SELECT DISTINCT track_id, true AS catalogued FROM track_catalog) USING (track_id)
    WHERE track_id IS NOT NULL GROUP BY ALL)""",
)

EXACT_LISTENERS_SQL = build_query(
    """
SELECT coalesce(origin, 'all') AS source, track_id, count(DISTINCT user_id) AS listeners
FROM listens WHERE user_id IS NOT NULL AND track_id IS NOT NULL
GROUP BY GROUPING SETS ((origin, track_id), (track_id))""",
    """
listens AS (
    SELECT 'train' AS origin, user_id, track_id FROM observed
    UNION ALL SELECT 'feed', user_id, track_id FROM play_feed)""",
)

MEASURED_VALUES_SQL = build_query("""
SELECT 'pair_count' AS measure, count AS value FROM observed
UNION ALL SELECT 'user_tracks', count(*) FROM observed GROUP BY user_id
UNION ALL SELECT 'track_users', count(*) FROM observed GROUP BY track_id""")
