"""DuckDB reference queries for the indexing jobs."""

from tunefold.plans.inputs_sql import dictionary_sql, build_query

USER_DICTIONARY_SQL = dictionary_sql("plays_train", "user_id", "u_id")

TRACK_DICTIONARIES_SQL = f"""
SELECT 'plays' AS source, * FROM ({dictionary_sql("plays_train", "track_id", "t_id")})
UNION ALL SELECT 'catalog', * FROM ({dictionary_sql("track_catalog", "track_id", "t_id")})"""

INDEXED_TRAINING_PLAYS_SQL = build_query(
    "SELECT u_id, t_id, count FROM indexed WHERE split_name = 'train'"
)

NEWLY_INDEXED_SPLITS_SQL = build_query(f"""
SELECT split_name, u_id, t_id, count FROM plays
JOIN ({USER_DICTIONARY_SQL}) USING (user_id)
JOIN ({dictionary_sql("track_catalog", "track_id", "t_id")}) USING (track_id)""")

PLAYS_WITH_SPARE_IDS_SQL = """
SELECT user_id, track_id, count,
       coalesce(u_id, (SELECT max(u_id) + 1 FROM user_index), 0) AS u_id,
       coalesce(t_id, (SELECT max(t_id) + 1 FROM track_index), 0) AS t_id
FROM plays_test LEFT JOIN user_index USING (user_id) LEFT JOIN track_index USING (track_id)"""

EXTENDED_DICTIONARIES_SQL = build_query(
    """
SELECT side, member, id, false AS is_new FROM listed
UNION ALL
SELECT side, member,
       coalesce((SELECT max(id) FROM listed WHERE listed.side = seen.side), -1)
       + row_number() OVER (PARTITION BY side ORDER BY n_rows DESC, member), true
FROM seen ANTI JOIN listed USING (side, member) WHERE member IS NOT NULL""",
    """
listed AS (
    SELECT 'user' AS side, user_id AS member, u_id AS id FROM user_index
    UNION ALL SELECT 'track', track_id, t_id FROM track_index),
seen AS (
    SELECT 'user' AS side, user_id AS member, count(*) AS n_rows FROM plays GROUP BY user_id
    UNION ALL SELECT 'track', track_id, count(*) FROM plays GROUP BY track_id)""",
)

REKEYED_VECTORS_SQL = f"""
SELECT model_name, user_id, user_index.u_id AS old_u_id, refitted.u_id AS new_u_id, features
FROM user_factors JOIN user_index USING (u_id) JOIN ({USER_DICTIONARY_SQL}) refitted USING (user_id)"""
