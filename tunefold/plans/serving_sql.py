"""DuckDB SQL equivalents of the serving jobs."""

from tunefold.plans.inputs_sql import (
    SERVING_MODEL_SQL,
    UNPLAYED_PREDICATE,
    in_split_predicate,
    top_k_ctes,
    build_query,
)

_SCORED_TRUTH_CTE = """
scored AS (
    SELECT split_name, u_id, t_id, list_dot_product(x, y) AS prediction
    FROM truth JOIN users USING (u_id) JOIN tracks USING (model_name, t_id) WHERE model_name = 'als_0_40_21')"""

RANKED_LISTS_SQL = build_query(
    """
SELECT u_id, list({'t_id': t_id, 'rating': rating} ORDER BY list_position) AS recommendations
FROM lists GROUP BY u_id""",
    top_k_ctes(SERVING_MODEL_SQL, in_split_predicate("validation")),
)

MARKED_ENTRIES_SQL = build_query(
    """
SELECT u_id, list_position, t_id, rating, split_name IS NOT NULL AS is_hit
FROM lists LEFT JOIN (FROM truth WHERE split_name = 'validation') USING (u_id, t_id)""",
    top_k_ctes(SERVING_MODEL_SQL, in_split_predicate("validation")),
)

FOUND_AND_MISSED_SQL = build_query(
    """
SELECT u_id, list(t_id ORDER BY t_id) FILTER (rating IS NOT NULL) AS predicted,
       coalesce(list(t_id ORDER BY t_id) FILTER (rating IS NOT NULL AND split_name IS NOT NULL), []) AS found,
       coalesce(list(t_id ORDER BY t_id) FILTER (rating IS NULL), []) AS missed
FROM lists FULL JOIN (FROM truth WHERE split_name = 'test') USING (u_id, t_id)
GROUP BY u_id HAVING count(rating) > 0""",
    top_k_ctes(SERVING_MODEL_SQL, in_split_predicate("test")),
)

SERVING_TABLE_SQL = build_query(
    """
SELECT u_id, list_position, t_id, rating, user_id, track_id, title
FROM lists LEFT JOIN user_index USING (u_id) LEFT JOIN track_index USING (t_id)
LEFT JOIN (SELECT track_id, min(title) AS title FROM track_catalog GROUP BY ALL) USING (track_id)""",
    top_k_ctes(SERVING_MODEL_SQL, k=10),
)

UNHEARD_LISTS_SQL = build_query(
    "SELECT u_id, list_position, t_id, rating FROM lists",
    top_k_ctes(SERVING_MODEL_SQL, UNPLAYED_PREDICATE, k=10),
)

LISTS_WITH_FALLBACK_SQL = build_query(
    """
SELECT user_id, list_position, t_id, 'model' AS source
FROM active JOIN with_taste USING (user_id) JOIN lists USING (u_id)
UNION ALL SELECT user_id, place, t_id, 'popular' FROM (FROM active ANTI JOIN with_taste USING (user_id)), chart""",
    top_k_ctes(SERVING_MODEL_SQL, k=10),
    """
active AS (SELECT DISTINCT user_id FROM play_feed WHERE user_id IS NOT NULL),
with_taste AS (
    SELECT user_id, u_id FROM user_index JOIN users USING (u_id) JOIN models USING (model_name)
    WHERE list_min(x) <> 0 OR list_max(x) <> 0),
chart AS (
    SELECT t_id, row_number() OVER (ORDER BY count(*) DESC, t_id DESC)::INT AS place
    FROM observed JOIN track_index USING (track_id) GROUP BY t_id QUALIFY place <= 10)""",
)

AUDIENCES_SQL = build_query(f"""
SELECT t_id,
       row_number() OVER (PARTITION BY t_id ORDER BY list_dot_product(x, y) DESC, u_id DESC)::INT AS list_position,
       u_id, list_dot_product(x, y) AS rating
FROM tracks JOIN users USING (model_name) WHERE model_name = 'als_0_40_21' AND {UNPLAYED_PREDICATE}
QUALIFY list_position <= 10""")

SCORED_PAIRS_SQL = build_query(
    "SELECT u_id, t_id, count, prediction FROM pairs JOIN scored USING (u_id, t_id) WHERE split_name = 'train'",
    _SCORED_TRUTH_CTE,
)

SORTED_PAIRS_SQL = build_query(
    """
SELECT row_number() OVER (ORDER BY prediction DESC, t_id DESC, u_id) AS sort_position, u_id, t_id, prediction
FROM scored WHERE split_name = 'train'""",
    _SCORED_TRUTH_CTE,
)

RERANKED_TRACKS_SQL = build_query(
    """
SELECT u_id, list(t_id ORDER BY prediction DESC, t_id DESC) AS ranked_tracks, max(prediction) AS top_score
FROM scored WHERE split_name = 'test' GROUP BY u_id""",
    _SCORED_TRUTH_CTE,
)

NEAREST_TRACKS_SQL = build_query(
    """
SELECT t_id, row_number() OVER (PARTITION BY t_id ORDER BY similarity DESC, similar_t_id DESC)::INT AS list_position,
       similar_t_id, similarity
FROM cosines QUALIFY list_position <= 10""",
    """
directed AS (
    SELECT t_id, y, sqrt(list_dot_product(y, y)) AS length FROM tracks WHERE model_name = 'als_0_40_21' AND length > 0),
cosines AS (
    SELECT a.t_id, b.t_id AS similar_t_id, list_dot_product(a.y, b.y) / (a.length * b.length) AS similarity
    FROM directed a JOIN directed b ON a.t_id <> b.t_id)""",
)
