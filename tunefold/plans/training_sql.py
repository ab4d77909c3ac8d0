"""DuckDB SQL query for summary statistics of the saved models."""

from tunefold.plans.inputs_sql import build_query

MODEL_SUMMARY_SQL = build_query(
    """
SELECT model_name, side, reg, alpha, model_rank, count(id) AS n_vectors,
       count(*) FILTER (list_min(x) = 0 AND list_max(x) = 0) AS zero_vectors,
       avg(sqrt(list_dot_product(x, x))) AS mean_norm, max(id) AS max_id
FROM (SELECT *, unnest(['user', 'track']) AS side FROM saved_models) LEFT JOIN vectors USING (model_name, side)
GROUP BY ALL""",
    """
vectors AS (
    SELECT model_name, 'user' AS side, u_id AS id, x FROM users
    UNION ALL SELECT model_name, 'track', t_id, y FROM tracks)""",
)
