"""DuckDB SQL query for evaluation metrics on the stored held-out splits."""

from tunefold.plans.inputs_sql import (
    ALL_MODELS_SQL,
    in_split_predicate,
    user_metrics_ctes,
    top_k_ctes,
    build_query,
)

SPLIT_METRICS_SQL = build_query(
    """
SELECT model_name, split_name, indexed_rows, set_aside_rows, count(u_id) AS n_users,
       avg(hits / 500) AS precision_at_500, avg(average_precision ORDER BY u_id) AS mean_ap
FROM (FROM models, sizes) LEFT JOIN judged USING (model_name, split_name) GROUP BY ALL""",
    top_k_ctes(ALL_MODELS_SQL, in_split_predicate("validation", "test")),
    user_metrics_ctes(),
    """
sizes AS (
    SELECT name AS split_name, (SELECT count(*) FROM indexed WHERE split_name = name) AS indexed_rows,
           (SELECT count(*) FROM plays WHERE split_name = name)
               - (SELECT count(*) FROM indexed WHERE split_name = name) AS set_aside_rows
    FROM (SELECT unnest(['validation', 'test']) AS name))""",
)
