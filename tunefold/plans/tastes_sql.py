"""DuckDB SQL query for the co-listening recommender's ranking metrics."""

from tunefold.plans.inputs_sql import in_split_predicate, user_metrics_ctes, build_query

CO_LISTENING_METRICS_SQL = build_query(
    """
SELECT split_name, u_id, coalesce(n_listed, 0) AS n_listed, coalesce(hits, 0) AS hits,
       coalesce(average_precision, 0) AS average_precision
FROM truth_sizes LEFT JOIN judged USING (split_name, u_id)
LEFT JOIN (SELECT u_id, count(*) AS n_listed FROM lists GROUP BY u_id) USING (u_id)
WHERE split_name <> 'train'""",
    f"""
heard AS (SELECT u_id, t_id, count(*) OVER (PARTITION BY t_id) AS listeners FROM pairs),
strengths AS (
    SELECT a.t_id, b.t_id AS neighbour, 1000000 * count(*) // (a.listeners + b.listeners - count(*)) AS strength
    FROM heard a JOIN heard b ON a.u_id = b.u_id AND a.t_id <> b.t_id
    GROUP BY a.t_id, b.t_id, a.listeners, b.listeners),
neighbours AS (
    FROM strengths WHERE strength > 0
    QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY strength DESC, neighbour DESC) <= 100),
lists AS (
    SELECT '' AS model_name, u_id, neighbour AS t_id,
           row_number() OVER (PARTITION BY u_id ORDER BY sum(strength) DESC, neighbour DESC) AS list_position
    FROM pairs JOIN neighbours USING (t_id) WHERE {in_split_predicate("validation", "test")}
    GROUP BY u_id, neighbour QUALIFY list_position <= 500)""",
    user_metrics_ctes(),
)
