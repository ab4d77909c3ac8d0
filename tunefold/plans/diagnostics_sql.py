"""DuckDB reference queries for the diagnostic jobs."""

from tunefold.plans.inputs_sql import (
    ALL_MODELS_SQL,
    SERVING_MODEL_SQL,
    in_split_predicate,
    user_metrics_ctes,
    top_k_ctes,
    build_query,
)

_VALIDATION_LISTS_CTE = top_k_ctes(ALL_MODELS_SQL, in_split_predicate("validation"))

MODEL_AUDIT_SQL = build_query(
    """
SELECT model_name, side, model_rank IS NOT NULL AS registered, count(length) AS n_vectors,
       count(length) FILTER (key IS NULL) AS vectors_without_key,
       count(*) FILTER (length <> model_rank) AS misshapen_vectors,
       if(side = 'user', (SELECT count(*) FROM user_index), (SELECT count(*) FROM track_index))
           - count(DISTINCT key) AS keys_without_vector
FROM named LEFT JOIN saved_models USING (model_name) LEFT JOIN vectors USING (model_name, side)
GROUP BY model_name, side, model_rank""",
    """
vectors AS (
    SELECT model_name, 'user' AS side, len(x) AS length, user_id AS key FROM users LEFT JOIN user_index USING (u_id)
    UNION ALL SELECT model_name, 'track', len(y), track_id FROM tracks LEFT JOIN track_index USING (t_id)),
named AS (
    SELECT model_name, unnest(['user', 'track']) AS side
    FROM (SELECT model_name FROM saved_models UNION SELECT model_name FROM vectors))""",
)

COLD_STARTS_SQL = build_query(
    """
SELECT model_name, split_name, count(user_id) AS n_pairs,
       count(user_id) FILTER (warm_user AND warm_track) AS scored_pairs,
       count(user_id) FILTER (NOT warm_user AND warm_track) AS cold_user_pairs,
       count(user_id) FILTER (warm_user AND NOT warm_track) AS cold_track_pairs,
       count(user_id) FILTER (NOT warm_user AND NOT warm_track) AS cold_both_pairs,
       count(DISTINCT user_id) FILTER (NOT warm_user) AS cold_users
FROM checked GROUP BY ALL""",
    """
checked AS (
    SELECT model_name, split_name, user_id, x IS NOT NULL AS warm_user, y IS NOT NULL AS warm_track
    FROM (SELECT model_name, unnest(['validation', 'test']) AS split_name FROM saved_models)
    LEFT JOIN (SELECT DISTINCT split_name, user_id, track_id FROM plays
               WHERE user_id IS NOT NULL AND track_id IS NOT NULL) USING (split_name)
    LEFT JOIN user_index USING (user_id) LEFT JOIN track_index USING (track_id)
    LEFT JOIN users USING (model_name, u_id) LEFT JOIN tracks USING (model_name, t_id))""",
)

PAIRED_GAINS_SQL = build_query(
    """
SELECT model_name, count(gain) AS n_users, count(*) FILTER (gain > 1e-12) AS wins,
       count(*) FILTER (gain < -1e-12) AS losses, avg(gain) AS mean_gain,
       stddev_samp(gain) / sqrt(count(gain)) AS std_error
FROM saved_models LEFT JOIN gains USING (model_name) WHERE model_name <> 'als_0_40_21' GROUP BY ALL""",
    top_k_ctes(
        f"{ALL_MODELS_SQL} UNION {SERVING_MODEL_SQL}", in_split_predicate("validation")
    ),
    user_metrics_ctes(),
    """
gains AS (
    SELECT own.model_name, own.average_precision - other.average_precision AS gain
    FROM judged own JOIN judged other USING (split_name, u_id)
    WHERE split_name = 'validation' AND other.model_name = 'als_0_40_21')""",
)

LIST_AGREEMENT_SQL = build_query(
    """
SELECT model_a, model_b, count(u_id) AS n_users,
       avg(coalesce(on_both, 0) / (entries - coalesce(on_both, 0))) AS mean_jaccard
FROM (SELECT a.model_name AS model_a, b.model_name AS model_b
      FROM models a JOIN models b ON a.model_name < b.model_name)
LEFT JOIN served USING (model_a, model_b) LEFT JOIN common USING (model_a, model_b, u_id) GROUP BY ALL""",
    _VALIDATION_LISTS_CTE,
    """
lengths AS (SELECT model_name, u_id, count(*) AS n FROM lists GROUP BY ALL),
served AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, u_id, a.n + b.n AS entries
    FROM lengths a JOIN lengths b USING (u_id)),
common AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, u_id, count(*) AS on_both
    FROM lists a JOIN lists b USING (u_id, t_id) GROUP BY ALL)""",
)

ACTIVITY_METRICS_SQL = build_query(
    """
SELECT coalesce(band, 0) AS history_from, count(*) AS n_users,
       avg(hits / 500) AS precision_at_500, avg(average_precision) AS mean_ap
FROM judged LEFT JOIN bands USING (u_id) WHERE split_name = 'validation' GROUP BY ALL""",
    top_k_ctes(SERVING_MODEL_SQL, in_split_predicate("validation")),
    user_metrics_ctes(),
    """
bands AS (
    SELECT u_id, max(1::BIGINT << power) AS band
    FROM truth_sizes JOIN range(40) r(power) ON (1::BIGINT << power) <= n_labels
    WHERE split_name = 'train' GROUP BY ALL)""",
)

COVERAGE_SQL = build_query(
    """
SELECT model_name, count(t_id) AS n_entries, count(DISTINCT t_id) AS listed_tracks,
       count(DISTINCT t_id) / any_value(n_tracks) AS coverage,
       avg(coalesce(listeners, 0)) FILTER (t_id IS NOT NULL) AS mean_listeners
FROM models LEFT JOIN lists USING (model_name)
LEFT JOIN (SELECT t_id, count(*) AS listeners FROM pairs GROUP BY ALL) USING (t_id)
LEFT JOIN (SELECT model_name, count(*) AS n_tracks FROM tracks GROUP BY ALL) USING (model_name)
GROUP BY model_name""",
    _VALIDATION_LISTS_CTE,
)

PERCENTILE_RANKS_SQL = build_query(
    """
SELECT model_name, count(percentile) AS n_pairs, avg(percentile) AS mean_percentile,
       sum(percentile * weight) / sum(weight) AS weighted_percentile
FROM saved_models LEFT JOIN placed USING (model_name) GROUP BY ALL""",
    """
scored AS (
    SELECT model_name, u_id, t_id AS played, weight, x, list_dot_product(x, y) AS score
    FROM (SELECT u_id, t_id, sum(count) AS weight FROM indexed
          WHERE split_name = 'validation' AND count > 0 GROUP BY ALL)
    JOIN users USING (u_id) JOIN tracks USING (model_name, t_id)),
placed AS (
    SELECT model_name, u_id, played, weight, avg((sign(list_dot_product(x, y) - score) + 1) / 2) AS percentile
    FROM scored JOIN tracks USING (model_name) GROUP BY ALL)""",
)

SQUARED_ERRORS_SQL = build_query("""
SELECT model_name, count(miss) AS n_pairs, avg(miss * miss) AS mse
FROM saved_models LEFT JOIN (
    SELECT model_name, count - list_dot_product(x, y) AS miss
    FROM pairs JOIN users USING (u_id) JOIN tracks USING (model_name, t_id)) USING (model_name)
GROUP BY ALL""")

MODEL_LOSSES_SQL = build_query(
    """
SELECT model_name, count(weight) AS n_pairs,
       coalesce(sum((1 + alpha * weight) * (1 - score) ** 2), 0) AS observed_loss,
       coalesce(sum(score ** 2) FILTER (weight IS NULL), 0) AS unobserved_loss,
       coalesce(sum(reg * norms) FILTER (weight IS NOT NULL), 0) AS penalty
FROM saved_models LEFT JOIN combinations USING (model_name) GROUP BY ALL""",
    """
combinations AS (
    SELECT model_name, list_dot_product(x, y) AS score, list_dot_product(x, x) + list_dot_product(y, y) AS norms,
           CASE WHEN family = 'log' THEN ln(1 + count) WHEN family = 'plain' OR count >= 2 THEN count END AS weight
    FROM saved_models JOIN users USING (model_name) JOIN tracks USING (model_name)
    LEFT JOIN pairs USING (u_id, t_id))""",
)
