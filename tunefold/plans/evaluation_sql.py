"""DuckDB reference queries for the evaluation jobs."""

from tunefold.plans.inputs_sql import (
    ALL_MODELS_SQL,
    UNPLAYED_PREDICATE,
    in_split_predicate,
    user_metrics_ctes,
    top_k_ctes,
    build_query,
)

_SHORTLIST_SQL = "SELECT unnest(['als_0_40_21', 'filter_als_0_20_21', 'log_als_0_20_21']) AS model_name"
_PREVIOUS_SHORTLIST_SQL = "SELECT unnest(['als_0_40_5', 'filter_als_0_40_21', 'log_als_0_40_21']) AS model_name"
_MEAN_METRIC_EXPRS = "count(u_id) AS n_users, avg(hits / 500) AS precision_at_500, avg(average_precision ORDER BY u_id) AS mean_ap"


def _mean_metrics_sql(split: str) -> str:
    return f"""
SELECT model_name, {_MEAN_METRIC_EXPRS}
FROM models LEFT JOIN (FROM judged WHERE split_name = '{split}') USING (model_name) GROUP BY model_name"""


def _overlap_metrics_sql(models_sql: str, split: str) -> str:
    return build_query(
        """
SELECT model_name, count(u_id) AS n_users, avg(early_hits / 500) AS overlap_precision, avg(ap) AS overlap_map
FROM models LEFT JOIN swapped USING (model_name) GROUP BY model_name""",
        top_k_ctes(models_sql, in_split_predicate(split)),
        f"""
walk AS (
    SELECT u_id, t_id, row_number() OVER (PARTITION BY u_id ORDER BY t_id) AS step
    FROM truth WHERE split_name = '{split}'),
hits AS (
    SELECT model_name, u_id, step, row_number() OVER (PARTITION BY model_name, u_id ORDER BY step) AS so_far
    FROM walk JOIN lists USING (u_id, t_id)),
swapped AS (
    SELECT model_name, u_id, count(*) FILTER (step <= 500) AS early_hits,
           coalesce(sum(so_far / step), 0) / list_length AS ap
    FROM (SELECT model_name, u_id, count(*) AS list_length FROM lists GROUP BY ALL)
    LEFT JOIN hits USING (model_name, u_id) GROUP BY model_name, u_id, list_length)""",
    )


_VALIDATION_CTES = (
    top_k_ctes(ALL_MODELS_SQL, in_split_predicate("validation")),
    user_metrics_ctes(),
)

VALIDATION_METRICS_SQL = build_query(_mean_metrics_sql("validation"), *_VALIDATION_CTES)

SHORTLIST_METRICS_SQL = build_query(
    _mean_metrics_sql("test"),
    top_k_ctes(_SHORTLIST_SQL, in_split_predicate("test")),
    user_metrics_ctes(),
)

VALIDATION_OVERLAP_SQL = _overlap_metrics_sql(ALL_MODELS_SQL, "validation")

SHORTLIST_OVERLAP_SQL = _overlap_metrics_sql(_PREVIOUS_SHORTLIST_SQL, "test")

USER_METRICS_SQL = build_query(
    """
SELECT model_name, u_id, n_labels, hits, hits / 500 AS precision_at_500, average_precision
FROM judged WHERE split_name = 'validation'""",
    *_VALIDATION_CTES,
)

FAMILY_WINNERS_SQL = build_query(
    f"""
SELECT family, model_name, v.mean_ap AS validation_map,
       t.n_users AS test_users, t.precision_at_500 AS test_precision, t.mean_ap AS test_map
FROM saved_models
JOIN ({_mean_metrics_sql("validation")}) v USING (model_name)
JOIN ({_mean_metrics_sql("test")}) t USING (model_name)
WHERE v.n_users > 0
QUALIFY row_number() OVER (PARTITION BY family ORDER BY v.mean_ap DESC, model_name) = 1""",
    top_k_ctes(ALL_MODELS_SQL, in_split_predicate("validation", "test")),
    user_metrics_ctes(),
)

PARAMETER_EFFECTS_SQL = build_query(
    f"""
SELECT parameter, value, count(*) AS n_models, min(mean_ap) AS worst_map, max(mean_ap) AS best_map,
       first(model_name ORDER BY mean_ap DESC, model_name) AS best_model
FROM settings JOIN ({_mean_metrics_sql("validation")}) USING (model_name) WHERE n_users > 0 GROUP BY ALL""",
    *_VALIDATION_CTES,
    """
settings AS (
    SELECT model_name, unnest(['reg', 'alpha', 'rank']) AS parameter, unnest([reg, alpha, model_rank]) AS value
    FROM saved_models)""",
)

DISCOVERY_METRICS_SQL = build_query(
    _mean_metrics_sql("validation"),
    top_k_ctes(
        ALL_MODELS_SQL, f"{in_split_predicate('validation')} AND {UNPLAYED_PREDICATE}"
    ),
    "unheard_truth AS (FROM truth ANTI JOIN pairs USING (u_id, t_id))",
    user_metrics_ctes("unheard_truth"),
)

POPULARITY_METRICS_SQL = build_query(
    f"""
SELECT split_name, {_MEAN_METRIC_EXPRS}
FROM (VALUES ('validation'), ('test')) s(split_name) LEFT JOIN judged USING (split_name) GROUP BY split_name""",
    """
chart AS (
    SELECT t_id, row_number() OVER (ORDER BY count(*) DESC, t_id DESC) AS place
    FROM pairs GROUP BY t_id QUALIFY place <= 500),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY split_name, u_id ORDER BY place) AS so_far
    FROM truth LEFT JOIN chart USING (t_id)),
judged AS (
    SELECT split_name, u_id, count(place) AS hits, coalesce(sum(so_far / place), 0) / count(*) AS average_precision
    FROM hits GROUP BY ALL)""",
)

CUTOFF_METRICS_SQL = build_query(
    """
SELECT model_name, k, count(u_id) AS n_users, avg(found / k) AS mean_precision,
       avg(found / n_labels) AS mean_recall, avg(gain / best_gain) AS mean_ndcg
FROM cutoffs LEFT JOIN cut USING (model_name, k) GROUP BY ALL""",
    *_VALIDATION_CTES,
    """
cutoffs AS (SELECT model_name, unnest([10, 50, 100, 500]) AS k FROM models),
perfect AS (SELECT place, sum(1 / log2(place + 1)) OVER (ORDER BY place) AS best_gain FROM range(1, 501) r(place)),
cut AS (
    SELECT model_name, k, u_id, n_labels, best_gain, count(*) FILTER (list_position <= k) AS found,
           coalesce(sum(1 / log2(list_position + 1)) FILTER (list_position <= k), 0) AS gain
    FROM judged JOIN cutoffs USING (model_name) JOIN perfect ON place = least(k, n_labels)
    LEFT JOIN hits USING (split_name, model_name, u_id)
    WHERE split_name = 'validation' GROUP BY ALL)""",
)
