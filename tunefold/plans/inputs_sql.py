"""Shared CTEs and helpers for building the jobs' DuckDB reference queries.

The queries define each job's expected output as simply as possible, computing rankings by scoring
every user against every track. They serve as tests and documentation and do not scale to large data.
"""

_SHARED_CTES = """
plays AS (
    SELECT 'train' AS split_name, * FROM plays_train
    UNION ALL SELECT 'validation', * FROM plays_validation
    UNION ALL SELECT 'test', * FROM plays_test),
indexed AS (
    SELECT split_name, u_id, t_id, count
    FROM plays JOIN user_index USING (user_id) JOIN track_index USING (track_id)),
observed AS (
    SELECT user_id, track_id, sum(count)::BIGINT AS count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count > 0 GROUP BY ALL),
pairs AS (
    SELECT u_id, t_id, sum(count)::BIGINT AS count FROM indexed
    WHERE split_name = 'train' AND count > 0 GROUP BY ALL),
events AS (SELECT DISTINCT * FROM play_feed),
truth AS (SELECT DISTINCT split_name, u_id, t_id FROM indexed),
truth_sizes AS (SELECT split_name, u_id, count(*) AS n_labels FROM truth GROUP BY ALL),
users AS (SELECT model_name, u_id, features::DOUBLE[] AS x FROM user_factors),
tracks AS (SELECT model_name, t_id, features::DOUBLE[] AS y FROM track_factors)"""

ALL_MODELS_SQL = "SELECT model_name FROM saved_models"
SERVING_MODEL_SQL = "SELECT 'als_0_40_21' AS model_name"
UNPLAYED_PREDICATE = (
    "NOT EXISTS (FROM pairs p WHERE p.u_id = users.u_id AND p.t_id = tracks.t_id)"
)


def build_query(select_sql: str, *ctes: str) -> str:
    """Prefix ``select_sql`` with a WITH clause containing the shared CTEs and any additional ``ctes``."""
    return f"WITH {','.join((_SHARED_CTES, *ctes))}\n{select_sql}"


def dictionary_sql(table: str, key_column: str, id_column: str) -> str:
    """Build a query that assigns zero-based ids to a table's non-null keys by descending frequency."""
    return f"""
        SELECT {key_column}, row_number() OVER (ORDER BY count(*) DESC, {key_column}) - 1 AS {id_column}, count(*) AS n_rows
        FROM {table} WHERE {key_column} IS NOT NULL GROUP BY {key_column}"""


def in_split_predicate(*splits: str) -> str:
    """Build a predicate matching users with ground-truth labels in any of the given splits."""
    return f"u_id IN (SELECT u_id FROM truth WHERE list_contains({list(splits)}, split_name))"


def top_k_ctes(models_sql: str, predicate: str = "true", k: int = 500) -> str:
    """Build the ``models`` and ``lists`` CTEs, which select each user's top ``k`` tracks matching ``predicate``."""
    return f"""
models AS ({models_sql}),
lists AS (
    SELECT model_name, u_id, t_id, list_dot_product(x, y) AS rating,
           row_number() OVER (PARTITION BY model_name, u_id ORDER BY rating DESC, t_id DESC)::INT AS list_position
    FROM models JOIN users USING (model_name) JOIN tracks USING (model_name)
    WHERE {predicate} QUALIFY list_position <= {k})"""


def user_metrics_ctes(labels_table: str = "truth") -> str:
    """Build the ``hits`` and ``judged`` CTEs, which evaluate ``lists`` against each split of ``labels_table``."""
    return f"""
hits AS (
    SELECT split_name, model_name, u_id, list_position,
           row_number() OVER (PARTITION BY split_name, model_name, u_id ORDER BY list_position) AS so_far
    FROM lists JOIN {labels_table} USING (u_id, t_id)),
judged AS (
    SELECT split_name, model_name, u_id, n_labels, count(so_far) AS hits,
           coalesce(sum(so_far / list_position ORDER BY list_position), 0) / n_labels AS average_precision
    FROM (SELECT DISTINCT model_name, u_id FROM lists)
    JOIN (SELECT split_name, u_id, count(*) AS n_labels FROM {labels_table} GROUP BY ALL) USING (u_id)
    LEFT JOIN hits USING (split_name, model_name, u_id)
    GROUP BY split_name, model_name, u_id, n_labels)"""
