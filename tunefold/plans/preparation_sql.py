"""DuckDB SQL equivalents of the preparation jobs."""

from tunefold.plans.inputs_sql import build_query

RATING_MATRIX_SQL = build_query("SELECT u_id, t_id, count::DOUBLE AS rating FROM pairs")

FILTERED_PAIRS_SQL = build_query("SELECT * FROM pairs WHERE count >= 2")

LOG_PAIRS_SQL = build_query("SELECT *, ln(1 + count) AS log_count FROM pairs")

TRUTH_SETS_SQL = build_query("""
SELECT split_name, u_id, list(t_id ORDER BY t_id) AS labels, count(*) AS n_labels
FROM truth WHERE split_name <> 'train' GROUP BY ALL""")

MERGED_COUNTS_SQL = build_query(
    """
SELECT user_id, track_id, coalesce(observed.count, 0) + coalesce(n, 0) AS count, coalesce(n, 0) AS added,
       CASE WHEN observed.count IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept' ELSE 'updated' END AS status
FROM observed FULL JOIN (
    SELECT user_id, track_id, count(*) AS n FROM events
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL) USING (user_id, track_id)"""
)
