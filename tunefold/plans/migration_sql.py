"""DuckDB SQL queries for imported and exported model factors."""

IMPORTED_MODELS_SQL = r"""
WITH entries AS (
    SELECT folder, replace(folder, '_indexer', '') AS side, first_id + generate_subscripts(labels, 1) - 1 AS id,
           unnest(labels) AS member
    FROM legacy_labels WHERE folder IN ('user_indexer', 'track_indexer')),
named AS (
    SELECT folder, metadata, unnest(regexp_extract(
        folder, '^models/((?:(filter|log)_)?als_(\d+(?:\.\d+)?)_(\d+(?:\.\d+)?)_(\d+))\.model$',
        ['model_name', 'family', 'reg', 'alpha', 'model_rank']))
    FROM legacy_folders),
shapes AS (
    SELECT folder, min(len(features)) AS length FROM legacy_factors
    GROUP BY folder HAVING count(DISTINCT subfolder) = 2 AND count(DISTINCT len(features)) = 1),
vectors AS (
    SELECT folder, if(subfolder = 'userFactors', 'user', 'track') AS side, id, model_name,
           coalesce(nullif(family, ''), 'plain') AS family, try_cast(reg AS DOUBLE) AS reg,
           try_cast(alpha AS DOUBLE) AS alpha, length::INT AS model_rank, features
    FROM named JOIN shapes USING (folder) JOIN legacy_factors USING (folder)
    WHERE try_cast(named.model_rank AS INT) = length
      AND json_extract(try_cast(metadata AS JSON), '$.rank')::VARCHAR = length::VARCHAR)
FROM entries UNION ALL BY NAME FROM vectors LEFT JOIN (SELECT side, id, member FROM entries) USING (side, id)
"""

EXPORTED_MODELS_SQL = """
SELECT model_name, 'user' AS side, export_id, user_id AS member, model_rank, features
FROM (SELECT *, (row_number() OVER (ORDER BY u_id) - 1)::INT AS export_id FROM user_index)
JOIN user_factors USING (u_id) JOIN saved_models USING (model_name)
UNION ALL
SELECT model_name, 'track', export_id, track_id, model_rank, features
FROM (SELECT *, (row_number() OVER (ORDER BY t_id) - 1)::INT AS export_id FROM track_index)
JOIN track_factors USING (t_id) JOIN saved_models USING (model_name)
"""
