"""Reference DuckDB queries that produce the exact expected results of corpus jobs for tests."""

# Checks every candidate position matching a window's first two words. A proximity match contains
# the window's words in order, with up to two intervening words in total.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
windows AS (
    SELECT DISTINCT id AS item_id,
        unnest(list_transform(range(1, greatest(len(words) - 9, 1) + 1), lambda i: words[i:i + 9])) AS phrase
    FROM texts WHERE side = 'item' AND len(words) > 0),
places AS MATERIALIZED (
    SELECT id AS doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts WHERE side = 'document'),
passages AS MATERIALIZED (
    SELECT doc_id, place, word,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS passage
    FROM places),
candidates AS MATERIALIZED (
    SELECT * FROM (SELECT *, unnest(list_append(passage[2:4], '')) AS second FROM passages)
    JOIN windows ON word = phrase[1] AND second = coalesce(phrase[2], '')),
matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(place, place + len(phrase)) AS covered,
        passage[1:len(phrase)] = phrase AS is_exact
    FROM candidates
    WHERE '<' || array_to_string(passage[1:len(phrase) + 2], '><') || '>'
        LIKE '<' || array_to_string(phrase, '>%<') || '>%'),
found AS (
    SELECT doc_id, len(list_distinct(flatten(list(covered) FILTER (is_exact)))) AS n_hit,
        list_sort(list(DISTINCT item) FILTER (is_exact AND item IS NOT NULL)) AS items,
        count(DISTINCT item) AS n_any
    FROM matches GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated,
    coalesce(n_any, 0) - coalesce(len(items), 0) AS n_near_items
FROM texts LEFT JOIN found ON id = found.doc_id WHERE side = 'document'
"""
