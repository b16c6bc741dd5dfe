"""DuckDB equivalents of the ``plans`` queries that can be expressed in SQL."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, array_to_string(words[i:i + 12], ' ') AS ngram
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS i FROM items)
    WHERE len(words) > 0
),
places AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - width + 2)) AS i,
        unnest([array_to_string(words[j:j + width - 1], ' ')
                FOR j IN range(1, len(words) - width + 2)]) AS ngram
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + width)) AS word
          FROM places JOIN windows USING (ngram))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
