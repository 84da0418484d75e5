"""Brute-force DuckDB SQL reference implementations of some of the queries in ``queries``."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v),
                                            lambda p: p[1]::BIGINT * p[2]::BIGINT)), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

FREQUENT_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH words AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(w), 10) AS size,
           unnest(list_transform(range(1, len(w) - size + 2),
                                 lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
    FROM words WHERE is_item AND len(w) > 0
), spans AS (
    SELECT id, size, unnest(range(1, len(w) - size + 2)) AS first,
           unnest(list_transform(range(1, len(w) - size + 2),
                                 lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
    FROM words JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS place
          FROM spans JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

BEST_MATCHING_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id,
                 unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                     'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                UNION SELECT true, item_id, text FROM benchmark))
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df, count(DISTINCT id) OVER () AS n_documents,
           sum(tf) OVER () AS n_terms
    FROM terms WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id,
           sum(item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * p.tf)
                  // (1000 * p.tf + 12 * (75 + (25 * n * n_documents) // n_terms)))) AS score
    FROM terms item JOIN postings p USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""
