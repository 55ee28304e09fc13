"""Brute-force DuckDB SQL reference implementations of five of the corpus queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

COPY_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_HITS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT row_no, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT row_no, count(DISTINCT place) AS hit_count, count(DISTINCT item_id) AS item_count,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit,
       coalesce(item_count, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

_CONNECTED_COMPONENTS_TEMPLATE = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           list_distinct([array_to_string(words[i + 1 : i + 3], ' ')
                          FOR i IN range(greatest(len(words) - 2, sign(len(words))))]) AS shingles
    FROM texts
), members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS neighbour
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= {{percent}} * (one.size + other.size - count(*))
), reach(row_no, reached_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT neighbour, reached_id FROM reach JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets
JOIN (SELECT row_no, min(reached_id) AS component_id FROM reach GROUP BY row_no) USING (row_no)
"""
NEAR_DUPLICATE_GROUPS_SQL = _CONNECTED_COMPONENTS_TEMPLATE.format(percent=85)
SIMILAR_GROUPS_SQL = f"SELECT * EXCLUDE (kept) FROM ({_CONNECTED_COMPONENTS_TEMPLATE.format(percent=90)})"

FILTER_STEPS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || unnest([name FOR name IN split('ABCDE', '') IF name NOT IN filter_order])
    FROM orders
), steps AS (
    SELECT filter_order, step, filter_order[step] AS name,
           [filter_order[place] FOR place IN range(1, step)] AS earlier
    FROM (SELECT *, unnest(range(1, 6))::INT AS step FROM orders WHERE length(filter_order) = 5)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, coalesce(is_good, false) AS is_good, coalesce(is_toxic, false) AS is_toxic,
           list_filter([
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', ''),
               if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')
           ], lambda name: name <> '') AS failed
    FROM texts LEFT JOIN (
        SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic
        FROM labels GROUP BY doc_id
    ) USING (doc_id)
), fates AS (
    SELECT *, name IN failed AS fails, list_has_any(failed, earlier) AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), totals AS (
    SELECT part, filter_order, step, name,
           sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = [name], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (name), (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley
FROM totals
"""
