"""DuckDB CTEs and expressions shared by the SQL queries."""

SEQUENCES_CTE = """
sequences AS (
    SELECT DISTINCT * FROM token_sequences
    WHERE len(tokens) = len(list_filter(tokens, lambda id: id >= 0))
)"""

OCCURRENCES_CTE = f"""{SEQUENCES_CTE},
occurrences AS (
    SELECT seq_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_idx,
           unnest(tokens) AS token_id
    FROM sequences
)"""

WINDOWS_CTE = f"""{OCCURRENCES_CTE},
windows AS (
    SELECT seq_id, token_idx - 5 AS pos, token_id AS target,
           list(token_id) OVER (
               PARTITION BY seq_id ORDER BY token_idx ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ) AS context
    FROM occurrences
    QUALIFY token_idx >= 5
)"""

EMBEDDINGS_CTE = r"""
embedding_parts AS (
    SELECT line_no, line_text, trim(coalesce(line_text, ''), ' ') AS line,
           regexp_extract(line, '(?s)^([^,]*),(.*),\[(.*)\]$', ['id', 'word', 'numbers']) AS part,
           list_transform(
               regexp_extract_all(part['numbers'], '[^ ]+'),
               lambda item: CASE
                   WHEN regexp_full_match(item, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN try_cast(item AS DOUBLE)
               END
           ) AS vector
    FROM embedding_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT regexp_full_match(line, '(?s)[^,]*,.*,\[.*\]') THEN 'bad_shape'
        WHEN NOT regexp_full_match(part.id, '\d{1,9}') THEN 'bad_id'
        WHEN len(list_filter(vector, lambda item: isfinite(item))) < len(vector) THEN 'bad_number'
        WHEN len(vector) <> 5 THEN 'bad_width'
    END AS problem
    FROM embedding_parts
),
listed AS (
    SELECT try_cast(part.id AS INT) AS token_id, line_no, part.word AS word, vector
    FROM checked_lines
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY line_no) = 1
)"""

FILL_VECTOR_EXPR = """list_transform(
    list_transform(range(5), lambda i: md5('42:' || token_id || ':' || i)),
    lambda digest: sqrt(-2 * ln((('0x' || digest[1:8])::BIGINT + 0.5::DOUBLE) / 4294967296))
        * cos(2 * pi() * (('0x' || digest[9:16])::BIGINT + 0.5::DOUBLE) / 4294967296)
)"""

VALID_EXAMPLES_CTE = """
valid_examples AS (
    SELECT DISTINCT * FROM stored_examples
    WHERE len(features) = 25
      AND len(list_filter(features, lambda item: isfinite(item))) = 25
      AND label BETWEEN 0 AND 9999
)"""

SENTENCES_CTE = r"""
file_pieces AS (
    SELECT file_id, regexp_split_to_array(
        string_agg(
            regexp_replace(coalesce(line_text, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            ' ' ORDER BY line_no
        ),
        '[.?!]'
    ) AS pieces
    FROM (SELECT DISTINCT file_id, line_no, line_text FROM corpus_lines)
    GROUP BY file_id
),
sentences AS (
    SELECT file_id, place - 1 AS sent_idx, trim(piece, ' ') AS sentence, place < total AS is_closed
    FROM (
        SELECT file_id, len(pieces) AS total,
               generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM file_pieces
    )
    WHERE trim(piece, ' ') <> ''
)"""
