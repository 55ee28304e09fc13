"""DuckDB equivalents of the queries in ``features`` that do not require a tokenizer."""

from tokenloom.queries.inputs_sql import (
    EMBEDDINGS_CTE,
    FILL_VECTOR_EXPR,
    OCCURRENCES_CTE,
    SEQUENCES_CTE,
    WINDOWS_CTE,
)

_VECTOR_COLUMNS = ", ".join(f"vector[{index + 1}] AS e{index}" for index in range(5))
_FEATURE_COLUMNS = ", ".join(
    f"features[{index + 1}] AS f{index}" for index in range(25)
)

SEQUENCE_EXAMPLES_CTE = f"""{WINDOWS_CTE}, {EMBEDDINGS_CTE},
vectors AS (
    SELECT token_id, coalesce(vector, {FILL_VECTOR_EXPR}) AS vector
    FROM (SELECT DISTINCT token_id FROM occurrences) LEFT JOIN listed USING (token_id)
),
slots AS (
    SELECT *, generate_subscripts(context, 1) - 1 AS slot, unnest(context) AS token_id FROM windows
),
examples AS (
    SELECT seq_id, pos, target % 10000 AS label, flatten(list(
        list_transform(vector, lambda item, i: item + sin(slot / pow(10000, 2 * (i - 1) / 5)))
        ORDER BY slot
    )) AS features
    FROM slots JOIN vectors USING (token_id)
    GROUP BY seq_id, pos, target
)"""

LOADED_VECTORS_SQL = f"""
WITH {EMBEDDINGS_CTE}
SELECT token_id, line_no, word, {_VECTOR_COLUMNS} FROM listed
"""

REJECTED_LINES_SQL = f"""
WITH {EMBEDDINGS_CTE}
SELECT line_no, coalesce(problem, 'repeated_id') AS reason, line_text
FROM checked_lines ANTI JOIN listed USING (line_no)
"""

OCCURRENCE_VECTORS_SQL = f"""
WITH {OCCURRENCES_CTE}, {EMBEDDINGS_CTE}
SELECT seq_id, token_idx, token_id, vector IS NULL AS is_oov, {_VECTOR_COLUMNS}
FROM occurrences LEFT JOIN listed USING (token_id)
"""

FILL_VECTORS_SQL = f"""
WITH {OCCURRENCES_CTE}, {EMBEDDINGS_CTE},
missing AS (
    SELECT token_id, count(*) AS n_occurrences
    FROM occurrences ANTI JOIN listed USING (token_id)
    GROUP BY token_id
)
SELECT token_id, n_occurrences, {_VECTOR_COLUMNS}
FROM (SELECT *, {FILL_VECTOR_EXPR} AS vector FROM missing)
"""

POSITION_ENCODED_VECTORS_SQL = f"""
WITH {SEQUENCES_CTE}, {EMBEDDINGS_CTE},
slots AS (
    SELECT seq_id, unnest(range(5))::INT AS slot,
           unnest(([1, 1, 1, 1, 1] || tokens)[-5:]) AS token_id
    FROM sequences
),
variants AS (
    SELECT seq_id, unnest(['sine', 'interleaved']) AS variant_name, slot, token_id,
           coalesce(vector, {FILL_VECTOR_EXPR}) AS plain
    FROM slots LEFT JOIN listed USING (token_id)
)
SELECT seq_id, variant_name, slot, token_id, {_VECTOR_COLUMNS}
FROM (
    SELECT *, list_transform(range(5), lambda i: plain[i + 1] + CASE
        WHEN variant_name = 'sine' THEN sin(slot / pow(10000, 2 * i / 5))
        WHEN i % 2 = 0 THEN sin(slot / pow(10000, i / 5))
        ELSE cos(slot / pow(10000, (i - 1) / 5))
    END) AS vector
    FROM variants
)
"""

TRAINING_FEATURES_SQL = f"""
WITH {SEQUENCE_EXAMPLES_CTE}
SELECT seq_id, pos, label, {_FEATURE_COLUMNS} FROM examples
"""
