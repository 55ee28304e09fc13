"""DuckDB SQL equivalents of the queries in ``windows``."""

from tokenloom.queries.inputs_sql import SEQUENCES_CTE, WINDOWS_CTE

WINDOWS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT seq_id, pos, array_to_string(context, ' ') AS context, target FROM windows
"""

FIXED_LENGTH_CONTEXTS_SQL = f"""
WITH {SEQUENCES_CTE},
fitted AS (
    SELECT seq_id, array_to_string(([1, 1, 1, 1, 1] || tokens)[-5:], ' ') AS context,
           greatest(5 - len(tokens), 0)::INT AS n_padded,
           greatest(len(tokens) - 5, 0)::INT AS n_dropped
    FROM sequences
)
SELECT * FROM (SELECT DISTINCT seq_id FROM token_sequences) LEFT JOIN fitted USING (seq_id)
"""

FOLDED_LABELS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT seq_id, pos, target, target % 10000 AS label, target >= 10000 AS is_folded FROM windows
"""

ACCURACY_CEILING_SQL = f"""
WITH {WINDOWS_CTE},
label_counts AS (
    SELECT context_length, context[6 - context_length:5] AS suffix, target % 10000, count(*) AS n
    FROM (SELECT *, unnest(range(6))::INT AS context_length FROM windows)
    GROUP BY ALL
),
suffixes AS (
    SELECT context_length, sum(n) AS total, count(*) AS n_labels, max(n) AS best
    FROM label_counts
    GROUP BY context_length, suffix
)
SELECT context_length, coalesce(sum(total), 0)::BIGINT AS n_examples, count(total) AS n_contexts,
       count(*) FILTER (n_labels > 1) AS n_ambiguous, coalesce(sum(best), 0)::BIGINT AS n_best,
       sum(best) / sum(total) AS best_accuracy
FROM (SELECT range::INT AS context_length FROM range(6)) LEFT JOIN suffixes USING (context_length)
GROUP BY context_length
"""
