"""DuckDB equivalents of the queries in ``text`` that do not require a tokenizer."""

from tokenloom.queries.inputs_sql import SENTENCES_CTE

JOINED_DOCUMENT_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines
    FROM documents
)
SELECT doc_id, len(lines)::INT AS n_lines,
       CASE WHEN len(lines) = 0 THEN '' ELSE array_to_string(list_transform(
           lines, lambda line: regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || ' '
       ), '') END AS stitched
FROM split
"""

SENTENCES_SQL = (
    f"WITH {SENTENCES_CTE} SELECT file_id, sent_idx, sentence FROM sentences"
)

WORDS_SQL = f"""
WITH {SENTENCES_CTE}
SELECT file_id, sent_idx, (generate_subscripts(words, 1) - 1)::INT AS word_idx,
       unnest(words) AS word
FROM (SELECT *, regexp_extract_all(sentence, '[^ ]+') AS words FROM sentences)
"""
