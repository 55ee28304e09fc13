"""Parse and format the embedding file, whose lines have the form ``id,word,[v1 v2 ...]``.

The word is free-form text that may contain commas and brackets. The parsing functions take the
file as a ``(line_no, line_text)`` DataFrame with unique line numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from tokenloom.functions.arrays import all_finite
from tokenloom.settings import DEFAULT_FORMAT

# Patterns for a valid token id and a valid vector element.
TOKEN_ID_PATTERN = r"\A[0-9]{1,9}\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_lines(
    lines: DataFrame, width: int = DEFAULT_FORMAT.embedding_width
) -> DataFrame:
    """Add ``problem`` to every line, and ``token_id``, ``word`` and ``vector`` to valid lines.

    ``problem`` is the first applicable of ``blank``, ``bad_shape``, ``bad_id``, ``bad_number``
    and ``bad_width``, or null for a valid line.
    """
    elements_expr = "array_remove(split(left(tail, length(tail) - 1), ' '), '')"
    vector_expr = f"transform({elements_expr}, item -> if(item RLIKE r'{NUMBER_PATTERN}', double(item), NULL))"
    problem_expr = f"""CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT (contains(rest, ',[') AND endswith(rest, ']')) THEN 'bad_shape'
        WHEN id_text NOT RLIKE r'{TOKEN_ID_PATTERN}' THEN 'bad_id'
        WHEN NOT is_finite THEN 'bad_number'
        WHEN size(vector) != {width} THEN 'bad_width'
    END"""
    fields = lines.selectExpr(
        "line_no",
        "line_text",
        "trim(coalesce(line_text, '')) AS line",
        "substring_index(line, ',', 1) AS id_text",
        "substr(line, length(id_text) + 2) AS rest",
        "substring_index(rest, ',[', -1) AS tail",
        f"{vector_expr} AS vector",
    )
    return fields.withColumn("is_finite", all_finite(col("vector"))).selectExpr(
        "line_no",
        "line_text",
        f"{problem_expr} AS problem",
        "if(problem IS NULL, int(id_text), NULL) AS token_id",
        "if(problem IS NULL, left(rest, length(rest) - length(tail) - 2), NULL) AS word",
        "if(problem IS NULL, vector, NULL) AS vector",
    )


def format_lines(entries: DataFrame) -> DataFrame:
    """Serialize each ``(token_id, word, vector)`` to ``line_text`` without loss of precision.

    Commas, control characters and line separators in the word are replaced with underscores.
    """
    word_expr = r"regexp_replace(nvl(word, ''), r'[,\p{Cc}\p{Zl}\p{Zp}]', '_')"
    vector_expr = "array_join(CAST(vector AS array<string>), ' ')"
    return entries.selectExpr(
        f"concat(token_id, ',', {word_expr}, ',[', {vector_expr}, ']') AS line_text"
    )


def load_vectors(
    lines: DataFrame, width: int = DEFAULT_FORMAT.embedding_width, strict: bool = False
) -> DataFrame:
    """Return one ``(token_id, line_no, word, vector)`` row per id, from its first valid line.

    Invalid lines are skipped, or raise ``ValueError`` if ``strict`` is set.
    """
    parsed = parse_lines(lines, width)
    if strict:
        invalid = parsed.filter(col("problem").isNotNull()).select("line_no", "problem")
        if first_error := invalid.orderBy("line_no").first():
            raise ValueError(
                f"line {first_error.line_no} of the embedding file: {first_error.problem}"
            )
    # Invalid lines form one group with a null line number. Filtering after the aggregation rather
    # than before keeps the optimizer from duplicating the parsing in a pushed-down filter.
    valid_line_no = when(col("token_id").isNotNull(), col("line_no"))
    return (
        parsed.groupBy("token_id")
        .agg(
            F.min(valid_line_no).alias("line_no"),
            min_by("word", "line_no").alias("word"),
            min_by("vector", "line_no").alias("vector"),
        )
        .filter(col("line_no").isNotNull())
    )


def rejected_lines(
    lines: DataFrame, width: int = DEFAULT_FORMAT.embedding_width
) -> DataFrame:
    """Return ``(line_no, reason, line_text)`` for every line that ``load_vectors`` skips.

    The reason is the line's ``problem``, or ``repeated_id`` if an earlier valid line has its id.
    """
    accepted = load_vectors(lines, width).select("line_no")
    rejected = parse_lines(lines.join(accepted, "line_no", "left_anti"), width)
    reason = coalesce("problem", lit("repeated_id"))
    return rejected.select("line_no", reason.alias("reason"), "line_text")
