"""Column functions for splitting text into lines, sentences and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_count,
    replace,
    split,
    transform,
    trim,
    zeroifnull,
)

# Sentence and word delimiters. Other punctuation and whitespace are treated as ordinary text.
SENTENCE_MARKS = ".?!"
WORD_SEPARATOR = " "

# Prompts are not split into lines or sentences, so line breaks and sentence marks only end a word.
PROMPT_DELIMITER_PATTERN = f"[\r\n{SENTENCE_MARKS}{WORD_SEPARATOR}]"

# All characters up to and including U+0020 are trimmed from both ends of a line.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_line(line: Column) -> Column:
    """Trim spaces, tabs and control characters from both ends. Null is treated as empty."""
    return btrim(coalesce(line, lit("")), lit(TRIM_CHARS))


def split_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF. A trailing line break does not add an empty line."""
    last_line_is_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    # Two literal replacements are several times faster than splitting on a regular expression.
    newline = lit("\n")
    lines = split(
        replace(replace(text, lit("\r\n"), newline), lit("\r"), newline), "\n"
    )
    return F.slice(lines, 1, array_size(lines) - last_line_is_empty.cast("int"))


def concat_lines(lines: Column) -> Column:
    """Concatenate an array of lines, trimming each one and appending a space to it."""
    return array_join(
        transform(lines, lambda line: concat(trim_line(line), lit(" "))), ""
    )


def split_on_sentence_marks(text: Column) -> Column:
    """Split text on sentence marks, keeping blank segments, so n marks yield n + 1 segments."""
    return split(text, f"[{SENTENCE_MARKS}]")


def count_sentence_marks(text: Column) -> Column:
    """Count the sentence marks in the text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[{SENTENCE_MARKS}]")))


def has_words(text: Column) -> Column:
    """Return whether the text contains any character other than a space."""
    return trim(text) != ""


def words(sentence: Column) -> Column:
    """Split a sentence on spaces, dropping empty strings."""
    return array_remove(split(sentence, WORD_SEPARATOR), "")
