"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, each sentence is normalised and mapped to the IDs of the known
licence sentences it contains, and ordered rules are matched against the resulting ID sequence.
The scan is a single projection of built-in functions, with no Python UDFs and no shuffle.
"""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tokenloom.llm.frames import temp_column_name, text_or_empty, with_struct_fields
from tokenloom.llm.license_rules import STANDARD_RULES, RuleSet
from tokenloom.settings import require_at_least

NO_LICENSE = "none"

_UNKNOWN_SENTENCE_ID = "_"
# End punctuation before whitespace (except in "v. 2.0"), or a line with at most comment markers.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*+\n"
# A line such as "License: GPL-3.0" is a separate sentence, regardless of the surrounding text.
_LICENSE_TAG_PATTERN = r"(?m)^[^a-z0-9\r\n]*+(?:spdx-)?licen[cs]e(?:s|-identifier)?[\"']?[ \t]*+[:=].*\w.*+"


def scan_licenses(
    documents: DataFrame, rule_set: RuleSet = STANDARD_RULES, max_gap: int = 3
) -> DataFrame:
    """Add ``license``, ``category``, ``licenses`` and ``sentence_ids`` to each row.

    ``sentence_ids`` lists the known sentences in text order. ``licenses`` lists the distinct
    matches in rule order, and ``license`` and ``category`` describe the first. Up to ``max_gap``
    unknown sentences are allowed between consecutive sentences of a rule.

    If nothing matches, as for null and empty texts, ``license`` and ``category`` are ``none`` and
    ``licenses`` is empty. Texts are never truncated. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the same names as the results are overwritten.
    """
    require_at_least(0, max_gap=max_gap)
    # Give each step its own column so it is evaluated once, however often it is referenced.
    lower_text_col = temp_column_name()
    sentence_ids_col = temp_column_name()
    rule_indices_col = temp_column_name()
    scanned_df = (
        documents.withColumn(lower_text_col, lower(text_or_empty()))
        .withColumn(
            sentence_ids_col, _sentence_id_sequence(col(lower_text_col), rule_set)
        )
        .withColumn(
            rule_indices_col,
            _matching_rule_indices(col(sentence_ids_col), rule_set, max_gap),
        )
    )
    license_names = lit([rule.license for rule in rule_set.rules])
    categories = lit([rule.category for rule in rule_set.rules])
    first_rule_index = get(rule_indices_col, 0)
    matched_licenses = transform(
        rule_indices_col, lambda rule_index: get(license_names, rule_index)
    )
    result_struct = struct(
        coalesce(get(license_names, first_rule_index), lit(NO_LICENSE)).alias(
            "license"
        ),
        coalesce(get(categories, first_rule_index), lit(NO_LICENSE)).alias("category"),
        array_distinct(matched_licenses).alias("licenses"),
        array_remove(sentence_ids_col, _UNKNOWN_SENTENCE_ID).alias("sentence_ids"),
    )
    return with_struct_fields(scanned_df, result_struct).drop(
        lower_text_col, sentence_ids_col, rule_indices_col
    )


def _sentence_id_sequence(lower_text: Column, rule_set: RuleSet) -> Column:
    """Map a text to its sentence IDs.

    A keyword prefilter skips pattern matching for most texts and sentences.
    """
    statement_patterns = [*filter(None, [rule_set.grant]), *rule_set.sentences.values()]
    patterns_by_id = rule_set.sentences | rule_set.names

    def extract_phrases(text: Column, patterns: Iterable[str]) -> Column:
        return regexp_extract_all(text, lit(rf"\b(?:{'|'.join(patterns)})\b"), 0)

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, map(text.contains, rule_set.cues))

    def phrase_to_id(phrase: Column) -> Column:
        cases = (
            when(phrase.rlike(f"^(?:{pattern})$"), sentence_id)
            for sentence_id, pattern in patterns_by_id.items()
        )
        return coalesce(*cases)

    def sentence_to_ids(sentence: Column) -> Column:
        expanded = regexp_replace(sentence, r"(?<=[0-9])\+", " or later ")
        normalised = trim(regexp_replace(expanded, "[^a-z0-9]+", " "))
        statements = extract_phrases(
            replace(normalised, lit("licenc"), lit("licens")), statement_patterns
        )
        # Expand each grant into its licence names. Any other statement simply matches itself.
        phrases = transform(
            statements,
            lambda statement: extract_phrases(statement, patterns_by_id.values()),
        )
        ids = transform(flatten(phrases), phrase_to_id)
        return when(has_keyword(sentence), ids)

    def default_to_unknown(ids: Column) -> Column:
        return when(size(ids) > 0, ids).otherwise(lit([_UNKNOWN_SENTENCE_ID]))

    sentences = split(
        regexp_replace(lower_text, _LICENSE_TAG_PATTERN, "\n\n$0\n\n"),
        _SENTENCE_END_PATTERN,
    )
    ids_per_sentence = transform(
        transform(sentences, sentence_to_ids), default_to_unknown
    )
    return when(has_keyword(lower_text), flatten(ids_per_sentence)).otherwise(array())


def _matching_rule_indices(
    sentence_ids: Column, rule_set: RuleSet, max_gap: int
) -> Column:
    """Return the sorted indices of the matching rules.

    Each rule replaces the sentence IDs it matches with its index, so later rules cannot reuse them.
    """
    rewritten = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    for rule_index, rule in enumerate(rule_set.rules):
        rule_pattern = f"(?: {_UNKNOWN_SENTENCE_ID}){{0,{max_gap}}} ".join(
            map(re.escape, rule.sentences)
        )
        rewritten = regexp_replace(
            rewritten, f" {rule_pattern}(?= )", f" #{rule_index}"
        )
    rule_indices = regexp_extract_all(rewritten, lit(r" #(\d+)")).cast("array<int>")
    has_known_sentence = size(array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID)) > 0
    return when(has_known_sentence, sort_array(array_distinct(rule_indices))).otherwise(
        array()
    )
