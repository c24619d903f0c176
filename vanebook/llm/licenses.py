"""License detection by sentence matching, based on German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). Uses only built-in functions and requires no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    flatten,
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

from vanebook.llm.frames import evaluate_once, with_struct_fields
from vanebook.llm.license_rules import (
    CATEGORIES,
    CLAUSE_WORDS,
    KEYWORDS,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
    Rule,
)

# Notices are often hard-wrapped, so a newline ends a sentence only if a blank line or a "License:" field follows.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?i:v|ver)\.)[^\w\s]{0,4}\s|\n(?=[^\w\n]*+(?:\n|(?i:licen[cs]e:)))"
)
_TAG_LINE_PATTERN = r"(?im)((?:spdx-license-identifier|^licen[cs]e):.*)"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add the ``licenses`` detected in ``text``, the most restrictive one as ``license``, and its ``license_category``.

    ``license_sentences`` lists the matched sentence identifiers in order. A grant that matches no rule is ``Unknown``.
    Ties in strictness go to the license whose name sorts last. Texts without a notice, including null and empty ones,
    get no licenses and the category ``none``. Every row, including duplicates and long texts, is scanned in full within
    its partition, and empty input gives empty output. Only ``text`` is read, and the four output columns are
    overwritten if they already exist.
    """
    has_keyword = evaluate_once(
        lower("text"),
        lambda text: reduce(or_, (text.contains(keyword) for keyword in KEYWORDS)),
    )
    sentences = split(
        regexp_replace("text", _TAG_LINE_PATTERN, "$1\n"), _SENTENCE_END_PATTERN
    )
    sentence_ids = flatten(
        transform(transform(sentences, _normalise_sentence), _match_sentence_ids)
    )
    return with_struct_fields(
        documents,
        evaluate_once(
            when(has_keyword, sentence_ids).otherwise(array()), _resolve_licenses
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = trim(regexp_replace(lower(sentence), "[^a-z0-9]+", " "))
    return replace(normalised, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the identifiers matching a sentence. Several can match, e.g. when it offers a choice of licenses."""

    def matches(pattern: str) -> Column:
        return sentence.rlike(rf"\b(?:{pattern})\b")

    known_ids = array_compact(
        array(
            *(
                when(matches(pattern), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            )
        )
    )
    fallback_ids = when(
        matches(UNKNOWN_GRANT_PATTERN), array(lit("unknown_grant"))
    ).otherwise(array())
    has_legal_term = reduce(
        or_, (sentence.contains(word) for word in (*KEYWORDS, *CLAUSE_WORDS))
    )
    sentence_ids = evaluate_once(
        known_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )
    return when(has_legal_term, sentence_ids).otherwise(array())


def _resolve_licenses(identifiers: Column) -> Column:
    sequence = array_join(identifiers, " ")
    for rule_index, rule in enumerate(RULES):
        sequence = regexp_replace(sequence, rf"\b{rule.sentences}\b", f"#{rule_index}")
    rule_structs = array(*map(_rule_to_struct, RULES))
    matched_rules = transform(
        regexp_extract_all(sequence, lit(r"#(\d+)")),
        lambda index: rule_structs[index.cast("int")],
    )
    matched_rules = when(size(identifiers) > 0, matched_rules).otherwise(array())
    reserved_fallback = when(
        array_contains(identifiers, ALL_RIGHTS_RESERVED_RULE.sentences),
        array(_rule_to_struct(ALL_RIGHTS_RESERVED_RULE)),
    )

    def build_summary(matches: Column) -> Column:
        matches = when(size(matches) > 0, matches).otherwise(
            coalesce(reserved_fallback, matches)
        )
        return struct(
            array_max(matches)["license"].alias("license"),
            coalesce(array_max(matches)["category"], lit("none")).alias(
                "license_category"
            ),
            sort_array(array_distinct(matches["license"])).alias("licenses"),
            identifiers.alias("license_sentences"),
        )

    return evaluate_once(matched_rules, build_summary)


def _rule_to_struct(rule: Rule) -> Column:
    strictness = lit(CATEGORIES.index(rule.category)).alias("strictness")
    return struct(
        strictness,
        lit(rule.license).alias("license"),
        lit(rule.category).alias("category"),
    )
