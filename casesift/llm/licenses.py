"""Licence detection with ordered signature rules, using only built-in expressions and no shuffle.

Each text is tokenized once, and its words are intersected with the rule keywords, which rules out most texts. For the
rest, a rule's regex runs only on a context window around each occurrence of its keyword, so the cost scales with the
number of keyword occurrences rather than the text length times the number of rules.

Detections may overlap. A detection contained in a longer one is suppressed, since the longer one is more specific
("cc by nc" in "cc by nc sa"). Remaining overlaps are resolved in favour of the earlier rule.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_keys,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from casesift.llm.license_rules import RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of words on each side of a keyword that a rule can match against.
CONTEXT_WORDS = 16
DETECTIONS_SCHEMA = "array<struct<start:int, end:int, rule:int, label:string, confidence:double, suppressed:boolean>>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full `text` of each row and add `n_words`, `detections`, `licenses` and `confidence`.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are case-folded. A detection has
    zero-based `start` and exclusive `end` word offsets, its `rule` index, that rule's `label` and `confidence`, and a
    `suppressed` flag. `licenses` holds the sorted distinct labels of the unsuppressed detections, and `confidence`
    is their maximum confidence.

    A null or empty text has no words, no detections and confidence 0. Rows are scanned independently, including
    duplicates. Existing columns are preserved unless an output column of the same name replaces them.
    """
    rules_by_keyword = _rules_by_keyword(rules)

    def summarize(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection.suppressed)
        return struct(
            size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            array_sort(array_distinct(unsuppressed.label)).alias("licenses"),
            coalesce(array_max(unsuppressed.confidence), lit(0.0)).alias("confidence"),
        )

    def scan(words: Column) -> Column:
        return _eval_once(
            _detect_licenses(words, rules_by_keyword),
            lambda detections: summarize(words, detections),
        )

    scan_columns = inline(array(_eval_once(_tokenize(col("text")), scan)))
    return documents.drop("n_words", "detections", "licenses", "confidence").select(
        "*", scan_columns
    )


def extract_keywords(rule: Rule) -> list[str]:
    """Return the rule's keywords, at least one of which must appear in a text for the rule to match."""
    keyword_groups = re.findall(r"<([a-z0-9|]+)>", rule.pattern)
    if len(keyword_groups) != 1:
        raise ValueError(f"a rule needs exactly one <keyword>: {rule.pattern!r}")
    return keyword_groups[0].split("|")


def build_rule_regex(rule: Rule) -> str:
    """Build a whole-word regex for the rule that expects the keyword to be wrapped in angle brackets."""
    pattern = re.sub(r"<([a-z0-9|]+)>", r"<(?:\1)>", rule.pattern)
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    lookup = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in extract_keywords(rule):
            lookup[keyword].append(
                {
                    "number": rule_index,
                    "regex": build_rule_regex(rule),
                    **rule._asdict(),
                }
            )
    schema = "map<string, array<struct<number:int, regex:string, label:string, confidence:double>>>"
    return from_json(lit(json.dumps(lookup)), schema)


def _tokenize(text: Column) -> Column:
    # The Kelvin sign is the only character beyond A to Z that `lower` would turn into a plain ASCII letter.
    sanitized = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    lowercased = lower(coalesce(sanitized, lit("")))
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _detect_licenses(words: Column, rules_by_keyword: Column) -> Column:
    def detect_at_keywords(keywords: Column) -> Column:
        positions = array_compact(
            transform(words, lambda word, i: when(array_contains(keywords, word), i))
        )
        matches_by_position = transform(
            positions, lambda position: _matches_at(words, position, rules_by_keyword)
        )
        resolved = _suppress_overlaps(
            _suppress_overlaps(matches_by_position, _contains), _outranks
        )
        return when(size(keywords) > 0, sort_array(flatten(resolved))).otherwise(
            array().cast(DETECTIONS_SCHEMA)
        )

    return _eval_once(
        array_intersect(words, map_keys(rules_by_keyword)), detect_at_keywords
    )


def _matches_at(words: Column, position: Column, rules_by_keyword: Column) -> Column:
    """Return the detections for the rules whose keyword is the word at `position`."""
    before = F.slice(
        words,
        greatest(position - CONTEXT_WORDS, lit(0)) + 1,
        least(position, lit(CONTEXT_WORDS)),
    )
    tagged_keyword = concat(lit("<"), words[position], lit(">"))

    def build_detection(rule: Column, match: Column) -> Column:
        start = position - regexp_count(substring_index(match, "<", 1), lit(" "))
        end = start + regexp_count(match, lit(" ")) + 1
        return when(
            match != "",
            struct(start, end, rule.number, rule.label, rule.confidence, lit(False)),
        )

    def apply_rules(context: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            match = call_function("regexp_extract", context, rule.regex, lit(0))
            return _eval_once(match, lambda text: build_detection(rule, text))

        return array_compact(
            transform(rules_by_keyword[words[position]], match_rule)
        ).cast(DETECTIONS_SCHEMA)

    return _eval_once(
        concat_ws(
            " ", before, tagged_keyword, F.slice(words, position + 2, CONTEXT_WORDS)
        ),
        apply_rules,
    )


def _suppress_overlaps(
    matches_by_position: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Flag detections overridden by an unsuppressed one, comparing only those near enough to overlap."""

    def flag(groups: Column, group: Column, index: Column) -> Column:
        nearby = flatten(
            F.slice(
                groups,
                greatest(index - 2 * CONTEXT_WORDS, lit(0)) + 1,
                4 * CONTEXT_WORDS + 1,
            )
        )

        def is_suppressed(detection: Column) -> Column:
            return detection.suppressed | exists(
                nearby, lambda other: ~other.suppressed & suppresses(other, detection)
            )

        return transform(
            group,
            lambda detection: detection.withField(
                "suppressed", is_suppressed(detection)
            ),
        )

    return _eval_once(
        matches_by_position,
        lambda groups: transform(groups, lambda group, i: flag(groups, group, i)),
    )


def _contains(outer: Column, inner: Column) -> Column:
    return (
        (outer.start <= inner.start)
        & (inner.end <= outer.end)
        & (outer.end - outer.start > inner.end - inner.start)
    )


def _outranks(first: Column, second: Column) -> Column:
    has_priority = (first.rule < second.rule) | (first.rule == second.rule) & (
        first.start < second.start
    )
    return has_priority & (first.start < second.end) & (second.start < first.end)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]
