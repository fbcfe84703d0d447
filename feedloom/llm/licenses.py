"""Detect license statements with ordered signature rules, using only DataFrame functions.

A single pass extracts a text's keywords, and only the rules for those keywords are evaluated. Many
keywords are common words, so a rule is also skipped if the text lacks its required literals.
Overlapping detections are resolved by priority, so that "Lesser General Public License, version 3"
is not also reported as the GPL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_union,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from feedloom.llm.relational import nested_literal, with_struct_fields
from feedloom.llm.spans import find_all, indexes, let, array_or_empty, doubling_strides

# Phrases that are always matched and labelled, regardless of the rule results.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_BASE_PRIORITY = 2

# Listed individually: Java regex uses a lookup table for single characters but tests ranges in turn.
_ASCII_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_ASCII_SEPARATORS}]+"
_RULES_SCHEMA = (
    "array<struct<label: string, priority: int, keyword: string, regex: string, "
    "literals: array<array<string>>, order: int>>"
)
_INNERMOST_CLASS_OR_GROUP = re.compile(r"\[[^\[\]]*\]|\([^()\[\]]*\)")


@dataclass(frozen=True)
class LicenseRule:
    """A license signature. See `license_rules.txt` for the fields and the `pattern` syntax."""

    label: str
    priority: int
    keyword: str
    pattern: str

    @property
    def regex(self) -> str:
        """The pattern as a plain regular expression."""
        expanded = self.pattern.replace("~", "(?: (?:version|ver|v))?(?: )?")
        return f"(?i)(?<![a-z0-9])(?:{expanded.replace(' ', '[^a-z0-9]+')})(?![a-z0-9])"

    @property
    def literals(self) -> list[list[str]]:
        """The lowercase literal substrings required by each top-level branch of the pattern.

        Groups, character classes and optional letters are excluded. Escapes, flags and unmatched
        brackets can change a letter's meaning, so patterns with them have no required literals.
        """
        stripped = self.pattern
        while _INNERMOST_CLASS_OR_GROUP.search(stripped):
            stripped = _INNERMOST_CLASS_OR_GROUP.sub(" ", stripped)
        if "\\" in self.pattern or "(?" in self.pattern or set(stripped) & set("()[]"):
            return [[]]
        return [
            [literal.lower() for literal in re.findall(r"[A-Za-z]+(?![?*{])", branch)]
            for branch in stripped.split("|")
        ]


def read_rules(
    path: str | Path = Path(__file__).with_name("license_rules.txt"),
) -> list[LicenseRule]:
    """Read license rules in file order. Defaults to the rules bundled with the library."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    fields = (
        line.split(maxsplit=3) for line in lines if line.strip() and line[0] != "#"
    )
    return [
        LicenseRule(label, int(priority), keyword, pattern)
        for label, priority, keyword, pattern in fields
    ]


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan each text for license statements and add the following columns.

    - `detections`: `start`, `end`, `label` and `priority` of the unsuppressed matches of `rules`. A
      match is suppressed by an overlapping match of higher priority, or by one of equal priority
      that contains it. If both span and priority are equal, the earlier rule takes precedence.
    - `n_words` and `places`: the starting `word` offset and `label` of each match of the lowercase
      `phrases`. Words are split on non-alphanumeric ASCII characters.
    - `labels`: the sorted, distinct labels from `detections` and `places`.
    - `score`: `1 - 0.5 ** priority` for the highest priority found, or 0 if nothing matches.

    Null or empty text has no words or labels, and long text is never truncated. Duplicate rows are
    scanned independently, and empty input returns no rows. Other columns pass through unchanged,
    including nulls.
    """
    text, rules = coalesce("text", lit("")), read_rules() if rules is None else rules

    def scan(lower_text: Column) -> Column:
        return struct(
            (size(split(text, _WORD)) - 1).cast("bigint").alias("n_words"),
            _find_phrase_matches(text, lower_text, phrases).alias("places"),
            let(
                _find_rule_matches(text, lower_text, rules), _drop_suppressed_matches
            ).alias("detections"),
        )

    def add_labels_and_score(result: Column) -> Column:
        phrase_matches = result["places"]
        detections = result["detections"]
        labels = sort_array(array_union(phrase_matches["label"], detections["label"]))
        max_priority = greatest(
            array_max(detections["priority"]),
            when(size(phrase_matches) > 0, _BASE_PRIORITY).otherwise(0),
        )
        return result.withField("labels", labels).withField(
            "score", 1 - F.pow(0.5, max_priority)
        )

    return with_struct_fields(docs, let(let(lower(text), scan), add_labels_and_score))


def _find_phrase_matches(
    text: Column, lower_text: Column, phrases: Mapping[str, str]
) -> Column:
    def find_phrase(words: Column, phrase: str) -> Column:
        def matches_at(idx: Column) -> Column:
            parts = enumerate(phrase.split())
            return reduce(
                and_, (get(words, idx + offset) == part for offset, part in parts)
            )

        starts = F.filter(indexes(words), matches_at)
        label = lit(phrases[phrase]).alias("label")
        return transform(
            starts, lambda idx: struct(idx.cast("bigint").alias("word"), label)
        )

    def may_contain(phrase: str) -> Column:
        parts = phrase.split()
        phrase_regex = f"[{_ASCII_SEPARATORS}]+".join(parts)
        return lower_text.contains(max(parts, key=len)) & lower_text.rlike(phrase_regex)

    is_candidate = reduce(or_, map(may_contain, phrases))
    ascii_lower_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    matches = let(
        regexp_extract_all(ascii_lower_text, lit(_WORD), 0),
        lambda words: sort_array(
            concat(*(find_phrase(words, phrase) for phrase in phrases))
        ),
    )
    return array_or_empty(is_candidate, matches)


def _find_rule_matches(
    text: Column, lower_text: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return all matches of the rules whose keyword appears in the text, sorted by `start`."""
    records = [
        {**vars(rule), "regex": rule.regex, "literals": rule.literals, "order": idx}
        for idx, rule in enumerate(rules)
    ]
    all_rules = nested_literal(records, _RULES_SCHEMA)
    keywords = nested_literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def apply_rule(rule: Column) -> Column:
        return transform(
            find_all(text, rule["regex"]),
            lambda match: struct(
                *(match[name].alias(name) for name in ("start", "end")),
                *(rule[name].alias(name) for name in ("label", "priority", "order")),
            ),
        )

    def may_match(rule: Column) -> Column:
        return exists(
            rule["literals"], lambda branch: forall(branch, lower_text.contains)
        )

    def apply_candidate_rules(hits: Column) -> Column:
        keyword_rules = F.filter(
            all_rules, lambda rule: array_contains(hits, rule["keyword"])
        )
        candidates = F.filter(keyword_rules, may_match)
        return array_or_empty(
            size(hits) > 0, sort_array(flatten(transform(candidates, apply_rule)))
        )

    return let(
        array_intersect(split(lower_text, "[^a-z]+"), keywords), apply_candidate_rules
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Drop suppressed matches, comparing each match only with its neighbours.

    Matches are sorted by start, so one that overlaps its k-th successor overlaps all in between.
    The smallest stride with no overlaps therefore bounds the search radius.
    """

    def has_no_overlaps(stride: Column) -> Column:
        def overlaps(idx: Column) -> Column:
            successor = get(matches, idx + stride)
            return successor.isNotNull() & (successor["start"] < matches[idx]["end"])

        return ~exists(indexes(matches), overlaps)

    def suppress_within(radius: Column) -> Column:
        def is_unsuppressed(match: Column, idx: Column) -> Column:
            neighbours = F.slice(
                matches, greatest(idx - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(neighbours, lambda other: _suppresses(other, match))

        return transform(
            F.filter(matches, is_unsuppressed), lambda match: match.dropFields("order")
        )

    return let(
        array_min(F.filter(doubling_strides(matches), has_no_overlaps)), suppress_within
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    return when(other["priority"] > match["priority"], overlaps).otherwise(
        (other["priority"] == match["priority"])
        & contains
        & (is_longer | (other["order"] < match["order"]))
    )
