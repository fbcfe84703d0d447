"""Tests for license rule matching and overlap suppression against a brute-force reference."""

import random
import re
import string

import pytest

from feedloom.llm import jobs
from feedloom.llm.licenses import BASE_PHRASES, LicenseRule, read_rules, scan_licenses
from tests.llm.support import (
    make_documents,
    apply_and_assert_passthrough,
    without_python,
)
from tests.support import collect_dicts, physical_plan, run_sql, values

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NOTICES = {
    "Released under the “MIT License”.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public\nLicense, version 3": ["lgpl-3.0"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Photo: CC BY-NC-SA 4.0; code: BSD 3-Clause": ["cc-by-nc-sa-4.0", "bsd-3-clause"],
    "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0-1.0"],
    "Copyright (c) 2020. Tous droits réservés.": ["copyright", "reserved"],
    "They submit licenses to the apache helicopter museum at MIT.": [],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def places_in(text):
    words = tokenize(text)
    return [
        {"word": index, "label": label}
        for index, word in enumerate(words)
        for phrase, label in BASE_PHRASES.items()
        if phrase.startswith(word)
        and words[index : index + len(phrase.split())] == phrase.split()
    ]


def reference_detections(text, rules):
    matches = [
        (*match.span(), rule.label, rule.priority, order)
        for order, rule in enumerate(rules)
        for match in re.finditer(rule.regex, text, re.ASCII)
    ]

    def is_suppressed(start, end, _, priority, order):
        higher_priority = [
            (low, high)
            for low, high, _, other_priority, _ in matches
            if other_priority > priority
        ]
        same_priority = [
            (low, -high, other_order)
            for low, high, _, other_priority, other_order in matches
            if other_priority == priority
        ]
        covering = [
            other for other in same_priority if other[0] <= start and end <= -other[1]
        ]
        is_overlapped = any(low < end and start < high for low, high in higher_priority)
        return is_overlapped or min(covering) != (start, -end, order)

    return sorted(match[:4] for match in matches if not is_suppressed(*match))


def split_alternatives(pattern):
    """Return a pattern's top-level alternatives with optional groups removed."""
    required = re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", " ", pattern)
    return re.split(r"\|(?![^()]*\))", required)


def test_loads_hundreds_of_unique_rules_that_require_their_keyword():
    rules = read_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 250
    for rule in rules:
        assert not re.search(rule.regex, "")
        for branch in split_alternatives(rule.pattern):
            assert rule.keyword in re.findall(
                "[a-z]+", re.sub(r"\([^()]*\)", " ", branch)
            ), rule


def test_most_specific_rule_determines_label(spark):
    scanned_df = scan_licenses(make_documents(spark, NOTICES))
    assert dict(values(scanned_df, "text", "detections.label")) == NOTICES


@pytest.mark.parametrize("own_rules", [False, True])
def test_prefiltering_and_suppression_match_brute_force(spark, own_rules):
    rng, rules = random.Random(8), read_rules()
    fragments = [
        *NOTICES,
        *(rule.keyword for rule in rules),
        "license 2.0",
        "😀",
        "cc by",
    ]
    if own_rules:
        fragments = ["a", "b", "c"]
        phrases = [rng.choices(fragments, k=rng.randint(1, 4)) for _ in range(25)]
        rules = [
            LicenseRule(f"r{n}", rng.randint(1, 3), phrase[0], " ".join(phrase))
            for n, phrase in enumerate(phrases)
        ]
    texts = [
        " ".join(fragments),
        *(" ".join(rng.choices(fragments, k=40)) for _ in range(20)),
    ]
    for row in collect_dicts(scan_licenses(make_documents(spark, texts), rules)):
        assert [
            tuple(detection.values()) for detection in row["detections"]
        ] == reference_detections(row["text"], rules)


def test_skips_rule_when_text_has_keyword_but_lacks_other_literals(spark):
    invalid_regex_rule = LicenseRule("broken", 2, "only", "research only 0{2,1}")
    scanned_df = scan_licenses(
        make_documents(spark, ["the only one"]), [invalid_regex_rule]
    )
    assert values(scanned_df, "labels") == [[]]


@pytest.mark.parametrize(
    ("pattern", "text", "literals"),
    [
        ("Key licen[cs]es?", "KEY LICENCE", [["key", "licen", "e"]]),
        ("key one|two key", "two key", [["key", "one"], ["two", "key"]]),
        (
            "(the (old|new) )?key~2 ab*c{0,2}d+e",
            "key v2 adde",
            [["key", "a", "d", "e"]],
        ),
        ("key[|(]or[)]", "key(or)", [["key", "or"]]),
        ("key[^]x]", "key!", [[]]),
        (r"key\sone", "key one", [[]]),
        ("(?u)key as", "key a\N{LATIN SMALL LETTER LONG S}", [[]]),
    ],
)
def test_rule_requires_only_literals_present_in_every_match(
    spark, pattern, text, literals
):
    rule = LicenseRule("found", 2, "key", pattern)
    assert values(scan_licenses(make_documents(spark, [text]), [rule]), "labels") == [
        ["found"]
    ]
    assert rule.literals == literals


def test_lowercases_text_once(spark):
    assert (
        physical_plan(scan_licenses(make_documents(spark, NOTICES))).count("lower(")
        == 1
    )


def test_splits_words_on_ascii_separators_only(spark):
    texts = [
        text
        for char in map(chr, range(300))
        for text in (char, f"{char}a{char}{char}b")
    ]
    for row in collect_dicts(scan_licenses(make_documents(spark, texts))):
        assert row["n_words"] == len(tokenize(row["text"]))


def test_scans_duplicate_rows_and_rows_missing_id_or_text(spark):
    docs = make_documents(
        spark, ["MIT license"] * 3 + [None, ""], ids=[None, 1, 1, 2, 3]
    )
    assert values(scan_licenses(docs), "doc_id", "n_words", "labels") == [
        (None, 2, ["mit"]),
        (1, 2, ["mit"]),
        (1, 2, ["mit"]),
        (2, 0, []),
        (3, 0, []),
    ]


def test_base_phrases_use_ascii_word_boundaries_and_are_never_suppressed(spark):
    texts = [
        "CC_BY cc cc-by ALL\x00RIGHTS...reserved",
        "“cc by” écc by acc by cc\N{NO-BREAK SPACE}by general public lİcense",
        "Lesser General Public License",
        "All rights reserved. MIT License. " * 3000,
    ]
    rows = sorted(
        collect_dicts(scan_licenses(make_documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    assert [row["places"] for row in rows] == list(map(places_in, texts))
    assert [len(row["places"]) for row in rows] == [3, 0, 1, 3000]
    assert [row["labels"] for row in rows[1:]] == [
        [],
        ["gpl", "lgpl"],
        ["mit", "reserved"],
    ]
    assert [row["score"] for row in rows] == [0.75, 0, 0.875, 0.75]


def test_edge_case_texts_have_word_counts_but_no_labels(spark):
    for row in apply_and_assert_passthrough(spark, scan_licenses):
        assert row["n_words"] == len(tokenize(row["text"]))
        assert (row["places"], row["detections"], row["labels"], row["score"]) == (
            [],
            [],
            [],
            0,
        )


def test_job_summarises_every_document_without_python_udfs(spark, sample_dir):
    with without_python() as dfs:
        dfs.append(jobs.document_licenses(spark, sample_dir))
    rows = {row.pop("doc_id"): row for row in collect_dicts(dfs[-1])}
    for doc in run_sql(sample_dir, "FROM documents").to_pylist():
        row, matches = rows.pop(doc["doc_id"]), places_in(doc["text"])
        starts = [match["word"] for match in matches]
        labels = {match["label"] for match in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        expected = [
            len(tokenize(doc["text"])),
            len(starts),
            first,
            last,
            ",".join(sorted(labels)),
        ]
        assert list(row.values())[:5] == expected
        assert labels <= set(row["labels"].split(","))
    assert not rows
