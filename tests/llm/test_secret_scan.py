"""Secret patterns, Markov models and redaction. All credentials here are fake test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col, size

from feedloom.llm import jobs
from feedloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    fit_markov_models,
    redact_secrets,
    samples_from_corpus,
)
from tests.llm.support import (
    make_documents,
    apply_and_assert_passthrough,
    make_edge_case_documents,
    generate_text,
    without_python,
)
from tests.support import collect_dicts, make_df, run_sql, values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = ((ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
SAMPLE_SCHEMA = "token string, is_random boolean"


def find_pattern_spans(text, whole_matches=False):
    spans = sorted(
        (match.start(0 if whole_matches else group), rank, match.end(group))
        for rank, (pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(PATTERN_KINDS[rank], start, end) for start, rank, end in spans]


@pytest.fixture(scope="module")
def models(spark):
    corpus = make_documents(spark, [generate_text(seed, 30) for seed in range(200)])
    return fit_markov_models(samples_from_corpus(corpus))


def test_patterns_match_leftmost_with_code_point_offsets(spark, models):
    rng = random.Random(4)
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "to\N{KELVIN SIGN}en",
            "ſecret",
            "token:",
        ),
        *("=", ": ", '"', "'", " "),
        *("\n", "😀", "é", "AKIA", "ABCDEFGH", "0123456789ab", "0123456789a", "x.y"),
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += ["token:token: abcdefg", "token=abcdef é " * 5000]
    seen_kinds = set()
    for row in collect_dicts(find_secrets(make_documents(spark, texts), models)):
        actual = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ]
        assert actual == find_pattern_spans(row["text"])
        seen_kinds |= {kind for kind, *_ in actual}
    assert seen_kinds == set(PATTERN_KINDS)


def test_distinguishes_held_out_random_strings_from_identifiers(spark, models):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ] * 100
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    phrases = [generate_text(seed, 7) for seed in range(1000, 1100)]
    styles = ((str.title, ""), (str.upper, "_"), (str.lower, "/"))
    identifiers = [
        case_fn(phrase).replace(" ", sep)
        for phrase in phrases
        for case_fn, sep in styles
    ]
    scanned_df = find_secrets(
        make_documents(spark, [*keys, *identifiers, "-" * 80, "4000123412341234"]),
        models,
    )
    flagged_ids = values(scanned_df.filter(size("secrets") > 0), "doc_id")
    assert len(flagged_ids) >= 0.98 * len(keys)
    assert max(flagged_ids) < len(keys)


def test_evidence_score_reflects_training_labels(spark):
    labelled = [
        ("abababab", True),
        ("aaaa é bbbb", False),
        (None, True),
        ("", False),
        ("ba", None),
    ]
    samples_df = make_df(
        spark,
        [{"token": t, "is_random": label} for t, label in labelled] * 20,
        SAMPLE_SCHEMA,
    )
    tokens_df = make_documents(spark, ["aaabbb", "a", "bababa"])
    evidence = values(
        tokens_df,
        "doc_id",
        fit_markov_models(samples_df).evidence(col("text")).alias("bits"),
    )
    assert evidence[0][1] < evidence[1][1] == 0 < evidence[2][1]
    assert not any(fit_markov_models(samples_df.filter("is_random")).pair_bits)


def test_fit_and_scan_handle_empty_and_edge_case_corpora(spark):
    assert not any(
        fit_markov_models(samples_from_corpus(make_documents(spark, []))).pair_bits
    )
    fitted_models = fit_markov_models(
        samples_from_corpus(make_edge_case_documents(spark))
    )
    assert not any(
        row["secrets"]
        for row in apply_and_assert_passthrough(
            spark, lambda docs: find_secrets(docs, fitted_models)
        )
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, models):
    hex_digits = "0123456789abcdef" * 2
    expected = {
        f'😀 token = "x.{hex_digits}.y" end': '😀 token = "[REDACTED]" end',
        f"{hex_digits} and AKIA{'Z' * 16}": "[REDACTED] and [REDACTED]",
        hex_digits: "[REDACTED]",
        "token = short": "token = short",
        None: None,
    }
    redacted_df = redact_secrets(find_secrets(make_documents(spark, expected), models))
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected.values()))
    assert not any(
        values(
            find_secrets(make_documents(spark, expected.values()), models), "secrets"
        )
    )


def test_job_hashes_spans_without_python_udfs_and_flags_no_prose(spark, sample_dir):
    with without_python() as dfs:
        dfs.append(jobs.document_secrets(spark, sample_dir))
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(dfs[-1])}
    for doc in run_sql(sample_dir, "FROM documents").to_pylist():
        row, spans = rows_by_id.pop(doc["doc_id"]), find_pattern_spans(
            doc["text"], whole_matches=True
        )
        expected_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind) for kind in PATTERN_KINDS
        )
        assert re.sub(r",random:\d+:\d+", "", row["spans"]) == expected_spans
    assert not rows_by_id


def test_job_reports_assignment_span_from_name_start_to_value_end(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        "token=abcdef": "assign:0:12",
        "😀 my_API_KEY' : 'uvw.xyz', passwd:123456": "assign:5:24,assign:27:40",
        f'secret = "{"0" * 24}"': "assign:0:34,hex:10:34",
        f"token:AKIA{'Z' * 16}": "assign:0:26,access:6:26",
        f"{'0' * 23}apikey=uvwxyz": "hex:0:24,assign:23:36",
        "password = short": "",
        "token:token: abcdefg": "",
        "": "",
        None: "",
    }
    make_documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_dicts(jobs.document_secrets(spark, str(tmp_path)).orderBy("doc_id"))
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert re.sub(r",random:\d+:\d+", "", row["spans"]) == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind) for kind in PATTERN_KINDS
        )
