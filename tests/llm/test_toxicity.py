"""CRF forward-backward and toxicity scoring on held-out texts. The insults are made-up words."""

import math
import random
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, strategies

from feedloom.llm import jobs
from feedloom.llm.crf import fit_tagger, compute_marginals
from feedloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_documents,
    apply_and_assert_passthrough,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, run_sql, values

INSULTS = ("grumblefish", "Grumbleworm", "snarkwit")
LABEL_SCHEMA = (
    "doc_id bigint, toxic int, marks array<struct<start: bigint, end: bigint>>"
)


def make_labels(spark, labels):
    return make_df(
        spark,
        [{"doc_id": n, "toxic": label} for n, label in enumerate(labels)],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(n, 20)} {' '.join(rng.choices(INSULTS, k=2 * (n % 2)))} {generate_text(n + 500, 20)}"
        for n in range(200)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", "unlabelled"])
    )
    labels = with_conflicting_columns(
        make_labels(spark, [0, 1] * 100 + [0, 0, None, 1])
    )
    return fit_toxicity_model(docs.union(docs.limit(3)), labels.union(labels.limit(3)))


@given(
    strategies.lists(
        strategies.sampled_from([0, 1e-9, 0.3, 1, 7, 1e9]), min_size=1, max_size=9
    ),
    strategies.floats(-4, 4),
)
def test_marginals_match_brute_force_enumeration(odds, coupling):
    tags = np.array(list(product([0, 1], repeat=len(odds))))
    pairs = tags[:, :-1] * tags[:, 1:]
    weights = np.where(tags, odds, 1).prod(axis=1) * np.exp(
        coupling * pairs.sum(axis=1)
    )
    unary, pairwise = compute_marginals(np.array(odds, float), coupling)
    assert unary == pytest.approx(weights @ tags / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_tagger_uses_context_for_ambiguous_words():
    sequences = [
        [("a", False), ("total", True), ("snarkwit", True)],
        [("a", False), ("total", False)],
    ]
    tagger = fit_tagger(sequences * 50, steps=200)
    toxic_context_prob, neutral_context_prob = (
        compute_marginals(
            np.array([tagger.odds(word) for word in words]), tagger.coupling
        )[0][0]
        for words in (["total", "snarkwit"], ["total", "a"])
    )
    assert neutral_context_prob < 0.1 < 0.9 < toxic_context_prob


def test_toxic_words_produce_spans_and_increase_score(spark, model):
    texts = [
        f"😀 “İ” {generate_text(900, 30)}, GRUMBLEFISH snarkwit! ta grumblebeast",
        generate_text(901, 30),
        f"{generate_text(902, 60_000)} snarkwit",
    ]
    rows = sorted(
        collect_dicts(score_toxicity(make_documents(spark, texts), model)),
        key=lambda row: row["doc_id"],
    )
    span_texts = [
        [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        for row in rows
    ]
    assert span_texts == [["GRUMBLEFISH snarkwit", "grumblebeast"], [], ["snarkwit"]]
    assert rows[1]["score"] < 0.1 < 0.9 < rows[0]["score"]


def test_edge_case_texts_score_low_and_have_no_spans(spark, model):
    for row in apply_and_assert_passthrough(
        spark, lambda docs: score_toxicity(docs, model)
    ):
        assert 0 <= row["score"] < 0.1
        assert row["spans"] == []


def test_learns_rare_toxic_word_from_span_annotations(spark):
    docs = make_documents(spark, ["you snarkwit there", "you friend there"])
    labels = [
        {"doc_id": 0, "toxic": 1, "marks": [{"start": 4, "end": 12}]},
        {"doc_id": 1, "toxic": 0},
    ]
    model = fit_toxicity_model(
        docs, make_df(spark, labels, LABEL_SCHEMA), spans_column="marks"
    )
    assert values(score_toxicity(docs, model), "doc_id", "spans") == [
        (0, labels[0]["marks"]),
        (1, []),
    ]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["a", "b"], [0, 0]), (["a", "b"], [1, None]), ([None, ""], [0, 1])],
)
def test_scores_are_zero_for_empty_or_single_class_training_data(spark, texts, labels):
    model = fit_toxicity_model(make_documents(spark, texts), make_labels(spark, labels))
    assert values(score_toxicity(make_documents(spark, ["a"]), model), "score") == [0]


def test_job_classifies_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(
        zip(*run_sql(data_dir, "SELECT doc_id, toxic FROM labels").to_pydict().values())
    )
    rows = collect_dicts(jobs.document_toxicity(spark, data_dir))
    assert len(rows) == run_sql(data_dir, "SELECT doc_id FROM documents").num_rows
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) and math.isfinite(row["score"])
        for row in rows
    )
    non_toxic_preds, toxic_preds = (
        [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(non_toxic_preds) < 0.01
    assert np.mean(toxic_preds) > 0.85
