"""Tests for GRU gradients and language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from feedloom.llm import jobs
from feedloom.llm.gru import PADDING, ByteGRU
from feedloom.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    make_documents,
    apply_and_assert_passthrough,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, run_sql, values

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ("abc", "bcd", "cda", "dab"), "down": ("cba", "dcb", "adc", "bad")}


def make_examples(spark):
    langs = [*SYLLABLES] * 20
    texts = [
        generate_text(seed, 40, SYLLABLES[lang]) for seed, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, "up"),
        ("", "up"),
        ("123", "digits"),
        ("abc", None),
        ("abc", "und"),
    ]
    docs = make_documents(spark, *zip(*zip(texts, langs), *edge_cases))
    return with_conflicting_columns(docs.union(docs.filter("doc_id = 0")))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_examples(spark), window=32, steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(
        *(array.astype(float) for array in ByteGRU.untrained(3, 2, rng).weights)
    )
    windows = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = PADDING

    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_predictions_use_bidirectional_context():
    network = ByteGRU.untrained(4, 2, np.random.default_rng(0))
    middle_probs = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)[
        1, 0
    ]
    assert len(set(middle_probs)) == 3


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    up, down = (generate_text(99, 2000, syllables) for syllables in SYLLABLES.values())
    predictions = identify_languages(
        make_documents(spark, [up, down, f"{up} {down} {down} {down}"]), model
    )
    rows = values(predictions, "doc_id", "lang_pred", "score")
    assert model.languages == ("down", "up")
    assert [lang for _, lang, _ in rows] == ["up", "down", "down"]
    assert [score for *_, score in rows] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_texts_without_letters_are_undetermined(spark, model):
    for row in apply_and_assert_passthrough(
        spark, lambda docs: identify_languages(docs, model)
    ):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_model_is_independent_of_input_partitioning(spark):
    docs = make_examples(spark)
    original_model, repartitioned_model = (
        fit_language_model(df, max_examples=12, steps=2)
        for df in (docs, docs.repartition(5))
    )
    assert all(
        map(
            np.array_equal,
            original_model.network.weights,
            repartitioned_model.network.weights,
        )
    )


@pytest.mark.parametrize("texts", [[], ["no label here"]])
def test_all_texts_are_undetermined_without_training_labels(spark, texts):
    predictions = identify_languages(
        make_documents(spark, ["word"]),
        fit_language_model(make_documents(spark, texts)),
    )
    assert values(predictions, "lang_pred", "score") == [("und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    langs = dict(
        zip(
            *run_sql(sample_dir, "SELECT doc_id, lang FROM documents")
            .to_pydict()
            .values()
        )
    )
    rows = collect_dicts(jobs.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(langs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
