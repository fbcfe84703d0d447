"""Tests for saved models, endpoint scoring and model training."""

import math
import re
import string
import sys
import threading
from itertools import islice, product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedloom.plans.scoring import jobs
from feedloom.scoring.classifier import train_classifier
from feedloom.scoring.endpoint import (
    Endpoint,
    _EndpointClient,
    retry_failed,
    score_with_endpoint,
)
from feedloom.scoring.models import load_model, score_with_model
from feedloom.scoring.prices import PriceModel, train_price_model
from feedloom.scoring.refit import NotConvergedError, refit
from feedloom.scoring.terms import BIAS, TermModel, log_odds_by_model
from feedloom.sources.tables import SCHEMAS
from tests.support import collect_dicts, make_df, physical_plan, run_sql, values

PRICE_SCHEMA = "product_id string, currency string, price double"


def make_events(spark, payloads):
    rows = [
        {"event_id": i, "source": "web", "payload_json": p}
        for i, p in enumerate(payloads)
    ]
    return make_df(spark, rows, SCHEMAS["stored_events"])


def make_labels(spark, labels):
    rows = [{"event_id": i, "label": label} for i, label in enumerate(labels)]
    return make_df(spark, rows, SCHEMAS["event_labels"])


def make_models(spark, *weights):
    rows = [
        {"model_name": name, "term": term, "weight": weight}
        for name, term, weight in weights
    ]
    return make_df(spark, rows, SCHEMAS["model_terms"])


def newton_fit(features, labels):
    """Minimise the refit loss with Newton's method. Feature 0 is the unpenalised intercept."""
    ridge = np.diag([0.0] + [0.01] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = features.T * (probs * (1 - probs)) @ features / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


@pytest.mark.parametrize("form", ["weights", "pipeline"])
def test_saved_term_model_counts_each_ascii_token_once(spark, tmp_path, form):
    model = TermModel({BIAS: -1.0, "kit": 1.0, "it": 0.25, "n": 2.0})
    path = str(tmp_path / "m")
    if form == "weights":
        model.save(spark, path)
    else:
        model.as_pipeline().save(path)
    log_odds = {
        None: -1,
        "(bias)": -1,
        "KIT kit_Kit9": 0,
        "Kit": -0.75,
        "kits": -1,
        r"kit\n": 2,
    }
    scored_df = score_with_model(make_events(spark, log_odds), load_model(spark, path))
    assert scored_df.columns[-3:] == ["payload_json", "probability", "prediction"]
    for row in collect_dicts(scored_df):
        logit = log_odds[row["payload_json"]]
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-logit)))
        assert row["prediction"] == float(logit > 0)


def test_tokenizer_ignores_non_ascii_characters(spark):
    non_ascii = [
        chr(code)
        for code in range(128, sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000
    ]
    model = TermModel(
        {"": 1.0} | dict.fromkeys(string.ascii_lowercase, 1.0)
    ).as_pipeline()
    scored_df = score_with_model(make_events(spark, [" ".join(non_ascii)]), model)
    assert values(scored_df, "probability") == [0.5]


def test_scoring_with_large_vocabulary_keeps_query_plan_small(spark, tmp_path):
    terms = list(
        map("".join, islice(product(string.ascii_lowercase, repeat=5), 1_100_000))
    )
    weights = dict.fromkeys(terms, 0.25) | {terms[-1]: 2.0, BIAS: -1.0}
    TermModel(weights).save(spark, str(tmp_path / "model"))
    events_df = make_events(spark, [f"{terms[0]} {terms[-1]} unknown"])
    scored_df = score_with_model(events_df, load_model(spark, str(tmp_path / "model")))
    assert values(scored_df, "probability") == pytest.approx(
        [1 / (1 + math.exp(-1.25))]
    )
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < 10_000


def test_scoring_aggregates_one_row_per_known_term_plus_bias(spark):
    events_df = make_events(spark, ["one bad word among many unknown words"])
    models_df = make_models(spark, *product("ab", ["bad", BIAS], [1.0]))
    df_cls = type(events_df)
    with mock.patch.object(
        df_cls, "groupBy", autospec=True, side_effect=df_cls.groupBy
    ) as group_by:
        scored_df = log_odds_by_model(events_df, models_df, ["a", "b"])
    assert group_by.call_args.args[0].count() == 2
    assert values(scored_df, "log_odds.a", "log_odds.b") == [(2, 2)]


@pytest.mark.parametrize(
    ("hint", "join"), [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin")]
)
def test_edge_case_scores_match_across_join_strategies(spark, monkeypatch, hint, join):
    monkeypatch.setattr("feedloom.scoring.terms.hint_by_size", lambda df: df.hint(hint))
    payloads = [
        (None, "x"),
        (0, None),
        (1, ""),
        (2, "new void"),
        (3, "twice"),
        (4, "x y z"),
    ]
    rows = [
        {"event_id": n, "payload_json": text}
        for n, text in [*payloads, (5, "x"), (5, "x")]
    ]
    models_df = make_models(
        spark,
        *[("a", "x", 0.1), ("a", "y", 0.2), ("a", "z", -0.3), ("a", "void", None)],
        *[
            ("a", "twice", 2.0),
            ("a", "twice", 2.0),
            ("b", "twice", 3.0),
            ("b", BIAS, 1.0),
        ],
        *[("a", None, 9.0), (None, "x", 9.0), ("other", "x", 9.0)],
    )
    scored_df = log_odds_by_model(
        make_df(spark, rows, SCHEMAS["stored_events"]), models_df, ["a", "b"]
    )
    assert join in physical_plan(scored_df)
    assert values(scored_df, "event_id", "log_odds.a", "log_odds.b") == [
        (None, 0.1, 1),
        (0, 0, 1),
        (1, 0, 1),
        (2, 0, 1),
        (3, 4, 4),
        (4, -0.3 + 0.1 + 0.2, 1),
        (5, 0.2, 2),
    ]


@pytest.mark.parametrize(
    ("attempts", "replies"), [(1, [None, None, "C"]), (3, ["A", "B", "C"])]
)
def test_endpoint_recovers_from_initial_connection_failures(spark, attempts, replies):
    connection_errors = [ConnectionRefusedError(), ConnectionRefusedError()]

    def connect():
        if connection_errors:
            raise connection_errors.pop()
        return str.upper

    endpoint = Endpoint(connect, attempts=attempts, pause_seconds=0)
    scored_df = score_with_endpoint(make_events(spark, "abc").coalesce(1), endpoint)
    assert [row["prediction_raw"] for row in collect_dicts(scored_df)] == replies


def test_client_reconnects_after_reset_and_logs_failures_once(caplog):
    def raise_connection_reset(_):
        raise ConnectionResetError("hung up")

    connections = iter([raise_connection_reset] * 5 + [str.upper])
    with _EndpointClient(
        Endpoint(connections.__next__, attempts=2, pause_seconds=0)
    ) as client:
        assert list(map(client.ask, [b"a", b"b", b"c", b"d"])) == [
            None,
            None,
            b"C",
            b"D",
        ]
    (warning,) = caplog.records
    assert warning.levelname == "WARNING"
    assert warning.getMessage().startswith("2 scoring requests failed")


def test_failed_request_does_not_affect_other_rows(spark):
    def reciprocal(body):
        return None if body == "nothing" else str(1 / int(body))

    df = make_df(
        spark, [{"q": q} for q in ("2", "0", None, "", "nothing", "2", "4")], "q string"
    )
    scored_df = score_with_endpoint(
        df.coalesce(1), reciprocal, input_column="q", output_column="a"
    )
    assert [row["a"] for row in collect_dicts(scored_df)] == [
        "0.5",
        None,
        None,
        None,
        None,
        "0.5",
        "0.25",
    ]


def test_invalid_utf8_body_does_not_affect_other_requests(spark):
    binary_df = make_df(spark, [{"q": b"\xff"}, {"q": b"a"}], "q binary").coalesce(1)
    scored_df = score_with_endpoint(
        binary_df.select(col("q").cast("string")), str.upper, "q", "a"
    )
    assert values(scored_df, "a") == [None, "A"]


def test_retry_resends_only_failed_requests(spark):
    scored_df = score_with_endpoint(
        make_events(spark, ["a", "b", "c", None]), {"a": "first"}.get
    )
    retried_df = retry_failed(scored_df, {"a": "second", "b": "second"}.get)
    assert retried_df.columns == [*scored_df.columns, "retried"]
    assert values(retried_df, "payload_json", "prediction_raw", "retried") == [
        (None, None, False),
        ("a", "first", False),
        ("b", "second", True),
        ("c", None, True),
    ]


def test_endpoint_connects_on_executor_and_retries_concurrently(spark):
    def connect():
        barrier = threading.Barrier(4, timeout=20)
        seen_bodies = set()

        def fail_once(body):
            if body not in seen_bodies:
                seen_bodies.add(body)
                raise TimeoutError
            barrier.wait()
            return body.upper()

        return fail_once

    events_df = make_events(spark, "abcd").coalesce(1)
    scored_df = score_with_endpoint(
        events_df, Endpoint(connect, concurrency=4, attempts=2)
    )
    assert values(scored_df, "prediction_raw") == list("ABCD")


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.8)])
def test_classifier_meets_minimum_auc_on_holdout_set(spark, samples, scale, least_area):
    predictions = collect_dicts(
        jobs.event_classifier_train(spark, str(samples / scale))
    )
    holdout = run_sql(
        samples / scale,
        """SELECT event_id, label FROM stored_events LEFT JOIN event_labels USING (event_id)
        WHERE ingest_ts >= TIMESTAMPTZ '2025-02-27 00:00:00+00'""",
    )
    labels = {row["event_id"]: row["label"] for row in holdout.to_pylist()}
    assert sorted(row["event_id"] for row in predictions) == sorted(labels)
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in predictions)
    negative_scores, positive_scores = (
        np.array(
            [
                row["probability"]
                for row in predictions
                if labels[row["event_id"]] == label
            ]
        )
        for label in (0, 1)
    )
    assert (
        1 + np.sign(positive_scores[:, None] - negative_scores)
    ).mean() / 2 >= least_area


@pytest.mark.parametrize("labels", [[], [0, 0, None], [1, 1, 1]])
def test_classifier_predicts_constant_when_a_class_is_missing(spark, tmp_path, labels):
    events_df = make_events(spark, ["some words", "other words", None])
    train_classifier(events_df, make_labels(spark, labels)).save(
        str(tmp_path / "model")
    )
    scored_df = score_with_model(events_df, load_model(spark, str(tmp_path / "model")))
    (probability,) = set(values(scored_df, "probability"))
    assert 0 < probability < 1


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_refit_converges_to_reference_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model_terms = run_sql(
        data_dir, "SELECT term FROM model_terms WHERE model_name = 'current'"
    )
    vocabulary = [BIAS, *(set(model_terms["term"].to_pylist()) - {BIAS})]
    examples = run_sql(
        data_dir,
        """SELECT coalesce(payload_json, '') AS text, label
        FROM stored_events JOIN event_labels USING (event_id) WHERE label IN (0, 1)""",
    )
    texts = examples["text"].to_pylist()
    token_sets = [
        {BIAS, *map(str.lower, re.findall("[A-Za-z]+", text))} for text in texts
    ]
    features = np.array(
        [[term in tokens for term in vocabulary] for tokens in token_sets], dtype=float
    )
    expected_weights = newton_fit(features, examples["label"].to_numpy())

    report = {
        row["term"]: row
        for row in collect_dicts(jobs.refit_model_weights(spark, data_dir))
    }
    assert report.keys() == set(vocabulary)
    assert [report[term]["events"] for term in vocabulary] == features.sum(
        axis=0
    ).tolist()
    odds_ratios = [report[term]["odds_ratio"] for term in vocabulary]
    assert odds_ratios == pytest.approx(np.exp(expected_weights), rel=0.002)


def test_refitted_model_can_be_loaded_for_scoring(spark, tmp_path):
    events_df = make_events(spark, ["bad", "bad", "good", None])
    result = refit(events_df, make_labels(spark, [1, 1, 0, 0]), ["bad", "good"])
    result.model.save(spark, str(tmp_path / "model"))
    scored_df = score_with_model(events_df, load_model(spark, str(tmp_path / "model")))
    assert [row["prediction"] for row in collect_dicts(scored_df)] == [1, 1, 0, 0]


def test_refit_requires_both_classes(spark, empty_dir):
    assert (
        refit(make_events(spark, ["a", "b"]), make_labels(spark, [1, None]), ["a"])
        is None
    )
    assert jobs.refit_model_weights(spark, empty_dir).isEmpty()


def test_refit_raises_when_not_converged(spark):
    events_df = make_events(spark, ["a", "a b", "b", "c"])
    labels_df = make_labels(spark, [1, 1, 0, 0])
    with pytest.raises(NotConvergedError):
        refit(events_df, labels_df, ["a", "b", "c"], max_iterations=1)


def test_price_model_learns_product_and_currency_factors_despite_outliers(spark):
    exchange_rates = {"USD": 1.0, "JPY": 150.0}
    sales = [
        {"product_id": f"p{n}", "currency": currency, "price": n * rate}
        for n in range(1, 30)
        for currency, rate in exchange_rates.items()
        if (n, currency) != (20, "JPY")
    ] * 5
    sales += [
        {**sales[0], "price": price}
        for price in (1e300, math.inf, math.nan, -1.0, None)
    ]
    model = train_price_model(make_df(spark, sales, PRICE_SCHEMA))

    inputs = [("p1", "USD"), ("p20", "jpy "), ("unseen", "USD"), ("unseen", None)]
    input_df = make_df(
        spark, [{"product_id": p, "currency": c} for p, c in inputs], PRICE_SCHEMA
    )
    predictions = collect_dicts(score_with_model(input_df, model, "predicted_price"))
    prices = [row["predicted_price"] for row in predictions]
    assert prices[:2] == pytest.approx([1, 3000], rel=0.05)
    assert 1 < prices[2] < 30
    assert 0 < prices[3] < math.inf


def test_reloaded_price_model_applies_feature_preprocessing(spark, tmp_path):
    sales = [
        {"product_id": "p", "currency": c, "price": p}
        for c, p in (("EUR", 2.0), (None, 8.0))
    ]
    train_price_model(make_df(spark, sales, PRICE_SCHEMA)).save(
        spark, str(tmp_path / "model")
    )
    input_df = make_df(
        spark,
        [{"product_id": "p", "currency": c} for c in (" eur", None)],
        PRICE_SCHEMA,
    )
    predictions_df = PriceModel.load(spark, str(tmp_path / "model")).transform(input_df)
    assert dict(values(predictions_df, "currency", "predicted_price")) == pytest.approx(
        {" eur": 2.0, None: 8.0}
    )


def test_price_predictions_cover_holdout_sales(spark, data_dir, sample_dir):
    predictions = collect_dicts(jobs.sale_price_regression(spark, data_dir))
    holdout = run_sql(
        data_dir,
        """SELECT transaction_id FROM {{clean_sales}}
        WHERE NOT (arrived_at < TIMESTAMPTZ '2025-03-08 00:00:00+00' AND isfinite(price)
            AND price > 0)""",
    )
    ids = sorted(row["transaction_id"] for row in predictions)
    assert ids == sorted(holdout["transaction_id"].to_pylist())
    assert all(0 < row["predicted_price"] < math.inf for row in predictions)
    if data_dir == sample_dir:
        valid_rows = [row for row in predictions if 0 < (row["price"] or 0) < math.inf]
        assert (
            np.median(
                [abs(row["predicted_price"] / row["price"] - 1) for row in valid_rows]
            )
            < 0.1
        )


def test_price_model_predicts_null_without_valid_training_data(spark):
    sales_df = make_df(spark, [{"product_id": "p", "price": 0.0}], PRICE_SCHEMA)
    assert values(
        train_price_model(sales_df).transform(sales_df), col("predicted_price")
    ) == [None]
