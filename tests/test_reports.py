"""Tests for reports, using small inputs and hand-calculated expected results."""

import math

import pytest

from feedloom import SALES, WEB
from feedloom.operators.envelope import union_feeds
from feedloom.reports.lateness import simulate_watermark_delays, simulate_deduplication
from feedloom.reports.progress import hourly_health, restarts
from feedloom.reports.quality import field_profile
from feedloom.scoring.evaluation import calibration, compare_daily, evaluate
from feedloom.sources.tables import POLL_SCHEMA, SCHEMAS
from tests.support import timestamp_at, make_df, landed, make_request, sale, values


@pytest.fixture
def judged(spark):
    """Return the events, labels and model terms DataFrames for evaluating model `m`.

    Three events score 25%, 75% and 75% and have labels 0, 0 and 1. The fourth has a null label.
    """
    payloads = ["fine", "bad", "BAD bad", "bad"]
    events = [
        {
            "event_id": n,
            "source": "web",
            "ingest_ts": timestamp_at(),
            "payload_json": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    labels = [
        {"event_id": n, "label": label} for n, label in enumerate([0, 0, 1, None])
    ]
    weights = {"(bias)": -math.log(3), "bad": 2 * math.log(3)}
    terms = [
        {"model_name": "m", "term": term, "weight": value}
        for term, value in weights.items()
    ]
    tables = {"stored_events": events, "event_labels": labels, "model_terms": terms}
    return [make_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()]


def make_polls(spark, *polls):
    rows = [
        {
            "poll_id": poll_id,
            "app_name": "app",
            "run_id": run_id,
            "batch_id": batch_id,
            "polled_at": timestamp_at(minute),
            "num_input_rows": 10,
            "input_rows_per_second": float(poll_id),
            "processed_rows_per_second": 2.0,
            "duration_ms": {
                "add_batch": 100 * (poll_id + 1),
                "trigger_execution": 30_000 * poll_id,
            },
        }
        for poll_id, (run_id, batch_id, minute) in enumerate(polls)
    ]
    return make_df(spark, rows, POLL_SCHEMA)


def test_calibration_reports_mean_probability_and_positive_rate_per_bin(judged):
    bins = values(
        calibration(*judged), "band", "events", "mean_probability", "abusive_share"
    )
    assert bins == [(2, 1, pytest.approx(0.25), 0.0), (7, 2, pytest.approx(0.75), 0.5)]


def test_auc_counts_ties_between_classes_as_half(judged):
    (row,) = evaluate(*judged).collect()
    assert tuple(row) == ("m", "web", 1, 1, 1, 0, 0.75)


def test_model_without_weights_predicts_no_positives(judged):
    events_df, _, models_df = judged
    (row,) = compare_daily(events_df, models_df, "m", "absent").collect()
    assert tuple(row)[2:] == (4, 3, 0, 3, pytest.approx(0.625), 0.5)


def test_simulated_watermark_uses_only_earlier_arrival_minutes(spark):
    times = [(0, 100), (0, 0), (1, 95), (1, 90), (1, 50)]
    sales = [
        sale(minutes=event, arrived_at=timestamp_at(arrival))
        for arrival, event in times
    ]
    simulation_df = simulate_watermark_delays(
        union_feeds({SALES: landed(spark, SALES, sales)}), [5, 10, 60]
    )
    assert values(simulation_df, "delay_minutes", "late_rows") == [
        (5, 3),
        (10, 2),
        (60, 0),
    ]


def test_duplicate_request_is_deduplicated_or_dropped_as_late(spark):
    times = [(0, 0), (1, 30), (600, 0)]
    requests = [
        make_request(event, arrived_at=timestamp_at(arrival))
        for arrival, event in times
    ]
    simulation_df = simulate_deduplication(
        {WEB: landed(spark, WEB, requests)}, [10, 60]
    )
    outcomes = values(
        simulation_df,
        "delay_minutes",
        "late_repeats",
        "suppressed_repeats",
        "escaped_repeats",
    )
    assert outcomes == [(10, 1, 0, 0), (60, 0, 1, 0)]


def test_hourly_health_uses_first_poll_of_each_batch(spark):
    polls_df = make_polls(spark, ("a", 0, 0), ("a", 0, 1), ("a", 1, 2), ("a", 2, 3))
    (row,) = hourly_health(polls_df).collect()
    assert tuple(row)[2:] == (3, 30, pytest.approx(800 / 3), 400, 400, 1, 1)


def test_restarts_are_classified_by_batch_id_continuity(spark):
    polls_df = make_polls(
        spark, ("a", 4, 0), ("a", 5, 1), ("b", 6, 3), ("c", 6, 4), ("d", 0, 9)
    )
    assert values(restarts(polls_df), "run_id", "start_kind", "downtime_ms") == [
        ("a", "first", None),
        ("b", "continued", 120_000),
        ("c", "repeated", 60_000),
        ("d", "reset", 300_000),
    ]


def test_field_profile_deduplicates_reloaded_rows_and_treats_signed_zeros_as_equal(
    spark,
):
    prices = [(0.0, ""), (-0.0, ""), (math.nan, "EUR"), (math.nan, None), (None, None)]
    sales_df = landed(
        spark, SALES, [{"price": price, "currency": code} for price, code in prices]
    )
    profile_df = field_profile({SALES: sales_df.union(sales_df)}).drop("source")
    stats_by_field = {
        field: stats for field, *stats in values(profile_df, *profile_df.columns)
    }
    assert stats_by_field["price"] == [5, 1, 0, 2, 4]
    assert stats_by_field["currency"] == [5, 2, 2, 2, 3]
    assert stats_by_field["quantity"] == [5, 5, 0, 0, 0]
