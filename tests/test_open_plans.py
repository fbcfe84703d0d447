"""Check plans with nondeterministic or approximate results against brute-force references."""

import hashlib
import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from feedloom.feeds import BROKER_ORDER, LANDING_ORDER, WATERMARK_DELAY, SALES
from feedloom.plans.ingest.jobs import STOP_TIME
from feedloom.plans.statements import load_plan_statements
from tests.support import run_sql

REQUIRED_FIELDS = {
    "web": ("timestamp", "ip", "url"),
    "sales": ("timestamp", "transaction_id", "user_id", "product_id"),
    "social": ("timestamp", "post_id", "user_id", "text"),
}
KEY_EXPRESSIONS = {
    "web": "epoch_us(timestamp) || coalesce('|' || session_id, '')",
    "sales": "transaction_id",
    "social": "post_id",
}
NON_PAYLOAD_COLUMNS = {*BROKER_ORDER, *LANDING_ORDER, "record_key"}


def parametrize_data_dir(fixture_name):
    return pytest.mark.parametrize("data_dir", [fixture_name], indirect=True)


def expected_payload(source, record):
    fields = {
        k: v
        for k, v in record.items()
        if v is not None and k not in NON_PAYLOAD_COLUMNS
    }
    fields["timestamp"] = f"{record['timestamp']:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
    if source == "web":
        fields |= {
            "method": fields.get("method", "GET").upper(),
            "status": fields.get("status", 0),
        }
    elif source == "sales":
        fields = {"price": 0.0, "quantity": 1} | fields
        fields["amount"] = fields["price"] * fields["quantity"]
        fields |= {
            name: "NaN" for name in ("price", "amount") if math.isnan(fields[name])
        }
    else:
        fields |= {
            "text": fields["text"].strip(" "),
            "lang": fields.get("lang", "en").lower(),
        }
        if "source" in fields:
            fields["origin_source"] = fields["source"]
    return fields | {"source": source}


def usable_messages_by_key(data_dir):
    """Group parsed messages that have all required fields by source and record key."""
    records_by_key = defaultdict(list)
    for source, key_expr in KEY_EXPRESSIONS.items():
        records = run_sql(
            data_dir, f"SELECT *, {key_expr} AS record_key FROM {{{{parsed_{source}}}}}"
        )
        for record in records.to_pylist():
            if all(record[name] is not None for name in REQUIRED_FIELDS[source]):
                records_by_key[source, record["record_key"]].append(record)
    return records_by_key


def assert_events_match_source_records(events, data_dir):
    candidates = {
        key: [
            (record["timestamp"], expected_payload(key[0], record))
            for record in records
        ]
        for key, records in usable_messages_by_key(data_dir).items()
    }
    assert sorted((event["source"], event["record_key"]) for event in events) == sorted(
        candidates
    )
    for event in events:
        actual = (event["timestamp"], json.loads(event["payload_json"]))
        assert actual in candidates[event["source"], event["record_key"]]


@pytest.mark.plan("unified_ingest_stream")
def test_ingest_writes_one_complete_source_record_per_key(result, data_dir):
    assert_events_match_source_records(result.to_pylist(), data_dir)


@pytest.mark.plan("unified_ingest_model_scored")
def test_model_scores_match_output_payloads(result, data_dir):
    events = result.to_pylist()
    assert_events_match_source_records(events, data_dir)
    model = run_sql(
        data_dir, "SELECT term, weight FROM model_terms WHERE model_name = 'current'"
    )
    weights = {row["term"]: row["weight"] for row in model.to_pylist()}
    for event in events:
        terms = {
            "(bias)",
            *map(str.lower, re.findall("[A-Za-z]+", event["payload_json"])),
        }
        logit = sum(weights.get(term, 0) for term in terms)
        assert event["probability"] == pytest.approx(
            1 / (1 + math.exp(-logit)), rel=1e-9
        )
        assert event["prediction"] == float(logit > 0)


@pytest.mark.plan("unified_ingest_endpoint_scored")
def test_endpoint_responses_match_output_payloads(result, data_dir):
    events = result.to_pylist()
    assert_events_match_source_records(events, data_dir)
    for event in events:
        body = event["payload_json"].encode()
        expected_response = (
            hashlib.sha256(body).hexdigest() if len(body) <= 1024 else None
        )
        assert event["prediction_raw"] == expected_response


@pytest.mark.plan("unified_batch_backfill")
def test_backfill_wraps_each_cleaned_row_in_event_envelope(result, data_dir):
    expected = {
        (source, row["record_id"]): (row["timestamp"], expected_payload(source, row))
        for source in KEY_EXPRESSIONS
        for row in run_sql(data_dir, f"FROM {{{{clean_{source}}}}}").to_pylist()
    }
    events = result.to_pylist()
    assert len(events) == len(expected)
    assert expected == {
        (row["source"], row["record_id"]): (
            row["timestamp"],
            json.loads(row["payload_json"]),
        )
        for row in events
    }


@pytest.mark.plan("web_stream_clean")
def test_web_stream_keeps_one_record_per_key_from_first_on_time_delivery(
    result, data_dir
):
    candidates = run_sql(data_dir, "FROM {{first_delivered_requests}}").to_pylist()
    actual = result.to_pylist()
    assert Counter((row["session_id"], row["timestamp"]) for row in actual) == Counter(
        {(row["session_id"], row["timestamp"]) for row in candidates}
    )
    assert {tuple(row.items()) for row in actual} <= {
        tuple(row.items()) for row in candidates
    }


@pytest.mark.plan("live_progress_metrics")
@parametrize_data_dir("odd_dir")
def test_live_metrics_cover_every_batch_under_one_app_name(result):
    points = result.to_pylist()
    batch_ids = defaultdict(list)
    for point in points:
        batch_ids[point["app_name"], point["metric_name"]].append(point["batch_id"])
    assert len(batch_ids) == 3
    assert all(
        len(ids) >= 2 and sorted(ids) == list(range(len(ids)))
        for ids in batch_ids.values()
    )
    assert all(
        point["value"] > 0 for point in points if point["unit"] == "Milliseconds"
    )


@pytest.mark.plan("live_job_health")
def test_job_health_counts_every_message_across_restarts(result, data_dir):
    arrival_times = run_sql(data_dir, "SELECT broker_ts FROM {{messages}}")[
        "broker_ts"
    ].to_pylist()
    runs = sorted(result.to_pylist(), key=lambda run: run["run_number"])
    assert {run["run_number"]: run["input_rows"] for run in runs} == Counter(
        1 + (arrival_time >= STOP_TIME) for arrival_time in arrival_times
    )
    assert len({run["run_id"] for run in runs}) == len(runs)
    for run, start_kind in zip(runs, ("first", "continued")):
        assert (run["app_name"], run["start_kind"]) == ("ingest-main", start_kind)
        assert run["batches"] == run["last_batch"] - run["first_batch"] + 1
        assert run["metric_points"] == 3 * run["batches"]


@pytest.mark.plan("late_events_backfill")
def test_backfill_adds_latest_message_for_each_dropped_key(result, data_dir):
    missing_by_key = usable_messages_by_key(data_dir)
    for row in run_sql(
        data_dir, load_plan_statements()["unified_ingest_restart"]
    ).to_pylist():
        del missing_by_key[row["source"], row["record_key"]]
    assert result.num_rows == len(missing_by_key)
    for event in result.to_pylist():
        candidates = missing_by_key.pop((event["source"], event["record_key"]))
        latest = max(
            candidates, key=lambda record: [record[name] for name in BROKER_ORDER]
        )
        assert all(
            event[name] == latest[name]
            for name in ("partition_id", "msg_offset", "timestamp")
        )
        assert json.loads(event["payload_json"]) == expected_payload(
            event["source"], latest
        )


@pytest.mark.plan("hot_message_keys")
def test_all_hot_keys_are_found_with_counts_within_tolerance(result, data_dir):
    exact_counts = {
        (row["source"], row["msg_key"]): (row["messages"], row["keyed_messages"])
        for row in run_sql(data_dir, "FROM {{exact_key_counts}}").to_pylist()
    }
    for row in result.to_pylist():
        count, keyed_total = exact_counts.pop((row["source"], row["msg_key"]))
        assert row["keyed_messages"] == keyed_total
        assert count >= keyed_total * 0.005
        assert abs(row["messages"] - count) <= keyed_total * 0.00125
    assert all(
        count < keyed_total * 0.01 for count, keyed_total in exact_counts.values()
    )


@pytest.mark.plan("dead_letter_top_up")
@parametrize_data_dir("odd_dir")
def test_dead_letter_backfill_adds_recovered_sales_missing_from_valid_messages(
    result, data_dir
):
    replayed_rows = run_sql(
        data_dir, load_plan_statements()["dead_letter_replay"]
    ).to_pylist()
    existing_ids = run_sql(data_dir, "FROM {{clean_topic_sales}}")[
        "transaction_id"
    ].to_pylist()
    valid_rows = [
        row
        for row in replayed_rows
        if None not in map(row.get, REQUIRED_FIELDS["sales"])
    ]
    events = result.to_pylist()
    assert {event["source"] for event in events} == set(KEY_EXPRESSIONS)
    assert sorted(
        event["record_key"] for event in events if event["source"] == "sales"
    ) == sorted({row["transaction_id"] for row in valid_rows} - set(existing_ids))
    repaired_payloads = [
        expected_payload("sales", {name: row[name] for name in SALES.fields})
        for row in valid_rows
    ]
    existing_by_key = usable_messages_by_key(data_dir)
    for event in events:
        payload = json.loads(event["payload_json"])
        assert (event["source"], event["record_key"]) not in existing_by_key
        assert payload.keys() >= set(REQUIRED_FIELDS[event["source"]])
        assert event["source"] != "sales" or payload in repaired_payloads


@pytest.mark.plan("ingest_state_report")
@parametrize_data_dir("sample_dir")
def test_state_report_counts_unexpired_web_keys(result, data_dir):
    usable_rows = run_sql(
        data_dir, "FROM {{message_outcomes}} WHERE outcome = 'usable'"
    ).to_pylist()
    slowest_feed_ts = min(
        max(row["timestamp"] for row in usable_rows if row["source"] == s)
        for s in KEY_EXPRESSIONS
    )
    eviction_cutoff = slowest_feed_ts - timedelta(
        minutes=20, microseconds=slowest_feed_ts.microsecond % 1000
    )
    web_rows = [
        row
        for row in usable_rows
        if row["source"] == "web" and row["timestamp"] > eviction_cutoff
    ]
    report = {row["source"]: row for row in result.to_pylist()}
    keys = {row["record_key"] for row in web_rows}
    expiry_times = [row["timestamp"] + WATERMARK_DELAY for row in web_rows]
    assert 0 < report["web"].pop("fullest_partition_keys") <= len(keys)
    assert report["web"] == {
        "source": "web",
        "remembered_keys": len(keys),
        "key_bytes": sum(len(key.encode()) for key in keys),
        "first_expiry": min(expiry_times),
        "last_expiry": max(expiry_times),
    }


@pytest.mark.plan("ingest_state_report")
@parametrize_data_dir("empty_dir")
def test_state_report_is_empty_without_messages(result):
    assert result.num_rows == 0


@pytest.mark.plan("arrival_delay_quantiles")
def test_delay_percentiles_are_within_rank_tolerance(result, data_dir):
    daily_delays = {
        (row["source"], row["arrival_date"]): row["delays"]
        for row in run_sql(data_dir, "FROM {{sorted_daily_delays}}").to_pylist()
    }
    estimates = result.to_pylist()
    assert sorted(
        (row["source"], row["arrival_date"], row["percentile"]) for row in estimates
    ) == [
        (*key, percentile)
        for key in sorted(daily_delays)
        for percentile in (50, 90, 95, 99)
    ]
    for row in estimates:
        delays = daily_delays[row["source"], row["arrival_date"]]
        min_rank = bisect_left(delays, row["delay_ms"]) + 1
        max_rank = bisect_right(delays, row["delay_ms"])
        target_rank = len(delays) * row["percentile"] / 100
        tolerance = len(delays) / 1000 + 1
        assert row["row_count"] == len(delays)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance
