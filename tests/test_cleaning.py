"""Cleaning, deduplication and envelope wrapping on batch DataFrames."""

import json
import math
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col

from feedloom import FEEDS, SALES, SOCIAL, WEB
from feedloom.functions.records import record_key
from feedloom.operators.cleaning import clean
from feedloom.operators.envelope import unwrap_envelope, wrap_in_envelope
from feedloom.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    make_df,
    landed,
    make_post,
    make_request,
    sale,
    values,
)


@pytest.mark.parametrize(
    ("feed", "record", "expected"),
    [
        (WEB, make_request(), {"method": "GET", "status": 0}),
        (
            WEB,
            make_request(method=" straße", status=-1),
            {"method": " STRASSE", "status": -1},
        ),
        (SALES, sale(price=2.5, quantity=4), {"amount": 10.0}),
        (SALES, sale(), {"price": 0.0, "quantity": 1, "amount": 0.0, "currency": None}),
        (SOCIAL, make_post(text="  hey  "), {"text": "hey", "lang": "en"}),
        (
            SOCIAL,
            make_post(text=" \they  ", lang="En "),
            {"text": "\they ", "lang": "en "},
        ),
    ],
)
def test_cleans_and_deduplicates_records_without_arrival_metadata(
    spark, feed, record, expected
):
    raw_df = make_df(spark, [record, record], feed.schema)
    (row,) = collect_dicts(
        clean(raw_df.withColumn("timestamp", col("timestamp").cast("string")), feed)
    )
    assert expected.items() <= row.items()
    assert row["ingest_ts"] is not None


def test_dedup_keeps_latest_valid_arrival_regardless_of_event_time(spark):
    duplicates = [
        sale(minutes=9),
        sale(minutes=1),
        sale(arrived_at=timestamp_at(1)),
        sale(user_id=None),
    ]
    assert values(clean(landed(spark, SALES, duplicates), SALES), "record_id") == [2]


def test_dedup_keys_match_exactly_and_null_sessions_are_equal(spark):
    sessions = [None, None, "", "a", "A", "a "]
    records = [make_request(session=session_id) for session_id in sessions] + [
        make_request(timestamp=timestamp_at(micros=1))
    ] * 2
    assert values(clean(landed(spark, WEB, records), WEB), "record_id") == [
        1,
        2,
        3,
        4,
        5,
        7,
    ]


def test_dedup_tie_break_is_independent_of_row_order(spark):
    duplicates = [sale(price=float(price)) for price in range(20)]
    for rows in (duplicates, duplicates[::-1]):
        cleaned_df = clean(make_df(spark, rows, SALES.schema).repartition(5), SALES)
        assert values(cleaned_df, "price") == [19.0]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.source)
def test_clean_is_idempotent(spark, odd_dir, feed):
    cleaned_df = clean(Tables(spark, odd_dir).landed(feed), feed)
    recleaned_df = clean(cleaned_df, feed)
    assert_same_rows(
        recleaned_df.drop("ingest_ts").toArrow(), cleaned_df.drop("ingest_ts").toArrow()
    )


def test_payload_omits_nulls_and_preserves_origin_source(spark):
    posts_df = landed(
        spark,
        SOCIAL,
        [make_post(timestamp=timestamp_at(micros=1999), source="net"), make_post("q")],
    )
    events = {
        row["record_key"]: row
        for row in collect_dicts(wrap_in_envelope(clean(posts_df, SOCIAL), SOCIAL))
    }
    assert events["p"]["timestamp"] == timestamp_at(micros=1999)
    assert json.loads(events["p"]["payload_json"]) == {
        "timestamp": "2025-03-10T00:00:00.001Z",
        "post_id": "p",
        "user_id": "u",
        "text": "hi",
        "origin_source": "net",
        "lang": "en",
        "source": "social",
    }
    assert "origin_source" not in json.loads(events["q"]["payload_json"])


def test_envelope_round_trips_doubles_exactly(spark):
    prices = [0.1, 5e-324, 1.7976931348623157e308, -1e7, math.inf, math.nan]
    sales_df = landed(spark, SALES, [sale(str(price), price=price) for price in prices])
    unwrapped_df = unwrap_envelope(
        wrap_in_envelope(clean(sales_df, SALES), SALES), "sales", SALES.schema, keep=[]
    )
    assert {
        row["transaction_id"]: str(row["price"]) for row in collect_dicts(unwrapped_df)
    } == {str(price): str(price) for price in prices}


def test_composite_keys_serialize_without_collisions(spark):
    feed = replace(WEB, key=("ip", "url", "session_id"))
    key_parts = [None, "", "a", "|", "a|", "%", "%7C"]
    rows = [
        dict(zip(feed.key, key, strict=True)) for key in product(key_parts, repeat=3)
    ]
    keys = values(make_df(spark, rows, feed.schema), record_key(feed))
    assert len(set(keys)) == len(rows)


@pytest.mark.parametrize(
    "mistake",
    [
        {"key": ("nope",)},
        {"key": ()},
        {"required": ("ip",)},
        {"defaults": {"nope": 1}},
        {"computed": {"reason": "url"}},
    ],
)
def test_rejects_invalid_feed_definition(mistake):
    with pytest.raises(ValueError, match="web"):
        replace(WEB, **mistake)
