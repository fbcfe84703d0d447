"""Tests for parsing, dead-letter reasons and repair, using synthetic malformed messages."""

import json
import math
import random
from datetime import timedelta, timezone

import pytest

from feedloom import SALES, SOCIAL, WEB
from feedloom.operators.parsing import (
    dead_letters,
    parse,
    split_leniently,
    parse_well_formed,
)
from feedloom.operators.repair import recovered_records, repair
from tests.support import EPOCH, timestamp_at, collect_dicts, make_messages, values

REASON_EXAMPLES = {
    "null_payload": [None],
    "blank_payload": ["", " ", " \t\r\n"],
    "malformed_json": [
        *(r'{"ip":"\x"}', '{"url":"a\nb"}', '{"ip":{"a":}}', '{"ip":[1,}'),
        *(
            '{"timestamp":"2025-03-1',
            '{"timestamp":',
            '{"timestamp":{"a"',
            '{"timestamp":17',
        ),
        *("not json", '{"ip":"10', "{ping}", " ", "\f", "404 not found", '{"a":1,}'),
    ],
    "schema_mismatch": [
        *("[]", '[{"ip":"a"}]', '"text"', "5", "null", "true"),
        *(
            '{"status":"200"}',
            '{"status":1.5}',
            '{"status":2147483648}',
            '{"status":""}',
        ),
        *('{"timestamp":"soon"}', '{"timestamp":"10:00"}', '{"timestamp":"2025"}'),
        *('{"timestamp":"2025-02-30T00:00:00Z"}', '{"timestamp":1741564800000}'),
        *(
            '{"timestamp":"1741564800"}',
            '{"timestamp":1741564800.0}',
            '{"timestamp":1e9}',
        ),
        *(
            r'{"timestamp":"\u0031741564800"}',
            '{"a":{"timestamp":17},"timestamp":"17"}',
        ),
        *(
            '{"timestamp":""}',
            '{"timestamp":"null"}',
            '{"timestamp":[]}',
            '{"timestamp":true}',
        ),
        *(
            '{"timestamp":"2025-03-10T00:00:00+25:00"}',
            '{"timestamp":"2025-03-10T00:61Z"}',
        ),
        *(f'{{"timestamp":{2**63 - 1}}}', f'{{"timestamp":{10**40}}}'),
    ],
    None: [
        *("{}", '{"ip":7}', '{"Status":"x"}', '{"timestamp":null}'),
        *(
            '{"a":{"timestamp":"17"},"timestamp":17}',
            '{"Timestamp":"17","timestamp":17}',
        ),
        *('{"edge":{"status":"x"}}', '{"_corrupt_record":"x"}'),
    ],
}


@pytest.mark.parametrize("needed", [None, ()], ids=["all fields", "no text fields"])
@pytest.mark.parametrize("reason", REASON_EXAMPLES)
def test_parse_assigns_expected_dead_letter_reason(spark, reason, needed):
    payloads = REASON_EXAMPLES[reason]
    rows = collect_dicts(parse(make_messages(spark, payloads), WEB, needed))
    assert {row["raw_payload"]: row["reason"] for row in rows} == dict.fromkeys(
        payloads, reason
    )


def test_every_message_is_either_parsed_or_dead_lettered(spark):
    payloads = [
        payload for examples in REASON_EXAMPLES.values() for payload in examples
    ] + [b"\xff\xfe"]
    messages_df = make_messages(spark, payloads * 2)
    offsets = values(parse_well_formed(messages_df, WEB), "msg_offset")
    offsets += values(dead_letters(messages_df, WEB), "msg_offset")
    assert sorted(offsets) == list(range(len(payloads) * 2))


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2025-03-10T00:00:00Z": timestamp_at(),
        "2025-03-10T00:00:00.5Z": timestamp_at(micros=500_000),
        "2025-03-10T05:30:00.000001+05:30": timestamp_at(micros=1),
        "2025-03-09T22:00:00-0200": timestamp_at(),
        "2025-03-10T00:00Z": timestamp_at(),
        "2025-03-10 00:00:00": timestamp_at(),
        "2025-03-10T00:00": timestamp_at(),
        "2025-03-10T02:00+02": timestamp_at(),
        "2025-03-10T00:00:00.123456789Z": timestamp_at(micros=123_456),
        1741564800: timestamp_at(),
        0: EPOCH,
    }
    messages_df = make_messages(spark, [{"timestamp": raw_ts} for raw_ts in cases])
    assert [
        row["timestamp"] for row in collect_dicts(parse_well_formed(messages_df, WEB))
    ] == list(cases.values())


def test_timestamps_round_trip_across_utc_offsets_and_precisions(spark):
    rng = random.Random(5)
    expected = []
    raw_timestamps = []
    for _ in range(2000):
        precision = rng.randint(0, 6)
        ticks = rng.randrange(10 ** rng.randint(8, 17)) // 10 ** (6 - precision)
        expected.append(EPOCH + timedelta(microseconds=ticks * 10 ** (6 - precision)))
        tz = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        iso_string = expected[-1].astimezone(tz).isoformat(timespec="microseconds")
        raw_timestamps.append(
            iso_string[: 20 + precision].rstrip(".") + iso_string[26:]
        )
    messages_df = make_messages(
        spark, [{"timestamp": raw_ts} for raw_ts in raw_timestamps]
    )
    assert [
        row["timestamp"] for row in collect_dicts(parse_well_formed(messages_df, WEB))
    ] == expected


def test_string_fields_preserve_text_and_serialize_other_values_as_json(spark):
    text = ' \t😀 é "quoted" \\ \n' + "long " * 20_000
    record = {"text": text, "user_id": 12, "lang": True, "source": {"a": [1, None]}}
    (row,) = collect_dicts(parse_well_formed(make_messages(spark, [record]), SOCIAL))
    assert (row["text"], row["user_id"], row["lang"]) == (text, "12", "true")
    assert row["source"] == '{"a":[1,null]}'


def test_accepts_nan_price(spark):
    (row,) = collect_dicts(
        parse_well_formed(make_messages(spark, [{"price": "NaN"}]), SALES)
    )
    assert math.isnan(row["price"])


def test_lenient_split_keeps_parseable_fields(spark):
    payloads = [
        None,
        "\n",
        '{"quantity":"2","price":3}',
        '{"price":3,"quantity":2',
        '[{"price":3}]',
    ]
    routed_df = split_leniently(make_messages(spark, payloads), SALES)
    assert values(
        routed_df, "msg_offset", "route", "raw_payload", "price", "quantity"
    ) == [
        (0, "dead_letter", None, None, None),
        (1, "dead_letter", "\n", None, None),
        (2, "parsed", None, 3.0, None),
        (3, "parsed", None, None, None),
        (4, "parsed", None, None, None),
    ]


def test_lenient_split_keeps_other_fields_when_timestamp_is_invalid(spark):
    payloads = [
        {"timestamp": invalid, "price": 3} for invalid in ("soon", {"a": 1}, 10**15)
    ]
    routed_df = split_leniently(make_messages(spark, payloads), SALES)
    assert values(routed_df, "timestamp", "price") == [(None, 3.0)] * 3


def test_repair_unwraps_one_level_and_casts_numeric_strings(spark):
    record_json = '{"price":"-1.50","quantity":"007","currency":"12"}'
    payloads = [record_json, f" [ {record_json} ]\n", json.dumps(record_json)]
    repaired_df = repair(dead_letters(make_messages(spark, payloads), SALES), SALES)
    actual = values(repaired_df, "recovered", "price", "quantity", "currency")
    assert actual == [(True, -1.5, 7, "12")] * 3


def test_recovered_post_preserves_payload_source_field(spark):
    dead_letters_df = dead_letters(
        make_messages(spark, ['[{"source":"net"}]', "oops"]), SOCIAL
    )
    assert values(
        recovered_records(dead_letters_df, SOCIAL), "msg_offset", "source"
    ) == [(0, "net")]


def test_repair_does_not_recover_unsupported_payloads(spark):
    valid = '{"user_id":"u"}'
    payloads = [
        None,
        "",
        valid[:-2],
        f"[{valid},{valid}]",
        f"[[{valid}]]",
        json.dumps([valid]),
    ]
    payloads += [json.dumps(f"[{valid}]"), json.dumps(json.dumps(valid)), f"[{valid}"]
    quantities = ("1.5", "+1", " 1", "1\n", "٣", str(2**31))
    payloads += [{"user_id": "u", "quantity": invalid} for invalid in quantities]
    payloads += [
        {"user_id": "u", "price": invalid} for invalid in ("1e3", "1.", ".5", "12,50")
    ]
    payloads += [{"user_id": "u", "price": "1", "timestamp": "soon"}]
    repaired_df = repair(dead_letters(make_messages(spark, payloads), SALES), SALES)
    assert values(repaired_df, "recovered", "user_id") == [(False, None)] * len(
        payloads
    )


def test_decimal_in_string_field_is_formatted_as_double(spark):
    parsed_df = parse(
        make_messages(
            spark, ['{"user_id":12345678.5}', '{"user_id":12345678901234567890}']
        ),
        SALES,
    )
    assert values(parsed_df, "user_id") == ["1.23456785E7", "12345678901234567890"]


def test_message_is_dead_lettered_when_unknown_field_exceeds_parser_limits(spark):
    oversized_values = ["[" * 1100 + "]" * 1100, "1" * 1100]
    dead_letters_df = dead_letters(
        make_messages(spark, [f'{{"extra":{value}}}' for value in oversized_values]),
        SALES,
    )
    assert values(dead_letters_df, "reason") == ["malformed_json"] * 2
