"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed messages. Values are drawn from small
pools so that ties, duplicate keys and boundary timestamps occur often.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from feedloom.feeds import FEEDS, SALES, WEB
from feedloom.plans.ingest.jobs import APP_FEED
from feedloom.sources.tables import LANDED_TABLES, SCHEMAS, TOPIC_TABLES
from tests.support import EPOCH, encode, write_parquet_file

APP_SCHEMA = APP_FEED.schema.simpleString().replace("timestamp", "timestamp_ntz")
ALL_SCHEMAS = {**SCHEMAS, "events": APP_SCHEMA}

TIMESTAMP_JITTERS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 999, 1000)]
DELAYS = [
    timedelta(minutes=n) for n in (0, 0, 0, 1, 5, 10, 10, 20, 30, -10, 1440, 3000)
]
MINUTES_OF_DAY = [0, 1, 5, 10, 20, 50, 60, 61, 600, 1420, 1430, 1439]
IDS = ["hot"] * 30 + ["", " ", "Hot", "hot ", "a|b", "é", "😀", "～", None, None] * 2
IDS += [f"id-{n}" for n in range(50)]
VALUE_POOLS = {
    "ip": ["192.0.2.1", "192.0.2.2", "192.0.2.3", "", "2001:db8::1", None],
    "method": ["get", "GET", " get", "", None],
    "url": ["/", "/a", "/config", "", "/" + "x" * 1100, None],
    "status": [200, 200, 399, 400, 499, 500, 599, 600, -1, None],
    "user_agent": ["agent", "", None],
    "price": [9.99, 0.0, -0.0, -5.0, 1e-9, 1e15, math.nan, None],
    "quantity": [1, 1, 2, 0, -1, 2**31 - 1, None],
    "currency": ["USD", "USD", "usd", "", "€", None],
    "text": [" hi ", "\thi\n", " hi", "   ", "", 'say "hi" \\ 😀', "Kelvin dump", None],
    "source": ["net", "web", "", None],
    "lang": ["EN", "De ", "", "ÉS", None],
}
MALFORMED_PAYLOADS = [
    *(None, "", " \t\r\n", " ", "plain text", "404 not found", "{ping}", '{"a":1,}'),
    *("null", "true", "7", '"text"', "[]", "[{}]", "[{},{}]", '["{}"]', "[[{}]]", "{}"),
]
ENDPOINT_RESPONSES = [None, None, "", " ", "null", '{"score":0.5}']
INVALID_FIELD_VALUES = {
    "timestamp": ["unknown", "", "10:00", "1741566196", True, 1.5, {}],
    "status": ["200", 200.5, True, 2**31],
    "price": ["1.50", "-2", "1.", "12,50", "", "7\n", {"cents": 1}],
    "quantity": ["2", "-3", "007", "1.5", "two", 1.5, 2**31, str(2**31)],
}


def write_tables(output_dir, tables):
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(2):
            write_parquet_file(output_dir / f"{name}.parquet", rows[part::2], schema)
    return output_dir


def generate_edge_case_tables(seed):
    generator = _TestDataGenerator(seed)
    stored_events = generator.stored_events()
    return {
        **{LANDED_TABLES[feed]: generator.landed(feed) for feed in FEEDS},
        **{TOPIC_TABLES[feed]: generator.topic(feed) for feed in FEEDS},
        "stored_events": stored_events,
        "event_labels": generator.labels(len(stored_events) + 10),
        "model_terms": generator.model_terms(),
        "offset_commits": generator.commits(),
        "progress_polls": generator.polls(),
        "events": generator.app_events(),
        "scored_events": [
            row | {"prediction_raw": generator.choice(ENDPOINT_RESPONSES)}
            for row in stored_events
        ],
    }


class _TestDataGenerator(random.Random):
    def arrival(self, month, *days):
        midnight = datetime(2025, month, self.choice(days), tzinfo=timezone.utc)
        return (
            midnight
            + timedelta(minutes=self.choice(MINUTES_OF_DAY))
            + abs(self.choice(TIMESTAMP_JITTERS))
        )

    def event_time(self, arrival_ts):
        if self.random() < 0.03:
            return self.choice([EPOCH, EPOCH - timedelta(days=400, seconds=1)])
        truncated_ts = arrival_ts.replace(microsecond=0)
        return truncated_ts - self.choice(DELAYS) + self.choice(TIMESTAMP_JITTERS)

    def record(self, feed, arrival_ts):
        fields = {name: self.choice(VALUE_POOLS.get(name, IDS)) for name in feed.fields}
        if feed is WEB and self.random() < 0.3:
            fields["session_id"] = None
        return fields | {
            "timestamp": None if self.random() < 0.05 else self.event_time(arrival_ts)
        }

    def landed(self, feed):
        days = (6, 7, 8, 9) if feed is SALES else (6, 7, 9)
        rows = []
        for record_id in self.sample(range(1000), 400):
            arrival_ts = self.arrival(3, *days)
            metadata = {"record_id": record_id, "arrived_at": arrival_ts}
            rows.append(metadata | self.record(feed, arrival_ts))
        return rows + self.choices(rows, k=20) + rows[:1] * 50

    def payload(self, feed, arrival_ts):
        record = self.record(feed, arrival_ts)
        if event_ts := record["timestamp"]:
            non_utc_ts = event_ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
            record["timestamp"] = self.choice(
                [event_ts, non_utc_ts, int(event_ts.timestamp())]
            )
        if math.isnan(record.get("price") or 0):
            record["price"] = "NaN"
        if self.random() < 0.2:
            name = self.choice(list(INVALID_FIELD_VALUES))
            record[name] = self.choice(INVALID_FIELD_VALUES[name])
        if self.random() < 0.2:
            name = self.choice(
                ["Timestamp", "a.b", "", "naïve", "user_id", "_corrupt_record"]
            )
            record[name] = self.choice([12, True, None, [1, "x"], {"status": "deep"}])
        text = encode(record).decode()
        malformed = [
            text[:-7],
            f" [ {text} ] ",
            json.dumps(text),
            self.choice(MALFORMED_PAYLOADS),
        ]
        return self.choice(malformed) if self.random() < 0.25 else text

    def topic(self, feed):
        offsets = {0: 0, 1: 65_400, 2: 2**40}
        rows = []
        for _ in range(400):
            partition = self.choice([0, 1, 1, 1, 2])
            arrival_ts = self.arrival(3, 12, 13)
            offsets[partition] += self.choice([1] * 60 + [2, 3, 200_000])
            rows.append(
                {
                    "partition_id": partition,
                    "msg_offset": offsets[partition],
                    "broker_ts": arrival_ts,
                    "msg_key": self.choice(IDS),
                    "msg_value": encode(self.payload(feed, arrival_ts)),
                }
            )
        return rows

    def stored_events(self):
        rows = []
        for event_id in range(400):
            feed = self.choice(FEEDS)
            arrival_ts = self.arrival(2, 23, 24, 27)
            rows.append(
                {
                    "event_id": event_id,
                    "timestamp": self.event_time(arrival_ts),
                    "ingest_ts": arrival_ts,
                    "source": self.choice(
                        [feed.source] * 20 + ["", "Web", "007", "a/b=c "]
                    ),
                    "payload_json": self.payload(feed, arrival_ts),
                }
            )
        return rows

    def labels(self, num_events):
        labelled_ids = self.sample(range(num_events), num_events * 3 // 4)
        return [
            {"event_id": n, "label": self.choice([0, 0, 0, 1, 1, 2, None])}
            for n in labelled_ids
        ]

    def model_terms(self):
        terms = [
            "hot",
            "config",
            "dump",
            "kelvin",
            "elvin",
            "usd",
            "id",
            "u",
            "Hot",
            "unseen",
        ]
        models = {
            "current": ["(bias)", *terms],
            "candidate": terms[2:],
            "Current": ["(bias)"],
        }
        return [
            {"model_name": name, "term": term, "weight": self.randint(-4, 4) / 4}
            for name, vocabulary in models.items()
            for term in vocabulary
        ]

    def commits(self):
        rows = [
            {
                "commit_id": commit_id,
                "source": self.choice(["web", "sales", "social", "Web"]),
                "partition_id": self.choice([0, 1, 9]),
                "next_offset": self.choice([0, 30, 65_500, 100_000, 2**50]),
                "committed_at": self.arrival(3, 12).replace(minute=0, microsecond=0),
            }
            for commit_id in self.sample(range(100), 60)
        ]
        return rows + rows[:10]

    def polls(self):
        rates = [0.0, 5.0, 7.5, math.nan, None]
        durations = [None, 0, 7, 60_000, 60_001]
        return [
            {
                "poll_id": poll_id,
                "app_name": self.choice(["app", "app", "App"]),
                "run_id": self.choice(["hot"] * 30 + [f"run-{n}" for n in range(12)]),
                "batch_id": self.choice([self.randrange(3), self.randrange(80)]),
                "polled_at": self.arrival(3, 12, 13),
                "num_input_rows": self.choice([0, 12, None]),
                "input_rows_per_second": self.choice(rates),
                "processed_rows_per_second": self.choice(rates),
                "duration_ms": self.choice(
                    [
                        None,
                        {
                            "add_batch": self.choice(durations),
                            "trigger_execution": None,
                        },
                        {
                            "add_batch": poll_id,
                            "trigger_execution": self.choice(durations),
                        },
                    ]
                ),
            }
            for poll_id in self.sample(range(1000), 400)
        ]

    def app_events(self):
        timestamps = [
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 3, 9, 2, 30, 0, 1),
            None,
        ]
        return [
            {
                "event_id": self.randrange(30),
                "ts": self.choice(timestamps),
                "user_id": self.choice([2**62 + 1, 2**62 + 1, 1, None]),
                "event_type": self.choice(["Click", "ÉCHO ", None, None]),
                "value": self.choice([*VALUE_POOLS["price"], math.inf]),
                "props": self.choice(['{"k": 1}', "😀", "～", None]),
            }
            for _ in range(300)
        ]
