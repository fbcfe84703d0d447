"""Feed definitions. Every operator is configured by a `Feed`, so a new feed needs no new logic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

# How far a row may lag the maximum event time before a stream treats it as late.
WATERMARK_DELAY = timedelta(minutes=10)

# Ordering columns that determine which duplicate of a record was ingested last.
LANDING_ORDER = ("arrived_at", "record_id")
BROKER_ORDER = ("broker_ts", "partition_id", "msg_offset")

# Metadata columns that jobs add alongside a record's fields.
RESERVED_NAMES = frozenset(
    {
        *LANDING_ORDER,
        *BROKER_ORDER,
        "msg_key",
        "msg_value",
        "raw_payload",
        "reason",
        "outcome",
    }
    | {"route", "recovered", "ingest_ts", "record_key", "origin_source"}
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and cleaning rules for one feed.

    Attributes:
        source: The label of the feed's events in the unified table.
        topic: The broker topic the feed is read from.
        schema: The fixed record schema. Extra fields in a message are ignored.
        required: Fields that must be present, or the record is dropped. Only null counts as missing.
        key: Fields that identify a record, compared with null-safe equality.
        defaults: Values that replace nulls.
        computed: SQL expressions that replace or add columns after defaults are applied.
        event_time: The name of the event-time field.
    """

    source: str
    topic: str
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    event_time: str = "timestamp"

    def __post_init__(self) -> None:
        unknown_fields = {*self.required, *self.key, *self.defaults} - set(self.fields)
        if unknown_fields:
            raise ValueError(
                f"feed {self.source!r} has no fields named {sorted(unknown_fields)}"
            )
        if conflicts := RESERVED_NAMES.intersection(self.cleaned_fields):
            raise ValueError(
                f"feed {self.source!r} uses the reserved names {sorted(conflicts)}"
            )
        if not self.key:
            raise ValueError(f"feed {self.source!r} needs a key")
        if self.event_time not in self.required:
            raise ValueError(f"feed {self.source!r} must require its event time")

    @property
    def fields(self) -> list[str]:
        """The field names of a raw record."""
        return self.schema.fieldNames()

    @property
    def cleaned_fields(self) -> list[str]:
        """The field names of a cleaned record: raw fields followed by new computed fields."""
        return list(dict.fromkeys([*self.fields, *self.computed]))


WEB = Feed(
    source="web",
    topic="web_logs",
    schema=StructType()
    .add("timestamp", TimestampType())
    .add("ip", StringType())
    .add("method", StringType())
    .add("url", StringType())
    .add("status", IntegerType())
    .add("user_agent", StringType())
    .add("session_id", StringType()),
    required=("timestamp", "ip", "url"),
    key=("timestamp", "session_id"),
    defaults={"method": "GET", "status": 0},
    computed={"method": "upper(method)"},
)

SALES = Feed(
    source="sales",
    topic="sales_transactions",
    schema=StructType()
    .add("timestamp", TimestampType())
    .add("transaction_id", StringType())
    .add("user_id", StringType())
    .add("product_id", StringType())
    .add("price", DoubleType())
    .add("quantity", IntegerType())
    .add("currency", StringType()),
    required=("timestamp", "transaction_id", "user_id", "product_id"),
    key=("transaction_id",),
    defaults={"price": 0.0, "quantity": 1},
    computed={"amount": "price * quantity"},
)

SOCIAL = Feed(
    source="social",
    topic="social_feeds",
    schema=StructType()
    .add("timestamp", TimestampType())
    .add("post_id", StringType())
    .add("user_id", StringType())
    .add("text", StringType())
    .add("source", StringType())
    .add("lang", StringType()),
    required=("timestamp", "post_id", "user_id", "text"),
    key=("post_id",),
    defaults={"lang": "en"},
    computed={"text": "trim(text)", "lang": "lower(lang)"},
)

FEEDS = (WEB, SALES, SOCIAL)
