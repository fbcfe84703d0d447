"""Join the sales and social streams, attributing each sale to its buyer's recent posts.

A stream-stream join would produce a row for every sale-post pair, and the downstream aggregation
could only finalise a full look-back window after the sale. Instead, both streams share one keyed
state, where a sale is buffered until the watermark passes it, then matched against sorted posts.

Spark calls Python once per key, so each key covers a bucket of users over a period as long as the
look-back. No key holds more than two periods of posts. Hot buyers' sales and hot authors' posts are
salted across buckets, with the other side replicated so each pair shares exactly one bucket.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedloom.feeds import WATERMARK_DELAY, SALES, SOCIAL, Feed
from feedloom.functions.clock import DAY, floor_time, to_micros
from feedloom.operators.dedup import WATERMARK_COLUMN, with_watermark
from feedloom.operators.parsing import USABLE, classify
from feedloom.storage.files import join
from feedloom.storage.journal import Journal
from feedloom.streaming.queries import StreamOptions, run_stream

# Sales and posts are both (user ID, epoch microseconds, ID). State stores one array per field.
_Event = tuple[str, int, str]
_STATE_SCHEMA = (
    "buyers array<string>, sale_times array<bigint>, sale_ids array<string>, "
    "authors array<string>, post_times array<bigint>, post_ids array<string>"
)
_BUCKETS_PER_PARTITION = 16
_ATTRIBUTION_COLUMN_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "instant": "bigint",
    "recent_posts": "bigint",
    "post_id": "string",
    "post_instant": "bigint",
}


def run_attribution(
    sales: DataFrame,
    posts: DataFrame,
    output: str,
    options: StreamOptions,
    look_back: timedelta = DAY,
    watermark_delay: timedelta = WATERMARK_DELAY,
    hot_buyers: Sequence[str] = (),
    hot_authors: Sequence[str] = (),
) -> DataFrame:
    """Append each sale with its buyer's recent posts once the watermark has passed it.

    Events are deduplicated by ID, user and event time. Returns the output: one row per sale with
    the `recent_posts` count and the `post_id` and `post_timestamp` of the latest matching post.

    Args:
        sales: A stream of raw sales messages.
        posts: A stream of raw social messages.
        output: The Parquet directory to append to.
        options: Checkpoint directory, trigger and query name.
        look_back: The attribution window before each sale, inclusive at both ends.
        watermark_delay: How far a message may lag the slower stream's maximum event time.
        hot_buyers: Users with too many sales for one task.
        hot_authors: Users with too many posts for one task. Neither list changes the result, and
            the first run fixes both for the life of the checkpoint.
    """
    salting = _load_or_create_salting(
        sales.sparkSession, options, hot_buyers, hot_authors
    )
    sale_buckets, post_buckets = salting.routes()
    look_back_us = to_micros(look_back)
    period = unix_micros(floor_time("timestamp", look_back))
    events_df = _key_by_period_and_bucket(
        sales, SALES, watermark_delay, [period], sale_buckets
    ).union(
        _key_by_period_and_bucket(
            posts,
            SOCIAL,
            watermark_delay,
            [period, period + look_back_us],
            post_buckets,
        )
    )
    attributed_df = events_df.groupBy("period", "bucket").applyInPandasWithState(
        lambda key, batches, state: _attribute_sales(
            int(key[0]), look_back_us, batches, state
        ),
        ", ".join(map(" ".join, _ATTRIBUTION_COLUMN_TYPES.items())),
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    if salting.hot_authors:
        # The shared watermark emits all replicas of a sale in one batch, so the merge is stateless.
        bucket = pmod(xxhash64("transaction_id", "instant"), salting.buckets)
        grouped_sales = attributed_df.groupBy(
            floor(col("instant") / look_back_us), bucket
        )
        attributed_df = grouped_sales.applyInPandas(
            _merge_partial_attributions, attributed_df.schema
        )
    posted_at = when(col("recent_posts") > 0, timestamp_micros("post_instant"))
    output_df = attributed_df.select(
        "transaction_id",
        "user_id",
        timestamp_micros("instant").alias("timestamp"),
        "recent_posts",
        "post_id",
        posted_at.alias("post_timestamp"),
    )
    return run_stream("attribution", output_df, output, options)


@dataclass(frozen=True)
class _SaltingConfig:
    """Per-user salt grid (1x1 unless hot). Sales replicate across a row, posts down a column."""

    buckets: int
    hot_buyers: list[str]
    hot_authors: list[str]

    def routes(self) -> tuple[Column, Column]:
        """Return the arrays of target buckets for a sale and for a post."""
        user_id = col("user_id")
        is_hot_buyer = user_id.isin(self.hot_buyers)
        is_hot_author = user_id.isin(self.hot_authors)
        num_salts = when(
            is_hot_buyer & is_hot_author, math.isqrt(self.buckets)
        ).otherwise(self.buckets)
        num_rows, num_columns = (
            when(is_hot, num_salts).otherwise(1)
            for is_hot in (is_hot_buyer, is_hot_author)
        )
        sale_salt = pmod(xxhash64("transaction_id", "timestamp"), num_rows)
        post_salt = pmod(xxhash64("post_id", "timestamp"), num_columns)

        def get_bucket(row: Column, column: Column) -> Column:
            return (
                pmod(xxhash64(user_id), self.buckets) + row * num_columns + column
            ) % self.buckets

        return (
            transform(
                sequence(lit(0), num_columns - 1),
                lambda column: get_bucket(sale_salt, column),
            ),
            transform(
                sequence(lit(0), num_rows - 1), lambda row: get_bucket(row, post_salt)
            ),
        )


def _load_or_create_salting(
    spark: SparkSession,
    options: StreamOptions,
    hot_buyers: Sequence[str],
    hot_authors: Sequence[str],
) -> _SaltingConfig:
    """Load the checkpoint's salting config, creating and saving it on the first run."""
    journal = Journal(spark, join(options.checkpoints, "_spreading"))
    _, stored_config = journal.latest()
    if stored_config:
        return _SaltingConfig(**stored_config)
    num_partitions = options.state_partitions or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salting = _SaltingConfig(
        _BUCKETS_PER_PARTITION * num_partitions, list(hot_buyers), list(hot_authors)
    )
    journal.add(1, asdict(salting))
    return salting


def _key_by_period_and_bucket(
    messages: DataFrame,
    feed: Feed,
    watermark_delay: timedelta,
    periods: list[Column],
    buckets: Column,
) -> DataFrame:
    valid_df = classify(messages, feed).where(col("outcome") == USABLE)
    bucketed_df = with_watermark(valid_df, lateness=watermark_delay).withColumn(
        "bucket", explode(buckets)
    )
    return bucketed_df.select(
        explode(array(*periods)).alias("period"),
        "bucket",
        lit(feed is SALES).alias("is_sale"),
        "user_id",
        unix_micros("timestamp").alias("instant"),
        col(feed.key[0]).alias("id"),
        WATERMARK_COLUMN,
    )


def _attribute_sales(
    period_start: int,
    look_back_us: int,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Buffer one key's new events, emit sales behind the watermark, and evict expired posts."""
    state_columns = state.get if state.exists else ()
    sales = set(zip(*state_columns[:3]))
    posts = set(zip(*state_columns[3:]))
    for batch in () if state.hasTimedOut else batches:
        events = zip(batch["user_id"], batch["instant"], batch["id"])
        for is_sale, event in zip(batch["is_sale"], events):
            (sales if is_sale else posts).add(event)

    # A watermark of 0 means that it has not been set yet.
    watermark = state.getCurrentWatermarkMs() * 1000 or -math.inf
    sorted_posts = sorted(posts)
    rows = [
        _match_sale_to_posts(sale, sorted_posts, look_back_us)
        for sale in sales
        if sale[1] < watermark
    ]

    def get_expiry(post: _Event) -> int:
        return min(post[1], period_start - 1) + look_back_us

    pending_sales = [sale for sale in sales if sale[1] >= watermark]
    unexpired_posts = [post for post in sorted_posts if get_expiry(post) >= watermark]
    if pending_sales or unexpired_posts:
        state.update(
            (*_events_to_columns(pending_sales), *_events_to_columns(unexpired_posts))
        )
        timeout_us = (
            min(sale[1] for sale in pending_sales)
            if pending_sales
            else max(map(get_expiry, unexpired_posts))
        )
        state.setTimeoutTimestamp(max(1, timeout_us // 1000))
    else:
        state.remove()
    if rows:
        yield pd.DataFrame(rows, columns=list(_ATTRIBUTION_COLUMN_TYPES))


def _match_sale_to_posts(
    sale: _Event, sorted_posts: list[_Event], look_back_us: int
) -> tuple:
    user_id, sold_at, transaction_id = sale
    end = bisect_right(sorted_posts, (user_id, sold_at), key=itemgetter(0, 1))
    post_count = end - bisect_left(
        sorted_posts, (user_id, sold_at - look_back_us), key=itemgetter(0, 1)
    )
    _, posted_at, post_id = sorted_posts[end - 1] if post_count else (user_id, 0, None)
    return transaction_id, user_id, sold_at, post_count, post_id, posted_at


def _merge_partial_attributions(copies: pd.DataFrame) -> pd.DataFrame:
    """Merge salted replicas into one row per sale, with the total post count and latest post."""
    partials_by_sale = defaultdict(list)
    for *sale_key, post_count, post_id, posted_at in copies.itertuples(index=False):
        partials_by_sale[tuple(sale_key)].append((post_count, posted_at, post_id))
    rows = []
    for sale_key, partials in partials_by_sale.items():
        posted_at, post_id = max(
            (latest for post_count, *latest in partials if post_count),
            default=(0, None),
        )
        rows.append(
            (
                *sale_key,
                sum(post_count for post_count, *_ in partials),
                post_id,
                posted_at,
            )
        )
    return pd.DataFrame(rows, columns=list(_ATTRIBUTION_COLUMN_TYPES))


def _events_to_columns(events: list[_Event]) -> list[list]:
    return [[event[field] for event in events] for field in range(3)]
