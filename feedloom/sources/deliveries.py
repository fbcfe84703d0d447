"""Feeds that arrive as deliveries: folders of files that land sequentially in an inbox."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode, when
from pyspark.sql.types import StructType

from feedloom.feeds import FEEDS, Feed
from feedloom.sources.files import stream_parquet
from feedloom.sources.topics import FileTopicSource
from feedloom.storage.files import Location, escape_glob, join
from feedloom.storage.workspace import scratch_folder

_DELIVERY_GLOB = "[^_.]*"


@dataclass(frozen=True)
class Inbox:
    """A landing folder with one subfolder of Parquet files per delivery.

    Delivery names must sort chronologically, and a delivery must be complete once visible. A
    producer can stage files in a folder with an underscore prefix and then rename it.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def deliveries(self) -> list[str]:
        """List the names of the deliveries that have landed, oldest first."""
        return list(Location(self.spark, self.folder).children())

    def read(self, *deliveries: str) -> DataFrame:
        """Read the given deliveries as a batch DataFrame."""
        folders = [escape_glob(join(self.folder, delivery)) for delivery in deliveries]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def stream(self) -> DataFrame:
        """Stream all deliveries as they land."""
        pattern = join(escape_glob(self.folder), _DELIVERY_GLOB)
        return stream_parquet(self.spark, pattern, self.schema)

    def topics(self, feeds: Sequence[Feed] = FEEDS) -> FileTopicSource:
        """Return a topic source. Deliveries must hold messages partitioned by `source`."""
        pattern = join(escape_glob(self.folder), _DELIVERY_GLOB)
        paths = {feed.source: join(pattern, f"source={feed.source}") for feed in feeds}
        return FileTopicSource(paths)


def delivery_name() -> Column:
    """Extract the delivery name from the file path of rows read directly from an inbox."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    decoded = url_decode(replace(folder, lit("+"), lit("%2B")))
    return when(folder.contains("%"), decoded).otherwise(folder)


@dataclass(frozen=True)
class DeliveryReplay:
    """Deliveries staged in `waiting` for replay into `inbox`. `names` lists them oldest first."""

    inbox: Inbox
    waiting: str
    names: Sequence[str]

    def land(self, delivery: str) -> None:
        """Move one delivery into the inbox. This is a no-op if the delivery has no rows."""
        if delivery in self.names:
            staged = Location(
                self.inbox.spark, join(self.waiting, f"delivery={delivery}")
            )
            staged.move_to(join(self.inbox.folder, delivery))

    def land_all(self) -> Inbox:
        """Move every delivery into the inbox."""
        for delivery in self.names:
            self.land(delivery)
        return self.inbox


@contextmanager
def replay(
    table: DataFrame, delivery: Column, *partition_by: str
) -> Iterator[DeliveryReplay]:
    """Split a stored table into deliveries, so that a stream can replay them in arrival order.

    `delivery` gives each row's delivery name, such as its arrival date. The table is copied
    once, without a shuffle, into a scratch folder that is deleted when the context exits.
    """
    spark = table.sparkSession
    with scratch_folder(spark) as scratch:
        staging_path = join(scratch, "waiting")
        with_delivery = table.withColumn("delivery", delivery)
        with_delivery.write.partitionBy("delivery", *partition_by).parquet(staging_path)
        names = [
            name.partition("=")[2] for name in Location(spark, staging_path).children()
        ]
        inbox = Inbox(spark, join(scratch, "inbox"), table.schema)
        Location(spark, inbox.folder).make_folder()
        yield DeliveryReplay(inbox, staging_path, names)
