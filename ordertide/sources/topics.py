"""Message topics backed by Kafka or by files. Both expose the same three-column schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
)

from ordertide.feeds import Feed
from ordertide.functions.times import to_utc_time
from ordertide.session import configure
from ordertide.sources.folders import Folder

# msg_offset is unique and increases in arrival order within a topic partition. published_at is the
# producer's timestamp in UTC.
MESSAGE_SCHEMA = "msg_offset bigint, published_at timestamp_ntz, payload string"


class Topics(ABC):
    """Interface for reading and publishing messages, with one topic per feed."""

    # SQL expression for a message's partition. Offsets are not comparable across partitions.
    PARTITION = "0"

    def __init__(self, spark: SparkSession):
        self.spark = configure(spark)

    @abstractmethod
    def read(self, feed: Feed) -> DataFrame:
        """Batch-read all messages currently in the topic."""

    @abstractmethod
    def stream(self, feed: Feed) -> DataFrame:
        """Stream the topic from the earliest offset, unless resuming from a checkpoint."""

    @abstractmethod
    def send(self, feed: Feed, df: DataFrame, payload: Column) -> None:
        """Publish one unkeyed message per row, blocking until all are durably written."""


class FolderTopics(Topics):
    """Topics stored as Parquet under `root`. Each `topic_<feed>.parquet` is a file or a folder.

    `options` are passed to the file stream source. Micro-batches are capped at 64 GB by default,
    so a large backlog is processed and committed incrementally.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.root = Folder(spark, root)
        self.options = dict(options or {})
        if "maxFilesPerTrigger" not in self.options:
            self.options.setdefault("maxBytesPerTrigger", str(64 * 2**30))

    def folder(self, feed: Feed) -> Folder:
        """Return the path where the feed's messages are stored."""
        return self.root / f"topic_{feed.name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read the topic, returning an empty DataFrame if nothing has been published yet."""
        self._require_root()
        folder = self.folder(feed)
        paths = [folder.path] if folder.exists() else []
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def stream(self, feed: Feed) -> DataFrame:
        self._require_root()
        # Use a glob so that the path can be a single file, a folder, or not exist yet.
        pattern = self.root / f"{{{self.folder(feed).name}}}"
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        return reader.options(**self.options).parquet(pattern.path)

    def send(self, feed: Feed, df: DataFrame, payload: Column) -> None:
        """Append messages after the topic's highest offset. Not safe for concurrent producers."""
        folder = self.folder(feed)
        last_offset = (
            self.read(feed).agg(F.max("msg_offset")).first()[0]
            if folder.exists()
            else None
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        df.select(
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            to_utc_time().alias("published_at"),
            payload.alias("payload"),
        ).write.mode("append").parquet(folder.path)

    def _require_root(self) -> None:
        if not self.root.exists():
            raise FileNotFoundError(f"there is no folder of topics at {self.root.path}")


class KafkaTopics(Topics):
    """Kafka topics named after the feeds. Requires Spark's Kafka connector jar.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or security settings.
    """

    # Kafka offsets are per partition. Packing the partition id into the low bits makes them unique.
    PARTITION_BITS = 16
    PARTITION = f"int(msg_offset % {2**PARTITION_BITS})"

    # Cap the micro-batch size so that a large backlog is processed incrementally.
    MESSAGES_PER_BATCH = 50_000_000

    # Cap the records per task so that a hot partition or single-partition topic reads in parallel.
    MESSAGES_PER_TASK = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read_options(self, feed: Feed) -> dict[str, str]:
        return {
            "subscribe": feed.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": f"ordertide-{feed.name}",
            "maxRecordsPerPartition": str(self.MESSAGES_PER_TASK),
            **self.options,
        }

    def stream_options(self, feed: Feed) -> dict[str, str]:
        return {
            "maxOffsetsPerTrigger": str(self.MESSAGES_PER_BATCH),
            **self.read_options(feed),
        }

    def write_options(self, feed: Feed) -> dict[str, str]:
        return {"topic": feed.name, "kafka.acks": "all", **self.options}

    @classmethod
    def messages(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to `MESSAGE_SCHEMA`."""
        offset = shiftleft("offset", cls.PARTITION_BITS) + col("partition")
        return records.select(
            offset.alias("msg_offset"),
            to_utc_time("timestamp").alias("published_at"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )

    def read(self, feed: Feed) -> DataFrame:
        return self.messages(
            self.spark.read.load(format="kafka", **self.read_options(feed))
        )

    def stream(self, feed: Feed) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", **self.stream_options(feed)
        )
        return self.messages(records)

    def send(self, feed: Feed, df: DataFrame, payload: Column) -> None:
        writer = df.select(payload.alias("value")).write
        writer.save(format="kafka", mode="append", **self.write_options(feed))
