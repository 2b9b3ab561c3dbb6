"""Shared streaming job support: checkpointing, triggers and fail-fast execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ordertide.feeds import Feed
from ordertide.operators.combine import union_all
from ordertide.operators.messages import decode_accepted_messages
from ordertide.session import scratch_scope
from ordertide.shop import Shop
from ordertide.streaming.live_table import MergeStrategy, LiveTable

COMMIT_INTERVAL = "10 seconds"


class StreamJob(ABC):
    """Reads a shop's topics from the earliest offset and maintains a result in its warehouse.

    Spark replays the last batch after a crash, so `store` must be idempotent. No job sets a
    watermark: producers guarantee no bound on lateness, and late messages must still be counted.
    """

    name: str
    output_mode = "append"

    def __init__(self, shop: Shop):
        self.shop = shop
        self.spark = shop.spark
        self.warehouse = shop.warehouse
        # Store the checkpoint and state together, since neither is valid without the other.
        self.folder = self.warehouse.folder / "_streams" / self.name

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def current(self) -> DataFrame:
        """Return the result to display while the stream is running."""
        return self.result()

    def prepare(self) -> None:
        """Initialize any tables or state needed before the first batch. Called on every start."""

    def start(self, interval: str | None = COMMIT_INTERVAL) -> StreamingQuery:
        """Start or resume, committing every `interval`. With None, stop once caught up."""
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.queryName(self.warehouse.full_name(self.name))
            .outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process the messages that have arrived since the last run, and return the result."""
        run_jobs([self], interval=None)
        return self.result()

    def rows(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's accepted, decoded messages."""
        return decode_accepted_messages(self.shop.topics.stream(feed), feed)

    def mixed_rows(self, *feeds: Feed) -> DataFrame:
        """Union the `rows` of several feeds, adding a topic column for `filter_by_topic`."""
        return union_all(
            self.rows(feed).withColumn("topic", lit(feed.name)) for feed in feeds
        )

    def live_table(
        self, name: str, schema: str, merge: MergeStrategy | None = None
    ) -> LiveTable:
        """Return a state table owned by this job, stored alongside its checkpoint."""
        return LiveTable(self.folder / name, schema, merge)

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append from within `store`. Replayed batches are skipped; a new query appends again."""
        query_name = self.warehouse.full_name(self.name)
        (query,) = (
            query for query in self.spark.streams.active if query.name == query_name
        )
        self.warehouse.append(table, df, str(query.id), batch_id)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)


def run_jobs(jobs: Iterable[StreamJob], interval: str | None = COMMIT_INTERVAL) -> None:
    """Run `jobs` until all terminate. On the first failure, stop the others and raise its error."""
    with ExitStack() as cleanup:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(interval))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.2)
            ]


def filter_by_topic(df: DataFrame, feed: Feed) -> DataFrame:
    """Filter the output of `StreamJob.mixed_rows` to a single feed."""
    return df.filter(f"topic = '{feed.name}'")
