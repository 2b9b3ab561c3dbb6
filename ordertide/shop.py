"""Access to a shop's data: its lake tables, its topics and the warehouse that jobs write to."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import FEEDS, Feed
from ordertide.operators.messages import decode_accepted_messages
from ordertide.session import configure, work_folder
from ordertide.sources.folders import Folder
from ordertide.sources.lake import import_history, set_up_lake
from ordertide.sources.topics import FolderTopics, Topics
from ordertide.sources.warehouse import DEFAULT_NAMESPACE, ParquetWarehouse, Warehouse


class Shop:
    """The data sources and sinks of one shop.

    A live shop has `topics` and a `warehouse`, where ingestion maintains the lake tables.

    An `export` is a folder with a `lake_<feed>.parquet` and a `topic_<feed>.parquet` per feed. If
    given, it supplies the lake tables, and also the topics unless `topics` is set. Exports are
    read-only: without a warehouse, jobs write to a new namespace in the shared work folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        export: str | None = None,
        topics: Topics | None = None,
        warehouse: Warehouse | None = None,
    ):
        self.spark = configure(spark)
        self._export = export
        self._topics = topics
        self._warehouse = warehouse

    @cached_property
    def topics(self) -> Topics:
        """The input topics."""
        if not (self._topics or self._export):
            raise ValueError(
                "this job reads messages, but the shop has no topics and no export"
            )
        return self._topics or FolderTopics(self.spark, self._export)

    @cached_property
    def outbox(self) -> Topics:
        """The output topics. Defaults to scratch topics in the shared work folder."""
        return self._topics or scratch_topics(self.spark)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse. Defaults to a scratch warehouse in the shared work folder."""
        return self._warehouse or scratch_warehouse(self.spark)

    def table(self, feed: Feed) -> DataFrame:
        """Read the committed rows of a lake table."""
        if self._export:
            table_folder = (
                Folder(self.spark, self._export) / f"lake_{feed.name}.parquet"
            )
            return table_folder.read(feed.schema)
        set_up_lake(self.warehouse, [feed])
        return self.warehouse.table(feed.name)

    def tables(self, *feeds: Feed) -> list[DataFrame]:
        """Read the lake tables for `feeds`, in the order given."""
        return [self.table(feed) for feed in feeds]

    def lake(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the lake tables keyed by feed."""
        return {feed: self.table(feed) for feed in feeds}

    def sent(self, *feeds: Feed) -> list[DataFrame]:
        """Read and decode the accepted messages currently in each feed's topic."""
        return [
            decode_accepted_messages(self.topics.read(feed), feed) for feed in feeds
        ]

    def load_lake(self, feeds: Iterable[Feed] = FEEDS) -> Warehouse:
        """Set up the warehouse's lake tables for appends, seeded from the export if one is set."""
        if self._export:
            import_history(self.warehouse, self.lake(feeds))
        else:
            set_up_lake(self.warehouse, feeds)
        return self.warehouse


# The input to a query: a Shop or the path to an export folder.
Source = Shop | str


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return `source` if it is already a Shop; otherwise create one from the export path."""
    return source if isinstance(source, Shop) else Shop(spark, export=str(source))


def scratch_topics(spark: SparkSession) -> FolderTopics:
    """Return empty file-backed topics in the shared work folder."""
    return FolderTopics(spark, work_folder(spark, "topics").path)


def scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Return an empty namespace in the shared work folder, named "db" plus a unique suffix."""
    folder = work_folder(spark, DEFAULT_NAMESPACE)
    return ParquetWarehouse(spark, folder.parent.path, namespace=folder.name)
