"""Run the ingest, the reports and every other job of a shop."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import FEEDS, Feed
from ordertide.operators import adhoc, maintenance
from ordertide.operators.publishing import publish
from ordertide.operators.salvage import salvaged_messages
from ordertide.operators.saved_reports import (
    DASHBOARD_REPORTS,
    open_dashboard,
    refresh_dashboard,
)
from ordertide.plans import all_queries
from ordertide.session import STARTUP_SETTINGS
from ordertide.shop import Shop
from ordertide.sources.lake import describe_tables, set_up_lake
from ordertide.sources.topics import FolderTopics, KafkaTopics, Topics
from ordertide.sources.warehouse import (
    DEFAULT_NAMESPACE,
    IcebergWarehouse,
    ParquetWarehouse,
    Warehouse,
)
from ordertide.streaming.ingest import run_ingest
from ordertide.streaming.ingest_status import get_commit_history
from ordertide.streaming.jobs import COMMIT_INTERVAL, run_jobs
from ordertide.streaming.live_jobs import LIVE_JOBS

ICEBERG_CATALOG = "iceberg"

_FEED_NAMES = [feed.name for feed in FEEDS]

# The jobs do not depend on the zone, but date_trunc and the like in a user's own SQL do.
_UTC_SESSION_CONFIG = {"spark.sql.session.timeZone": "UTC"}

# What a command may need, each with the options of which one must be given.
_WAREHOUSE_OPTIONS = ("warehouse",)
_LAKE_OPTIONS = ("warehouse", "export")
_MESSAGE_SINK_OPTIONS = ("topics", "kafka")
_MESSAGE_SOURCE_OPTIONS = (*_MESSAGE_SINK_OPTIONS, "export")


class Commands:
    """One method per command. Its docstring is the help text, and rows it returns are shown."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    def set_up(self) -> None:
        """Create the absent lake tables, from --export if given, and register the reports."""
        open_dashboard(self._shop.load_lake(self._feeds))

    def namespaces(self) -> None:
        """List the namespaces of the catalog."""
        print(*self._shop.warehouse.namespaces(), sep="\n")

    def tables(self) -> DataFrame:
        """List the tables with their columns and row counts."""
        return describe_tables(self._with_all_tables())

    def publish(self) -> None:
        """Send every row of the lake tables to its topic."""
        publish(self._shop.lake(self._feeds), self._shop.outbox)

    def send(self) -> None:
        """Send each line of a text file, or of a folder of them, to a topic as it is."""
        (feed,) = self._feeds
        lines = self._shop.spark.read.text(self.options.path)
        self._shop.outbox.send(feed, lines, lines["value"])

    def ingest(self) -> None:
        """Append the topics' messages to the lake tables."""
        added = self.options.optional_field
        if unknown := {name for name, _ in added}.difference(self.options.feeds):
            raise SystemExit(f"not among the ingested feeds: {', '.join(unknown)}")
        optional = {
            feed: [field for name, field in added if name == feed.name]
            for feed in FEEDS
        }
        run_ingest(self._shop, self._feeds, self.options.interval, optional)

    def commits(self) -> DataFrame:
        """List the ingest's commits with their backlog and delay, the latest first."""
        return get_commit_history(self._shop, self._feeds).orderBy(
            "committed_at", ascending=False
        )

    def backfill(self) -> None:
        """Insert the rows of the topics that the lake tables lack."""
        set_up_lake(self._shop.warehouse, self._feeds)
        for feed in self._feeds:
            messages = self._shop.topics.read(feed)
            if self.options.salvaged:
                messages = salvaged_messages(messages, feed)
            inserted = maintenance.backfill(self._shop.warehouse, feed, messages)
            print(f"{feed.name}: {inserted.count()} rows inserted")

    def report(self) -> DataFrame:
        """Refresh one saved report, or all of them."""
        return refresh_dashboard(
            self._shop.warehouse, self._shop.lake(), self.options.label
        )

    def live(self) -> None:
        """Keep live results current."""
        jobs = (LIVE_JOBS[name](self._shop) for name in self.options.names)
        run_jobs(jobs, self.options.interval)

    def show(self) -> DataFrame:
        """Show a live result as it stands."""
        return LIVE_JOBS[self.options.name](self._shop).current()

    def sql(self) -> DataFrame:
        """Answer a statement of Spark SQL over the warehouse's tables. Writes are refused."""
        statement = self.options.statement
        allow_writes = self.options.allow_writes
        try:
            return adhoc.execute_sql(self._with_all_tables(), statement, allow_writes)
        except adhoc.WriteRefused as refusal:
            raise SystemExit(
                f"{refusal}; --allow-writes runs it all the same"
            ) from None

    def queries(self) -> None:
        """List the ready-made queries."""
        for name, query in all_queries().items():
            settings = (
                f"[{key}={value}]" for key, value in _get_default_params(query).items()
            )
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}", *settings)

    def describe(self) -> None:
        """Tell what a ready-made query returns."""
        print(inspect.getdoc(all_queries()[self.options.name]))

    def query(self) -> DataFrame:
        """Run a ready-made query."""
        query = all_queries()[self.options.name]
        defaults = _get_default_params(query)
        arguments = {}
        for key, text in self.options.settings:
            if key not in defaults:
                raise SystemExit(f"{self.options.name} has no setting {key!r}")
            parse = (
                date.fromisoformat if isinstance(defaults[key], date) else json.loads
            )
            arguments[key] = parse(text.lower())
        return query(self._shop.spark, self._shop, **arguments)

    @cached_property
    def _shop(self) -> Shop:
        settings = {
            **STARTUP_SETTINGS,
            **_UTC_SESSION_CONFIG,
            **dict(self.options.conf),
        }
        builder = SparkSession.builder.appName("ordertide").config(map=settings)
        if self.options.iceberg_rest:
            catalog = (
                ICEBERG_CATALOG,
                self.options.iceberg_rest,
                self.options.warehouse,
            )
            builder = builder.config(
                map=IcebergWarehouse.rest_catalog_settings(*catalog)
            )
        spark = builder.getOrCreate()
        return Shop(
            spark, self.options.export, self._topics(spark), self._warehouse(spark)
        )

    def _warehouse(self, spark: SparkSession) -> Warehouse | None:
        root = self.options.warehouse
        namespace = self.options.namespace
        if self.options.iceberg_rest:
            return IcebergWarehouse(spark, root, f"{ICEBERG_CATALOG}.{namespace}")
        return ParquetWarehouse(spark, root, namespace) if root else None

    def _topics(self, spark: SparkSession) -> Topics | None:
        folder = self.options.topics
        source_options = dict(self.options.topic_option)
        if self.options.kafka:
            return KafkaTopics(spark, self.options.kafka, source_options)
        return FolderTopics(spark, folder, source_options) if folder else None

    @property
    def _feeds(self) -> list[Feed]:
        return [feed for feed in FEEDS if feed.name in self.options.feeds]

    def _with_all_tables(self) -> Warehouse:
        warehouse = self._shop.warehouse
        if isinstance(warehouse, ParquetWarehouse):
            warehouse.recover_tables()
        set_up_lake(warehouse)
        return warehouse


def build_parser() -> argparse.ArgumentParser:
    """Options that say where the data lies come first, then a command with its own."""
    top = argparse.ArgumentParser(prog="ordertide", description=__doc__)
    top.add_argument(
        "--warehouse", metavar="FOLDER", help="where tables and stream progress lie"
    )
    top.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="of the tables (%(default)s)"
    )
    top.add_argument(
        "--iceberg-rest", metavar="URI", help="keep tables in this Iceberg catalog"
    )
    top.add_argument(
        "--export", metavar="FOLDER", help="read lake tables and topics from files"
    )
    source = top.add_mutually_exclusive_group()
    source.add_argument(
        "--topics", metavar="FOLDER", help="topics kept as Parquet files"
    )
    source.add_argument(
        "--kafka", metavar="SERVERS", help="topics on these Kafka brokers"
    )
    pair = {"type": _key_and_value, "metavar": "KEY=VALUE"}
    pairs = {"action": "append", "default": [], **pair}
    top.add_argument(
        "--topic-option", help="an option of the Kafka or file source", **pairs
    )
    top.add_argument("--conf", help="a Spark setting", **pairs)
    top.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    top.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to a new folder"
    )
    commands = top.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, *needs: tuple[str, ...], feeds=False, stream=False):
        sub = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(method=method, needs=needs)
        if feeds:
            sub.add_argument(
                "--feeds", nargs="+", choices=_FEED_NAMES, default=_FEED_NAMES
            )
        if stream:
            sub.add_argument(
                "--interval", default=COMMIT_INTERVAL, help="time between commits"
            )
            once = {"dest": "interval", "action": "store_const", "const": None}
            sub.add_argument("--once", help="stop when caught up", **once)
        return sub

    command(Commands.set_up, _WAREHOUSE_OPTIONS, feeds=True)
    command(Commands.namespaces, _WAREHOUSE_OPTIONS)
    command(Commands.tables, _WAREHOUSE_OPTIONS)
    command(Commands.publish, _MESSAGE_SINK_OPTIONS, _LAKE_OPTIONS, feeds=True)
    send = command(Commands.send, _MESSAGE_SINK_OPTIONS)
    send.add_argument("feeds", nargs=1, choices=_FEED_NAMES)
    send.add_argument("path")
    ingest = command(
        Commands.ingest,
        _MESSAGE_SOURCE_OPTIONS,
        _WAREHOUSE_OPTIONS,
        feeds=True,
        stream=True,
    )
    ingest.add_argument(
        "--optional-field", help="FEED=NAME: store a new field as text", **pairs
    )
    command(Commands.commits, _MESSAGE_SOURCE_OPTIONS, _WAREHOUSE_OPTIONS, feeds=True)
    backfill = command(
        Commands.backfill, _MESSAGE_SOURCE_OPTIONS, _WAREHOUSE_OPTIONS, feeds=True
    )
    backfill.add_argument(
        "--salvaged", action="store_true", help="use mended rejected messages"
    )
    labels = [report.label for report in DASHBOARD_REPORTS]
    command(Commands.report, _LAKE_OPTIONS).add_argument(
        "label", nargs="?", choices=labels
    )
    live = command(
        Commands.live, _MESSAGE_SOURCE_OPTIONS, _WAREHOUSE_OPTIONS, stream=True
    )
    live.add_argument("names", nargs="+", choices=LIVE_JOBS)
    command(Commands.show, _WAREHOUSE_OPTIONS).add_argument("name", choices=LIVE_JOBS)
    sql = command(Commands.sql, _WAREHOUSE_OPTIONS)
    sql.add_argument("statement")
    sql.add_argument(
        "--allow-writes", action="store_true", help="let the statement change tables"
    )
    command(Commands.queries)
    command(Commands.describe).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    query = command(Commands.query, _LAKE_OPTIONS)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("settings", nargs="*", **pair)
    return top


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or write the rows that it returns."""
    options = build_parser().parse_args(arguments)
    for places in (
        *options.needs,
        *([_WAREHOUSE_OPTIONS] if options.iceberg_rest else []),
    ):
        if not any(getattr(options, place) for place in places):
            raise SystemExit(f"this command needs --{' or --'.join(places)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    rows = options.method(Commands(options))
    if rows is not None and options.output:
        rows.write.parquet(options.output)
    elif rows is not None:
        rows.show(options.rows, truncate=False)


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_default_params(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        each.name: each.default for each in parameters if each.default is not each.empty
    }
