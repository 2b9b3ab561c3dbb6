"""The four append-only lake tables of a warehouse."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, posexplode

from ordertide.feeds import FEEDS, Feed
from ordertide.operators.combine import union_all
from ordertide.session import run_concurrently
from ordertide.sources.warehouse import Warehouse

_HISTORY_COMMIT = "history"


def set_up_lake(warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS) -> None:
    """Create any missing lake tables. Idempotent: existing tables are not replaced or truncated."""
    for feed in feeds:
        column_defs = (f"{field.name} {field.type} NOT NULL" for field in feed.fields)
        warehouse.create_table(feed.name, ", ".join(column_defs))


def import_history(warehouse: Warehouse, history: Mapping[Feed, DataFrame]) -> None:
    """Seed the lake tables with historical data. Each table is seeded at most once."""

    def import_feed(feed: Feed) -> None:
        set_up_lake(warehouse, [feed])
        warehouse.append(feed.name, history[feed], _HISTORY_COMMIT)

    run_concurrently(warehouse.spark, import_feed, history)


def read_imported_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the rows that a lake table was seeded with, excluding those ingested from its topic."""
    set_up_lake(warehouse, [feed])
    return warehouse.committed(feed.name, _HISTORY_COMMIT)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table in the catalog, with the table's row count."""

    def describe_table(name: str) -> DataFrame:
        table_df = warehouse.table(name)
        columns = lit([list(name_and_type) for name_and_type in table_df.dtypes])
        return table_df.agg(
            lit(name).alias("table_name"),
            columns.alias("columns"),
            count("*").alias("rows"),
        )

    summary_df = union_all(map(describe_table, warehouse.table_names()))
    return summary_df.select("*", posexplode("columns")).selectExpr(
        "table_name",
        "pos + 1 AS column_number",
        "col[0] AS column_name",
        "col[1] AS data_type",
        "rows AS row_count",
    )
