"""Jobs that maintain the lake and build derived tables. All of them are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import curation, maintenance, marts, temporal
from ordertide.shop import Source, open_shop
from ordertide.streaming.current_rows import CurrentCustomers
from ordertide.streaming.joined_totals import DailySales


def backfill_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Re-read the order line topic and insert only the rows missing from the lake.

    Use this after losing the ingestion checkpoint. Ids are reused, so rows are compared on all
    columns. Returns each inserted row once, with the first_offset at which it was published.
    """
    shop = open_shop(spark, source)
    lake = shop.load_lake([ORDER_ITEMS])
    return maintenance.backfill(lake, ORDER_ITEMS, shop.topics.read(ORDER_ITEMS))


def dedupe_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Write a copy of the order lines without the exact duplicates caused by replays.

    Overwrites and returns the table `distinct_order_items`: each distinct line with its number of
    copies. Lines that share an id but differ in other columns are all kept.
    """
    shop = open_shop(spark, source)
    return maintenance.write_deduplicated(
        shop.warehouse, "distinct_order_items", shop.table(ORDER_ITEMS)
    )


def curate_lake_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Write clean lake tables that join without revenue loss or fan-out; quarantine other rows.

    Overwrites the tables `clean_<feed>` and `quarantined_<feed>`. Returns one row per table_name
    and outcome (clean, repeat, lost_id, unreadable_date, id_conflict or orphan), with row_count,
    distinct_ids and, for order lines, line_value.
    """
    shop = open_shop(spark, source)
    return curation.curate(shop.warehouse, shop.lake())


def lake_file_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Report row and file statistics for each lake table to show when it needs compaction.

    Returns one row per table_name, with row_count, files, small_files (under 32 MB),
    rows_in_small_files and total_bytes.
    """
    return maintenance.describe_file_layout(open_shop(spark, source).lake())


def compact_orders_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the small files from frequent commits into an orders table partitioned by day.

    Overwrites the table `orders_by_day` only if the new row count matches the source. Returns one
    row per order_day (null for unparseable dates), with row, order and file counts and time range.
    """
    shop = open_shop(spark, source)
    compacted_df = maintenance.compact_by_day(
        shop.warehouse, "orders_by_day", shop.table(ORDERS)
    )
    return maintenance.describe_day_partitions(compacted_df)


def order_line_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Write a denormalized fact table of order lines, orders, customers and products, for charts.

    Overwrites and returns the table `order_line_facts`. No line is dropped or duplicated: each gets
    its earliest order row and the maximum customer and product labels, or nulls if unmatched.
    """
    shop = open_shop(spark, source)
    return shop.warehouse.replace(
        "order_line_facts", marts.build_line_facts(*shop.tables(*FEEDS))
    )


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write the SCD Type 2 history of each product's list price.

    Overwrites and returns the table `product_price_history`: one row per product_id and
    version_number, with price, valid_from, valid_to (null while current) and the message count.
    """
    shop = open_shop(spark, source)
    history_df = temporal.build_change_history(
        *shop.sent(PRODUCTS), "product_id", "price"
    )
    return shop.warehouse.replace("product_price_history", history_df)


def customer_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name and city.

    Reads the topic because the lake does not record the order of updates. Overwrites and returns
    the table `customer_change_history`, which is structured like `product_price_history`.
    """
    shop = open_shop(spark, source)
    history_df = temporal.build_change_history(
        *shop.sent(CUSTOMERS), "customer_id", "customer_name", "city"
    )
    return shop.warehouse.replace("customer_change_history", history_df)


def resolve_reused_order_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Match each order line to its order, even when producers reset their order id sequence.

    Returns one row per line message, joined on order id to the order message nearest in publish
    time, or nulls if unmatched. candidate_orders is the number of distinct orders with that id.
    """
    return temporal.match_nearest_orders(
        *open_shop(spark, source).sent(ORDER_ITEMS, ORDERS)
    )


def upsert_current_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the topic into a table with one current row per customer, seeded from the lake.

    Keeps the message with the highest offset, regardless of arrival order. Each row has that
    last_offset and a change_kind relative to the lake: inserted, updated or unchanged.
    """
    return CurrentCustomers(open_shop(spark, source)).catch_up()


def incremental_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update daily sales from the topics, restating past days for late data.

    Returns one row per order_day with total_orders, units_sold and revenue, seeded from the lake.
    Each order is assigned to its earliest day, and its lines are counted once that day is known.
    """
    shop = open_shop(spark, source)
    return DailySales(shop, history=shop.tables(ORDERS, ORDER_ITEMS)).catch_up()
