"""Streaming queries that run until caught up. `ordertide live` runs the same jobs continuously.

All of them skip invalid messages, persist their results and resume after a restart. Late data is
never dropped, so results do not depend on micro-batch boundaries or arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from ordertide.shop import Source, open_shop
from ordertide.streaming import (
    aggregates,
    current_rows,
    joined_totals,
    order_matching,
    sessions,
)


def stream_total_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total revenue from the order line stream.

    One row with line_count, total_units and total_revenue. The sums are null until a line arrives.
    """
    return aggregates.TotalRevenue(open_shop(spark, source)).catch_up()


def stream_orders_over_time(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per minute of event time, updating earlier counts as late orders arrive.

    The result matches `orders_over_time` over the order topic.
    """
    return aggregates.OrdersOverTime(open_shop(spark, source)).catch_up()


def stream_top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products using a stream-static join of order lines to the lake's products.

    The result matches `top_products`. Each line is joined once, on arrival, and is dropped if its
    product is not in the lake at that time.
    """
    return aggregates.TopProducts(open_shop(spark, source)).catch_up()


def stream_revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue by category from the order line and product streams, in any arrival order.

    The result matches `revenue_by_category` over the two topics: a line is counted once its product
    arrives, and a duplicate product message counts its earlier lines again.
    """
    return joined_totals.RevenueByCategory(open_shop(spark, source)).catch_up()


def stream_revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue by customer from the customer, order and order line streams.

    The result matches `revenue_by_customer` over the three topics.
    """
    return joined_totals.RevenueByCustomer(open_shop(spark, source)).catch_up()


def stream_customer_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the per-customer summary from the customer, order and order line streams.

    The result matches `customer_order_summary` over the three topics. A row is updated whenever
    one of its orders or lines arrives, however late.
    """
    return joined_totals.CustomerOrderSummary(open_shop(spark, source)).catch_up()


def stream_order_line_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join lines to orders published within an hour of them, to avoid false matches on reused ids.

    Appends to and returns the table `matched_lines`: one row per order_offset and line_offset, with
    the order's fields and the line's product_id, quantity and line_value.
    """
    return order_matching.OrderLineMatch(open_shop(spark, source)).catch_up()


def stream_orders_without_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Alert on orders with no matching order line within an hour before or after.

    One row per unmatched order message: order_offset, published_at, order_id and customer_id.
    Because the input is bounded here, orders whose match window is still open are included.
    """
    return order_matching.OrdersWithoutLines(open_shop(spark, source)).catch_up()


def stream_dedupe_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate orders during ingestion so that retries do not inflate reports.

    Appends to and returns the table `distinct_orders`. Decoded rows are compared on all columns, so
    a reused id with a different customer or date is a separate order.
    """
    return current_rows.DistinctOrders(open_shop(spark, source)).catch_up()


def stream_customer_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each customer's orders with a 30-minute inactivity gap.

    One row per customer_id and session_start, including open sessions, with session_end and
    total_orders (a distinct count). A late order can merge two sessions.
    """
    return sessions.CustomerSessions(open_shop(spark, source)).catch_up()


def stream_trending_products(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the five best-selling products in each sliding 24-hour window.

    Windows slide every six hours and use the line's publish time. One row per window_start and
    sales_rank, with product_id, units_sold net of returns, and line_count.
    """
    return aggregates.TrendingProducts(open_shop(spark, source)).catch_up()


def stream_ingest_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count accepted and rejected messages per topic and hour, alerting on rejection spikes.

    One row per topic and publish_hour, with messages, accepted, rejected and payload_bytes. alert
    is set when at least 3 messages were rejected and the rejection rate exceeds 10%.
    """
    return aggregates.IngestHealth(open_shop(spark, source)).catch_up()


def approx_stream_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Track heavy-hitter products by line count, in fixed memory regardless of catalogue size.

    Returns every product_id that appears on at least 0.1% of total_lines. line_estimate never
    undercounts, and overcounts by less than 0.05% of total_lines.
    """
    return aggregates.BestSellers(open_shop(spark, source)).catch_up()
