"""The dashboard's saved reports.

Reports read the lake tables without deduplication, so a duplicate customer, order or product
double-counts its order lines. `revenue_reconciliation` quantifies the impact.
"""

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import reports
from ordertide.operators.saved_reports import open_dashboard, refresh_dashboard
from ordertide.shop import Source, open_shop


def total_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total revenue across all order lines.

    Returns one row with total_revenue: the exact sum of quantity times line price, or null if there
    are no lines. Returned items count negatively; lines of unknown orders or products are included.
    """
    return reports.total_revenue(open_shop(spark, source).table(ORDER_ITEMS))


def revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and revenue by customer name and city, sorted by revenue descending.

    Returns one row per customer_name and city that has an order with lines, so accounts sharing
    both are merged. total_orders counts distinct order ids; total_revenue includes duplicate rows.
    """
    shop = open_shop(spark, source)
    return reports.revenue_by_customer(*shop.tables(ORDERS, ORDER_ITEMS, CUSTOMERS))


def top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate units and revenue by product name and category, sorted by units descending.

    Returns the full ranking with no limit: product_name, category, units_sold and revenue. Lines
    whose product is not in the catalogue are excluded.
    """
    return reports.top_products(*open_shop(spark, source).tables(ORDER_ITEMS, PRODUCTS))


def orders_over_time(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count orders per minute, in chronological order.

    Returns one row per order_minute (UTC) that has an order, with its order_count. Unparseable
    dates are grouped in a final row with a null minute, or fail the report if `strict` is set.
    """
    return reports.orders_over_time(open_shop(spark, source).table(ORDERS), strict)


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and units by product category, sorted by revenue descending.

    Returns one row per category with sales, with revenue and units_sold. If a product is listed
    under two categories, its lines count towards both.
    """
    return reports.revenue_by_category(
        *open_shop(spark, source).tables(ORDER_ITEMS, PRODUCTS)
    )


def customer_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, units and spend by customer name and city, including those with no orders.

    total_orders includes orders without lines. total_items and total_spent are null if there are
    no lines. Rows are sorted by total_spent descending, nulls last.
    """
    shop = open_shop(spark, source)
    return reports.customer_order_summary(*shop.tables(ORDERS, ORDER_ITEMS, CUSTOMERS))


def refresh_saved_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Set up the dashboard and persist the full results of its six reports.

    Both setup and refresh register the reports, but each label is listed only once. Returns one
    row per report_label, with result_rows and the measure_total of its main column.
    """
    shop = open_shop(spark, source)
    open_dashboard(shop.warehouse)
    return refresh_dashboard(shop.warehouse, shop.lake())
