"""Sales, customer and market basket analyses of the lake.

Unlike the saved reports, these count a line once even if its order, customer or product is
duplicated. Duplicate lines are still counted, except in basket analyses.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import cross_selling, customers, marts, sketches
from ordertide.operators.baskets import Baskets, get_purchased_items
from ordertide.plans.periods import REPORT_DAY
from ordertide.shop import Source, open_shop


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals per order id, including ids with no lines or no order row.

    One row per order_id with order_rows, customer_id (if all order rows agree), line_count,
    product_count, total_units and order_value. The last two are null if there are no lines.
    """
    return marts.order_totals(*open_shop(spark, source).tables(ORDERS, ORDER_ITEMS))


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily orders, units and revenue, with seven-day rolling and cumulative revenue.

    Each order is assigned to its earliest valid date. One row per order_day with orders, containing
    total_orders, units_sold, revenue, avg_order_value, revenue_7d and revenue_to_date.
    """
    return marts.build_daily_trend(
        *open_shop(spark, source).tables(ORDERS, ORDER_ITEMS)
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by month, city and category with all subtotals, for filters and drill-downs.

    Each cell has exact total_orders, units_sold and revenue. The rollup_level bitmask distinguishes
    subtotals from unknown values: 4, 2 and 1 mark order_month, city and category as rolled up.
    """
    return marts.sales_cube(*open_shop(spark, source).tables(*FEEDS))


def top_products_per_city(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank the best-selling products in each city.

    One row per city and sales_rank up to `places`, ranked by units_sold, then revenue, then
    product_id. A line counts once for each distinct city among its order's customers.
    """
    shop = open_shop(spark, source)
    return marts.top_products_per_city(
        *shop.tables(ORDERS, ORDER_ITEMS, CUSTOMERS), places
    )


def product_revenue_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify every product by revenue as A, B, C or unsold (ABC analysis).

    Class A covers the first 80% of positive revenue and B the next 15%. One row per product_id,
    with line_count, revenue, revenue_rank, revenue_class and cumulative_share.
    """
    return marts.classify_products_by_revenue(
        *open_shop(spark, source).tables(ORDER_ITEMS, PRODUCTS)
    )


def product_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returns per product, which the reports' net totals do not show.

    One row per product_id with a negative line: units sold and returned, value_returned,
    return_rate, and unmatched_units (units returned in excess of those bought in the same order).
    """
    return marts.aggregate_product_returns(open_shop(spark, source).table(ORDER_ITEMS))


def customer_rfm_scores(
    spark: SparkSession, source: Source, report_date: date = REPORT_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    One row per customer_id with an order up to `report_date`. Scores are exact quintiles of
    recency_days, total_orders and total_spent across all buyers; ties get the same score.
    """
    return customers.compute_rfm_scores(
        *open_shop(spark, source).tables(ORDERS, ORDER_ITEMS), report_date
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly cohort of new buyers who order again in each later month.

    One row per cohort_month and months_since, with active_customers, cohort_size and retention.
    """
    return customers.compute_cohort_retention(open_shop(spark, source).table(ORDERS))


def link_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Link accounts that belong to the same person across city changes and spelling variants.

    Accounts are linked if they ever shared a name and city, ignoring surrounding spaces and ASCII
    case. One row per customer_id, with person_id (the lowest id in its connected component) and
    account_count.
    """
    return customers.link_accounts(open_shop(spark, source).table(CUSTOMERS))


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling.

    One row per product_a < product_b with at least `min_orders` shared_orders. Orders of any size
    are included; returns and missing ids are excluded.
    """
    return cross_selling.find_frequent_pairs(_load_baskets(spark, source), min_orders)


def frequent_product_bundles(
    spark: SparkSession, source: Source, min_orders: int = 20
) -> DataFrame:
    """Find frequent itemsets of three or four products as candidates for bundles.

    One row per itemset contained in at least `min_orders` orders, with bundle (comma-separated
    product ids), bundle_size and the exact shared_orders count.
    """
    return cross_selling.find_frequent_bundles(_load_baskets(spark, source), min_orders)


def product_affinity_groups(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products are linked if they share at least `min_orders` orders and at least 10% of each
    one's orders. One row per purchased product_id, with group_id, group_size and link_count.
    """
    return cross_selling.find_affinity_groups(_load_baskets(spark, source), min_orders)


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall from stored daily sketches.

    Overwrites the `daily_buyers` table, whose sketches can be merged over any period. One row per
    period_kind and period_start, with the exact order_count and active_customers within about 1%.
    """
    shop = open_shop(spark, source)
    daily_sketches = sketches.build_daily_buyer_sketches(shop.table(ORDERS))
    return sketches.estimate_active_customers(
        shop.warehouse.replace("daily_buyers", daily_sketches)
    )


def approx_order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value percentiles per month.

    One row per order_month and percentile_level from 10 to 99, with the month's total_orders and
    order_value, which is an actual order's value with a rank error within about 0.02%.
    """
    return sketches.estimate_order_value_percentiles(
        *open_shop(spark, source).tables(ORDERS, ORDER_ITEMS)
    )


def _load_baskets(spark: SparkSession, source: Source) -> Baskets:
    return Baskets(get_purchased_items(open_shop(spark, source).table(ORDER_ITEMS)))
