"""The six reports of the sales dashboard.

The reports do not deduplicate the lake: a customer, order or product that was sent twice counts
its lines twice. They weight the totals by duplicate counts instead of using many-to-many joins,
so a heavily duplicated id does not cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from ordertide.functions.money import LINE_TOTAL_SQL
from ordertide.functions.sums import weighted_sum_columns
from ordertide.functions.times import order_time, time_bucket_start, time_bucket
from ordertide.operators.attribution import (
    NAME_AND_CITY,
    aggregate_account_sales,
    name_totals,
)
from ordertide.operators.combine import lookup_join
from ordertide.operators.copies import with_unit_counts
from ordertide.operators.sales import (
    AMOUNT_COLUMNS,
    select_line_amounts,
    aggregate_sales_by,
)

NAME_AND_CATEGORY = ["product_name", "category"]


def total_revenue(lines: DataFrame) -> DataFrame:
    """Return one row with the total value of all order lines, which is null if there are none."""
    return lines.selectExpr(f"sum({LINE_TOTAL_SQL}) AS total_revenue")


def revenue_by_customer(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count orders with lines and sum revenue per customer name and city, highest revenue first."""
    return format_customer_revenue(_aggregate_customer_totals(orders, lines, customers))


def customer_order_summary(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return order count, units and spend per customer name and city, highest spend first."""
    return format_customer_summary(_aggregate_customer_totals(orders, lines, customers))


def top_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units and revenue per product name and category with sales, most units first."""
    return product_sales(lines, products, *NAME_AND_CATEGORY).orderBy(
        desc("units_sold")
    )


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and units per category with sales, highest revenue first."""
    totals = product_sales(lines, products, "category")
    return totals.select("category", "revenue", "units_sold").orderBy(desc("revenue"))


def orders_over_time(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Count order rows per minute in time order. Unparseable dates sort last, or fail if `strict`."""
    return orders_per_minute(orders, strict).orderBy(asc_nulls_last("order_minute"))


def orders_per_minute(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Compute `orders_over_time` without the sort, so it also works on streaming DataFrames."""
    return (
        orders.withColumn("order_time", order_time(strict=strict))
        .withColumn("minute", time_bucket("order_time", 1))
        .groupBy("minute")
        .agg(expr("count(*) AS order_count"))
        .select(time_bucket_start("minute", 1).alias("order_minute"), "order_count")
    )


def product_sales(lines: DataFrame, products: DataFrame, *group_cols: str) -> DataFrame:
    """Sum units_sold and revenue by product `group_cols`, aggregating lines before the join."""
    return product_totals(
        aggregate_sales_by(lines, "product_id"), with_unit_counts(products), *group_cols
    )


def product_totals(
    sales: DataFrame, product_counts: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum per-product `sales` by `group_cols`, weighted by the row counts in `product_counts`."""
    return (
        lookup_join(product_counts, sales, "product_id")
        .groupBy(*group_cols)
        .agg(*weighted_sum_columns(*AMOUNT_COLUMNS))
    )


def format_customer_revenue(totals: DataFrame) -> DataFrame:
    """Format the output of `name_totals` as the `revenue_by_customer` report."""
    return (
        totals.filter("revenue IS NOT NULL")
        .selectExpr(
            *NAME_AND_CITY,
            "orders_with_lines AS total_orders",
            "revenue AS total_revenue",
        )
        .orderBy(desc("total_revenue"))
    )


def format_customer_summary(totals: DataFrame) -> DataFrame:
    """Format the output of `name_totals` as the `customer_order_summary` report."""
    metric_exprs = (
        "all_orders AS total_orders",
        "units_sold AS total_items",
        "revenue AS total_spent",
    )
    return totals.selectExpr(*NAME_AND_CITY, *metric_exprs).orderBy(
        desc_nulls_last("total_spent")
    )


def get_shared_aggregates(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> list[DataFrame]:
    """Return the aggregates shared by several reports. Cache them to avoid recomputation."""
    return [
        _aggregate_customer_totals(orders, lines, customers),
        aggregate_sales_by(lines, "product_id"),
    ]


def _aggregate_customer_totals(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    sales = aggregate_account_sales(
        with_unit_counts(orders), select_line_amounts(lines)
    )
    return name_totals(sales, with_unit_counts(customers))
