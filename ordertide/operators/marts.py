"""Sales marts by order, day, city and product. Orders, customers and products are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    desc,
    expr,
    try_divide,
    unix_date,
    when,
)

from ordertide.feeds import ORDER_ITEMS
from ordertide.functions.money import LINE_TOTAL_SQL
from ordertide.functions.sums import sum_or_zero, sum_columns
from ordertide.functions.times import month_start
from ordertide.operators.attribution import aggregate_city_product_sales
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.ordered import Sorted, sum_before, top_per_group
from ordertide.operators.sales import (
    repartition_by_order_and_product,
    get_earliest_orders,
    get_max_labels,
    select_line_amounts,
    aggregate_order_sales,
    aggregate_sales_by,
    aggregate_daily_sales,
    timed_orders,
)

# A product is in a class if the cumulative revenue of higher-ranked products is below this percentage.
REVENUE_CLASSES = {"A": 80, "B": 95}


def build_line_facts(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per order line, enriched with any matching order, customer and product.

    Orders are joined last, so their time and customer are shuffled once per order, not per line.
    The sort-merge join keeps an order's lines adjacent, so their shared values compress well.
    """
    headers_df = _build_order_headers(orders, customers).hint("merge")
    return lookup_join(
        _join_product_labels(lines, products), headers_df, "order_id", "left"
    ).selectExpr(
        *ORDER_ITEMS.columns,
        f"{LINE_TOTAL_SQL} AS line_value",
        "customer_id",
        "order_time",
        "customer_name",
        "city",
        "product_name",
        "category",
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return totals per order_id in either table. customer_id is null unless the order's rows agree."""
    sales_df = aggregate_sales_by(
        repartition_by_order_and_product(lines), "order_id", "product_id"
    )
    input_dfs = [sales_df, orders.select("order_id", "customer_id")]
    unique_customer_sql = (
        "IF(min(customer_id) = max(customer_id), min(customer_id), NULL)"
    )
    return (
        union_all(input_dfs)
        .groupBy("order_id")
        .agg(
            expr("count(customer_id) AS order_rows"),
            expr(f"{unique_customer_sql} AS customer_id"),
            expr("coalesce(sum(line_count), 0) AS line_count"),
            expr("count(product_id) AS product_count"),
            expr("sum(units_sold) AS total_units"),
            expr("sum(revenue) AS order_value"),
        )
    )


def build_daily_trend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return daily sales with average order value, rolling seven-day revenue and a running total."""
    # An unpartitioned window is safe here because its input has only one row per calendar day.
    day_window = Window.orderBy(unix_date("order_day"))
    return aggregate_daily_sales(aggregate_order_sales(orders, lines)).withColumns(
        {
            "avg_order_value": expr("revenue / total_orders"),
            "revenue_7d": F.sum("revenue").over(day_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(day_window),
        }
    )


def sales_cube(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by month, city and category with all subtotals.

    rollup_level is a bitmask of the rolled-up dimensions: month (4), city (2) and category (1). An
    order has one month and one city, so order counts are additive across those. Only categories
    overlap, and resolving that per order first avoids a distinct count over eight copies of the lines.
    """
    order_sales_df = (
        _join_product_labels(lines, products)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            expr("grouping(category) AS any_category"),
            expr("sum(quantity) AS units_sold"),
            expr(f"sum({LINE_TOTAL_SQL}) AS revenue"),
        )
    )
    headers_df = _build_order_headers(orders, customers).withColumn(
        "order_month", month_start("order_time")
    )
    category_cols = ["category", "any_category"]
    cells_df = (
        lookup_join(order_sales_df, headers_df, "order_id", "left")
        .groupBy("order_month", "city", *category_cols)
        .agg(expr("count(*) AS total_orders"), *sum_columns("units_sold", "revenue"))
    )
    grouping_sets = [
        ["order_month", "city", *category_cols],
        ["order_month", *category_cols],
        ["city", *category_cols],
        category_cols,
    ]
    rollup_level = expr(
        "grouping(order_month) * 4 + grouping(city) * 2 + any_category AS rollup_level"
    )
    measures = ("total_orders", "units_sold", "revenue")
    return (
        cells_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(rollup_level, *sum_columns(*measures))
        .select("rollup_level", "order_month", "city", "category", *measures)
    )


def top_products_per_city(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` products per city, ranked by units sold and then by revenue."""
    sales_df = aggregate_city_product_sales(orders, lines, customers)
    sort_order = [desc("units_sold"), desc("revenue"), asc("product_id")]
    return top_per_group(sales_df, "city", sort_order, limit, "sales_rank").select(
        "city", "sales_rank", "product_id", "units_sold", "revenue"
    )


def classify_products_by_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Run ABC analysis on the catalogue: A is the first 80% of revenue, B the next 15%, C the rest."""
    listed_df = products.selectExpr("product_id", "true AS listed")
    catalogue_df = (
        union_all([select_line_amounts(lines, "product_id"), listed_df])
        .groupBy("product_id")
        .agg(
            expr("max(listed) AS listed"),
            expr("count(revenue) AS line_count"),
            sum_or_zero("revenue"),
        )
        .filter("listed")
        .withColumn("earned", expr("greatest(revenue, 0)"))
    )
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    catalogue_df = catalogue_df.withColumn("highest_first", bitwise_not("revenue"))
    ranking = Sorted.of(catalogue_df, ["highest_first", "product_id"])
    total_revenue = ranking.rows.agg(sum_or_zero("earned")).first()[0]
    revenue_class = when(expr("line_count = 0"), "unsold")
    for name, percent in REVENUE_CLASSES.items():
        threshold = (total_revenue * percent - 1) // 100
        revenue_class = revenue_class.when(
            expr(f"earned > 0 AND earned_before <= {threshold}"), name
        )
    return ranking.scan(
        better=sum_before("1"), earned_before=sum_before("earned")
    ).select(
        "product_id",
        "line_count",
        "revenue",
        expr("better + 1 AS revenue_rank"),
        revenue_class.otherwise("C").alias("revenue_class"),
        expr(
            f"try_divide(earned_before + earned, {total_revenue}) AS cumulative_share"
        ),
    )


def aggregate_product_returns(lines: DataFrame) -> DataFrame:
    """Aggregate returned units and value for each product that has returns.

    A line with a negative quantity is a return or a correction. unmatched_units counts returned
    units in excess of those purchased in the same order, which may need investigation.
    """
    return (
        repartition_by_order_and_product(lines)
        .groupBy("order_id", "product_id")
        .agg(
            expr("sum(greatest(quantity, 0)) AS units_sold"),
            expr("-sum(least(quantity, 0)) AS units_returned"),
            expr(f"-sum(IF(quantity < 0, {LINE_TOTAL_SQL}, 0)) AS value_returned"),
        )
        .groupBy("product_id")
        .agg(
            expr("count_if(units_returned > 0) AS orders_with_returns"),
            *sum_columns("units_sold", "units_returned", "value_returned"),
            expr("sum(greatest(units_returned - units_sold, 0)) AS unmatched_units"),
        )
        .filter("units_returned > 0")
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )


def _build_order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    labels_df = get_max_labels(customers, "customer_id", "customer_name", "city")
    return lookup_join(
        get_earliest_orders(timed_orders(orders)), labels_df, "customer_id", "left"
    )


def _join_product_labels(lines: DataFrame, products: DataFrame) -> DataFrame:
    labels_df = get_max_labels(products, "product_id", "product_name", "category")
    return lookup_join(lines, labels_df, "product_id", "left")
