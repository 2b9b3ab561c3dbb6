"""Transformations that pre-aggregate the lake's raw rows before reports join them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from ordertide.functions.fences import with_pushdown_barrier
from ordertide.functions.money import LINE_TOTAL_SQL
from ordertide.functions.sums import sum_or_zero, sum_columns
from ordertide.functions.times import order_time
from ordertide.operators.combine import union_all

AMOUNT_COLUMNS = ["units_sold", "revenue"]

# Approximate maximum number of lines per partition in `repartition_by_order_and_product`.
LINES_PER_TASK = 400_000


def select_line_amounts(lines: DataFrame, key: str = "order_id") -> DataFrame:
    """Select `key`, units_sold and revenue for each order line."""
    return lines.selectExpr(
        key, "quantity AS units_sold", f"{LINE_TOTAL_SQL} AS revenue"
    )


def aggregate_sales_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order lines by `keys` into line_count, units_sold and revenue."""
    return lines.groupBy(*keys).agg(
        expr("count(*) AS line_count"),
        expr("sum(quantity) AS units_sold"),
        expr(f"sum({LINE_TOTAL_SQL}) AS revenue"),
    )


def repartition_by_order_and_product(lines: DataFrame) -> DataFrame:
    """Repartition `lines` by order_id and product_id, scaling partitions with the row count.

    The key is nearly unique, so map-side aggregation would barely reduce the shuffle and would hold
    a whole file in memory. With a fixed partition count, groups per task would grow with the input.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(lines.count() // LINES_PER_TASK + 1, parallelism)
    return lines.repartition(num_partitions, "order_id", "product_id")


def timed_orders(orders: DataFrame) -> DataFrame:
    """Add order_time and order_day columns, both null if the date cannot be parsed."""
    parsed_orders = orders.withColumn("order_time", with_pushdown_barrier(order_time()))
    return parsed_orders.withColumn("order_day", expr("date(order_time)"))


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the order rows with a parseable date, adding order_time and order_day."""
    return timed_orders(orders).filter("order_time IS NOT NULL")


def get_earliest_orders(parsed_orders: DataFrame) -> DataFrame:
    """Keep the earliest row per order_id, null times last, breaking ties by lowest customer_id."""
    earliest = expr(
        "min(struct(order_time IS NULL, order_time, customer_id)) AS earliest"
    )
    return (
        parsed_orders.groupBy("order_id")
        .agg(earliest)
        .select("order_id", "earliest.customer_id", "earliest.order_time")
    )


def get_max_labels(rows: DataFrame, key: str, *labels: str) -> DataFrame:
    """Deduplicate by `key`, keeping the max `labels` tuple since the lake does not track recency."""
    max_labels = rows.groupBy(key).agg(F.max(struct(*labels)).alias("greatest"))
    return max_labels.select(key, "greatest.*")


def aggregate_order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the earliest order_day, units_sold and revenue for each order_id in either table.

    order_day is null if no order row has a valid date, and the sums are null if there are no lines.
    """
    return merge_order_sales(get_partial_order_sales(orders, lines))


def get_partial_order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order row's and line's contribution to `aggregate_order_sales`."""
    return union_all(
        [
            timed_orders(orders).select("order_id", "order_day"),
            select_line_amounts(lines),
        ]
    )


def merge_order_sales(parts: DataFrame) -> DataFrame:
    """Merge partial order sales by order_id, aggregating instead of joining to avoid skew."""
    earliest_day = expr("min(order_day) AS order_day")
    return parts.groupBy("order_id").agg(earliest_day, *sum_columns(*AMOUNT_COLUMNS))


def aggregate_daily_sales(order_sales: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_order_sales` by day, excluding lines with no dated order."""
    return (
        order_sales.filter("order_day IS NOT NULL")
        .groupBy("order_day")
        .agg(count("*").alias("total_orders"), *map(sum_or_zero, AMOUNT_COLUMNS))
    )
