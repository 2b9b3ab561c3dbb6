"""Approximate distinct counts and percentiles using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
)

from ordertide.functions.times import month_start
from ordertide.operators.sales import get_dated_orders, aggregate_order_sales

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The KLL sketch is exact up to this many values; beyond that, its rank error is within 0.02%.
KLL_SIZE = 16384


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order row count and an HLL sketch of customer ids for each order day."""
    return (
        get_dated_orders(orders)
        .groupBy("order_day")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week (starting Monday), month and overall.

    `daily_sketches` is the output of `build_daily_buyer_sketches`.
    """
    periods = expr("""stack(4,
            'day', order_day,
            'week', trunc(order_day, 'week'),
            'month', trunc(order_day, 'month'),
            'all', NULL) AS (period_kind, period_start)""")
    return (
        daily_sketches.select(periods, "order_count", "buyers")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def estimate_order_value_percentiles(
    orders: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles per month. Each estimate is an actual order's value."""
    monthly_sketches = (
        aggregate_order_sales(orders, lines)
        .dropna(subset=["order_day", "revenue"])
        .groupBy(month_start("order_day").alias("order_month"))
        .agg(
            count("*").alias("total_orders"),
            kll_sketch_agg_bigint("revenue", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    return monthly_sketches.select(
        "*", by_percentile.alias("percentile_level", "order_value")
    ).select("order_month", "percentile_level", "total_orders", "order_value")
