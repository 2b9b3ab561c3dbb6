"""Test that sketch estimates stay within their documented error bounds."""

import bisect
from collections import defaultdict

import pytest

from ordertide.operators import sketches
from ordertide.plans import analytics, sql
from tests.support import run_sql

EXACT_BUYERS_SQL = """
SELECT kind, CASE WHEN kind <> 'all' THEN date_trunc(kind, order_day)::DATE END,
    count(*), count(DISTINCT customer_id)
FROM timed_lake_orders, unnest(['day', 'week', 'month', 'all']) AS kinds(kind)
WHERE order_day IS NOT NULL GROUP BY ALL
"""

ORDER_VALUES_SQL = """
SELECT date_trunc('month', day)::DATE, sum(quantity::BIGINT * price) AS value
FROM (SELECT order_id, min(order_day) AS day FROM timed_lake_orders GROUP BY ALL)
JOIN lake_order_items USING (order_id)
WHERE day IS NOT NULL GROUP BY order_id, day ORDER BY value
"""


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    _, rows = run_sql(data_dir, sql.with_views(EXACT_BUYERS_SQL))
    exact_counts = {row[:3]: row[3] for row in rows}
    estimates = analytics.approx_active_customers(spark, data_dir).collect()
    approx_counts = {row[:3]: row[3] for row in estimates}
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[period] - count) <= max(2, count / 20)
        for period, count in exact_counts.items()
    )


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_month = defaultdict(list)
    for month, value in run_sql(data_dir, sql.with_views(ORDER_VALUES_SQL))[1]:
        values_by_month[month].append(value)
    estimates = analytics.approx_order_value_percentiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values_by_month)
    for month, percentile, order_count, value in estimates:
        values = values_by_month[month]
        assert order_count == len(values) and value in values
        assert (
            bisect.bisect_left(values, value)
            <= (percentile / 100 + 0.001) * order_count
        )
        assert (
            bisect.bisect_right(values, value)
            >= (percentile / 100 - 0.001) * order_count
        )


def test_percentile_error_bound_holds_after_sketch_compression(spark):
    ids_df = spark.range(1_000_000, numPartitions=8)
    orders_df = ids_df.selectExpr("id AS order_id", "'2025-07-01' AS order_date")
    order_items_df = ids_df.selectExpr(
        "id AS order_id", "1 AS quantity", "int(id) AS price"
    )
    for row in sketches.estimate_order_value_percentiles(
        orders_df, order_items_df
    ).collect():
        assert abs(row.order_value - row.percentile_level * 10_000) <= 1000
