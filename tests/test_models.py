"""The models outperform simple baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr

from ordertide.feeds import ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.models import categories, demand, recommendations, repeat_purchase
from ordertide.operators.sales import timed_orders
from ordertide.plans import predictions, sql
from ordertide.plans.periods import (
    FIRST_DAY,
    LAST_FOUR_WEEKS_START,
    LAST_TWO_WEEKS_START,
)
from ordertide.shop import Shop
from tests.support import assert_matches_sql, to_multiset, make_dataframe, run_sql

BUYER_TOTALS_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0) AS total_items,
    coalesce(sum(quantity::BIGINT * price), 0) AS total_spent
FROM (SELECT DISTINCT customer_id, order_id FROM lake_orders)
LEFT JOIN lake_order_items USING (order_id) GROUP BY ALL
"""

ORDER_HISTORY_SQL = """
SELECT customer_id, count(DISTINCT order_id) FILTER (order_day < '2025-06-09') AS past_orders,
    DATE '2025-06-09' - max(order_day) FILTER (order_day < '2025-06-09') AS recency_days,
    bool_or(order_day BETWEEN '2025-06-09' AND '2025-07-06') AS ordered_again
FROM timed_lake_orders GROUP BY ALL HAVING past_orders > 0
"""

DEMAND_SQL = """
SELECT category, day, count(DISTINCT order_id)
FROM (SELECT order_id, min(order_day) AS day FROM timed_lake_orders GROUP BY ALL)
JOIN lake_order_items USING (order_id)
JOIN (SELECT product_id, max(category) AS category FROM lake_products GROUP BY ALL)
    USING (product_id)
WHERE quantity > 0 AND day >= '2025-01-06' GROUP BY ALL
"""

PURCHASES_SQL = """
SELECT DISTINCT order_time < '2025-06-09', customer_id, product_id FROM line_facts
WHERE order_time IS NOT NULL AND quantity > 0 AND 0 NOT IN (order_id, customer_id, product_id)
"""

UNLABELED_PRODUCTS_SQL = """
SELECT product_id, max(product_name) AS product_name,
    max(category) FILTER (category NOT IN ('null', '')) AS known_category
FROM lake_products GROUP BY ALL HAVING known_category IS NULL OR product_id % 5 = 0
"""


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def get_full_and_pre_cutoff_orders(orders, cutoff):
    return orders, timed_orders(orders).where(col("order_day") < cutoff).select(
        ORDERS.columns
    )


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    buyers = predictions.customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        buyers[["total_orders", "total_items", "total_spent"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.segment_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == buyers.segment_id).mean() >= 0.95
    quintiles = pd.qcut(features.sum(axis=1).rank(method="first"), 5, labels=False)
    assert compute_inertia(buyers.segment_id) < compute_inertia(quintiles)


def test_segments_cover_all_buyers_in_edge_case_data(spark, awkward_dir):
    buyers = predictions.customer_segments(spark, awkward_dir)
    assert_matches_sql(buyers.drop("segment_id"), awkward_dir, BUYER_TOTALS_SQL)
    assert {row.segment_id for row in buyers.collect()} <= {0, 1, 2, 3, 4}


def test_repeat_scores_outperform_recency_and_constant_baselines(spark, sample_dir):
    scored = predictions.repeat_purchase_scores(spark, sample_dir).toPandas()
    labels = scored.ordered_again

    def compute_roc_auc(scores) -> float:
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert compute_roc_auc(scored.repeat_score) > compute_roc_auc(-scored.recency_days)
    assert ((scored.repeat_score - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_scores_do_not_leak_future_data(spark, awkward_dir):
    orders = Shop(spark, awkward_dir).table(ORDERS)
    full, pre_cutoff = (
        repeat_purchase.predict_repeat_purchases(input_orders, LAST_FOUR_WEEKS_START)
        for input_orders in get_full_and_pre_cutoff_orders(
            orders, LAST_FOUR_WEEKS_START
        )
    )
    assert_matches_sql(
        full.drop("repeat_score"), awkward_dir, sql.with_views(ORDER_HISTORY_SQL)
    )
    full, pre_cutoff = (
        {row[0]: row.repeat_score for row in df.collect()} for df in (full, pre_cutoff)
    )
    assert full == pytest.approx(pre_cutoff, abs=1e-9)
    assert all(0 < score < 1 for score in full.values())


def test_repeat_scores_handle_empty_training_set(spark):
    orders = make_dataframe(spark, [(1, 0, "2025-06-08")], ORDERS)
    scores = repeat_purchase.predict_repeat_purchases(orders, LAST_FOUR_WEEKS_START)
    assert scores.collect() == [(0, 1, 1, False, 0.5)]


def test_forecast_nearly_halves_mean_baseline_error(spark, sample_dir):
    _, rows = run_sql(sample_dir, sql.with_views(DEMAND_SQL))
    actual = {(category, day): orders for category, day, orders in rows}
    means = Counter()
    for category, day, orders in rows:
        if day < LAST_TWO_WEEKS_START:
            means[category] += orders / 168
    forecast = predictions.category_demand_forecast(spark, sample_dir).collect()
    assert len(forecast) == 14 * len(means)
    assert all(row.actual_orders == actual.get(row[:2], 0) for row in forecast)
    error = sum(abs(row.forecast_orders - row.actual_orders) for row in forecast)
    assert error < 0.6 * sum(
        abs(means[row.category] - row.actual_orders) for row in forecast
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    orders, lines, products = Shop(spark, awkward_dir).tables(
        ORDERS, ORDER_ITEMS, PRODUCTS
    )

    def run_forecast(input_orders) -> dict:
        daily_demand = demand.compute_category_demand(input_orders, lines, products)
        rows = demand.forecast_demand(
            daily_demand, FIRST_DAY, LAST_TWO_WEEKS_START
        ).collect()
        return {row[:2]: row.forecast_orders for row in rows}

    full, pre_cutoff = map(
        run_forecast, get_full_and_pre_cutoff_orders(orders, LAST_TWO_WEEKS_START)
    )
    assert full and full == pytest.approx(pre_cutoff)
    assert all(0 <= orders < 10 for orders in full.values())


@pytest.mark.parametrize("shop", ["awkward", "sample"])
def test_recommendations_exclude_past_purchases_and_outperform_best_sellers(
    spark, awkward_dir, sample_dir, shop
):
    data_dir = awkward_dir if shop == "awkward" else sample_dir
    past_purchases = defaultdict(set)
    future_purchases = set()
    ranked_products = defaultdict(dict)
    for in_history, customer, product in run_sql(
        data_dir, sql.with_views(PURCHASES_SQL)
    )[1]:
        (
            past_purchases[customer].add(product)
            if in_history
            else future_purchases.add((customer, product))
        )
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    for customer, rank, product in predictions.product_recommendations(
        spark, data_dir
    ).collect():
        ranked_products[customer][rank] = product

    assert ranked_products.keys() <= past_purchases.keys()
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits_over_baseline = 0
    for customer, purchased in past_purchases.items():
        recommended, count = set(ranked_products[customer].values()), min(
            10, len(buyer_counts) - len(purchased)
        )
        assert (
            sorted(ranked_products[customer]) == [*range(1, count + 1)]
            and len(recommended) == count
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommended
        )
        best_sellers = [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
        hits_over_baseline += sum(
            (customer, product) in future_purchases for product in recommended
        )
        hits_over_baseline -= sum(
            (customer, product) in future_purchases for product in best_sellers
        )
    assert hits_over_baseline > 0 or shop == "awkward"


def test_recommendations_do_not_leak_future_data(spark, awkward_dir):
    orders, lines = Shop(spark, awkward_dir).tables(ORDERS, ORDER_ITEMS)
    full, pre_cutoff = (
        to_multiset(
            recommendations.recommend_products(
                input_orders, lines, LAST_FOUR_WEEKS_START
            )
        )
        for input_orders in get_full_and_pre_cutoff_orders(
            orders, LAST_FOUR_WEEKS_START
        )
    )
    assert full and full == pre_cutoff


def test_held_out_category_accuracy_meets_threshold(spark, sample_dir):
    predicted = predictions.predict_missing_categories(spark, sample_dir)
    is_correct = col("known_category") == col("predicted_category")
    assert predicted.agg(avg(is_correct.cast("int"))).first()[0] >= 0.7


def test_categorizes_all_unlabeled_and_held_out_products_in_edge_case_data(
    spark, awkward_dir
):
    predicted = predictions.predict_missing_categories(spark, awkward_dir)
    with_category = predicted.dropna(subset="predicted_category").drop(
        "predicted_category"
    )
    assert_matches_sql(with_category, awkward_dir, UNLABELED_PRODUCTS_SQL)


def test_held_out_categories_are_excluded_from_training(spark):
    held_out_rows = [(5, "Steel Rake", "Secret", 1), (10, "???", "null", 1)]
    training_rows = [(1, "steel rake", "Garden", 1)] * 9 + [
        (2, "Saw", "Tools", 1),
        (3, "Axe", "Tools", 1),
    ]

    def predict(rows) -> dict:
        products = make_dataframe(spark, rows, PRODUCTS)
        result = categories.predict_categories(products, expr("product_id = 5"))
        return dict(result.select("product_id", "predicted_category").collect())

    assert predict(held_out_rows + training_rows) == {5: "Garden", 10: "Tools"}
    assert predict(held_out_rows) == {5: None, 10: None}
