"""ML jobs that train on the lake tables, with a holdout set for evaluation.

Data on or after `cut_off` is excluded from training. Set it to tomorrow to predict future outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.feeds import ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.models import (
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from ordertide.plans.periods import (
    FIRST_DAY,
    LAST_FOUR_WEEKS_START,
    LAST_TWO_WEEKS_START,
)
from ordertide.shop import Source, open_shop


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into five segments by order count, units and spend.

    Returns one row per customer_id with an order: total_orders, total_items, total_spent, and a
    segment_id from 0 to 4, assigned by k-means on the log-transformed, standardised features.
    """
    return segments.segment_customers(
        *open_shop(spark, source).tables(ORDERS, ORDER_ITEMS)
    )


def repeat_purchase_scores(
    spark: SparkSession, source: Source, cut_off: date = LAST_FOUR_WEEKS_START
) -> DataFrame:
    """Predict each customer's probability of ordering again within four weeks.

    Returns one row per customer_id with an order before `cut_off`: past_orders, recency_days, the
    actual outcome ordered_again, and the predicted probability repeat_score.
    """
    return repeat_purchase.predict_repeat_purchases(
        open_shop(spark, source).table(ORDERS), cut_off
    )


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    cut_off: date = LAST_TWO_WEEKS_START,
) -> DataFrame:
    """Forecast daily orders per category over a two-week horizon, alongside the actuals.

    Fits a trend and weekly seasonality from `first_day` up to `cut_off`. Returns one row per
    category and forecast_day from `cut_off` onwards, with actual_orders and forecast_orders.
    """
    daily_demand_df = demand.compute_category_demand(
        *open_shop(spark, source).tables(ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    return demand.forecast_demand(daily_demand_df, first_day, cut_off)


def product_recommendations(
    spark: SparkSession, source: Source, cut_off: date = LAST_FOUR_WEEKS_START
) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they already purchased.

    Returns one row per customer_id and pick_rank, best first. Recommendations are based on
    co-occurrence with the customer's purchases before `cut_off`, and on overall popularity.
    """
    shop = open_shop(spark, source)
    return recommendations.recommend_products(
        *shop.tables(ORDERS, ORDER_ITEMS), cut_off
    )


def predict_missing_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Predict missing product categories from product names.

    Products whose id is divisible by five are held out of training and also scored, so accuracy
    can be measured by comparing predicted_category with known_category.
    """
    is_holdout = col("product_id") % 5 == 0
    return categories.predict_categories(
        open_shop(spark, source).table(PRODUCTS), is_holdout
    )
