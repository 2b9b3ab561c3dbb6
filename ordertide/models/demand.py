"""Compute and forecast daily demand per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    median,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    sequence,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from ordertide.operators.combine import lookup_join
from ordertide.operators.sales import get_dated_orders, get_max_labels
from ordertide.session import materialize

# Relative deviation from the shop-wide weekday median that marks a day as a spike or an outage.
OUTLIER_DAY_THRESHOLD = 0.3

# Prior weight, in orders, that shrinks a category's weekday seasonality towards the shop's.
WEEKDAY_PRIOR_ORDERS = 50

# Prior scale of a category's daily growth. Trends backed by too little volume shrink towards zero.
GROWTH_PRIOR = 0.003


def compute_category_demand(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the orders that include a purchase from each category, per day."""
    order_days = (
        get_dated_orders(orders)
        .groupBy("order_id")
        .agg(F.min("order_day").alias("day"))
    )
    categories = get_max_labels(products, "product_id", "category")
    purchases = lookup_join(lines.filter("quantity > 0"), categories, "product_id")
    return (
        lookup_join(
            purchases.select("order_id", "category").distinct(), order_days, "order_id"
        )
        .groupBy("category", "day")
        .agg(count("*").alias("orders"))
    )


def forecast_demand(
    demand: DataFrame, start_date: date, cut_off: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual demand for `horizon_days` starting at `cut_off`.

    `demand` is the output of `compute_category_demand`. Each category is modelled as a linear trend
    times a weekday factor, both fitted on the non-outlier days from `start_date` up to the cut-off.
    """
    end_date = cut_off + timedelta(horizon_days - 1)
    demand = materialize(demand.filter(col("day").between(start_date, end_date)))
    in_history = col("day") < cut_off
    series = (
        demand.filter(in_history)
        .select("category")
        .distinct()
        .withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .join(demand, ["category", "day"], "left")
        .fillna(0, "orders")
    )
    model_input = series.join(
        _select_training_days(series.filter(in_history)), "day", "left"
    ).withColumn("seen", when(col("shop_factor").isNotNull(), col("orders")))
    return (
        _fit_demand_model(model_input)
        .filter(~in_history)
        .select(
            "category",
            col("day").alias("forecast_day"),
            col("orders").alias("actual_orders"),
            greatest("fitted", lit(0.0)).alias("forecast_orders"),
        )
    )


def _select_training_days(history: DataFrame) -> DataFrame:
    """Return the non-outlier days, each with its shop-wide weekday factor."""
    weekday_median = median("orders").over(Window.partitionBy(weekday("day")))
    # The square root term allows for Poisson noise at low order volumes.
    within_tolerance = (
        f"abs(orders - usual) <= {OUTLIER_DAY_THRESHOLD} * usual + 3 * sqrt(usual + 1)"
    )
    return (
        history.groupBy("day")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("usual", weekday_median)
        .withColumn("shop_factor", expr("(usual + 1) / avg(usual + 1) OVER ()"))
        .filter(f"usual = 0 OR {within_tolerance}")
        .select("day", "shop_factor")
    )


def _fit_demand_model(series: DataFrame) -> DataFrame:
    """Fit the model to the `seen` column. Each window partition is limited to one category's days."""
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", weekday("day"))
    level = avg("seen").over(category_window)
    prior = WEEKDAY_PRIOR_ORDERS * coalesce(
        F.max("shop_factor").over(weekday_window), lit(1.0)
    )
    weekday_factor = (zeroifnull(F.sum("seen").over(weekday_window)) + prior) / (
        level * count("seen").over(weekday_window) + WEEKDAY_PRIOR_ORDERS
    )
    epoch_day = unix_date("day")
    deseasonalised = col("seen") / col("factor")
    mean_day, mean_demand, sxx, sxy = (
        agg_fn(deseasonalised, epoch_day).over(category_window)
        for agg_fn in (regr_avgx, regr_avgy, regr_sxx, regr_sxy)
    )
    # Ridge regression, assuming Poisson counts (variance equals the mean).
    slope = sxy * mean_demand / (sxx * mean_demand + GROWTH_PRIOR**-2)
    trend = mean_demand + slope * (epoch_day - mean_day)
    return series.withColumn("factor", weekday_factor).withColumn(
        "fitted", trend * col("factor")
    )
