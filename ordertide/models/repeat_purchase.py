"""Predict the probability that a customer makes a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    least,
    lit,
    log1p,
    when,
)

from ordertide.operators.sales import get_dated_orders
from ordertide.session import materialize

# Lookback windows for order counts. Fixed lengths keep features comparable across cut-offs.
LOOK_BACK_DAYS = (14, 28, 56, 112)


def predict_repeat_purchases(
    orders: DataFrame, cut_off: date, horizon_days: int = 28
) -> DataFrame:
    """Score each past buyer's probability of ordering within `horizon_days` from `cut_off`.

    The model is a logistic regression trained at a cut-off one horizon earlier, where the labels
    are already known. `ordered_again` is the actual outcome, included for evaluation.
    """
    train_cut_off = cut_off - timedelta(horizon_days)
    day = col("order_day")
    customers = materialize(
        get_dated_orders(orders)
        .filter(day < cut_off + timedelta(horizon_days))
        .groupBy("customer_id", "order_id")
        .agg(
            F.min(day).alias("first_day"),
            F.max(when(day < cut_off, day)).alias("last_day"),
            F.max(day >= cut_off).alias("ordered_again"),
        )
        .groupBy("customer_id")
        .agg(
            count("last_day").alias("past_orders"),
            date_diff(lit(cut_off), F.max("last_day")).alias("recency_days"),
            F.max("ordered_again").alias("ordered_again"),
            _build_order_features(train_cut_off).alias("earlier_habits"),
            _build_order_features(cut_off).alias("habits"),
        )
        .filter("past_orders > 0")
    )
    train_df = customers.filter(col("earlier_habits").isNotNull()).select(
        array_to_vector("earlier_habits").alias("features"),
        (col("recency_days") <= horizon_days).cast("int").alias("label"),
    )
    num_examples, num_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positive < num_examples:
        model = LogisticRegression(regParam=1 / num_examples, tol=1e-4).fit(train_df)
        scored = model.transform(
            customers.withColumn("features", array_to_vector("habits"))
        )
        score = vector_to_array("probability")[1]
    else:
        scored = customers
        score = lit((num_positive + 1) / (num_examples + 2))
    return scored.select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        score.alias("repeat_score"),
    )


def _build_order_features(as_of: date) -> Column:
    """Build frequency, recency and tenure features, or null if no order precedes `as_of`."""
    age_days = when(col("first_day") < as_of, date_diff(lit(as_of), "first_day"))
    order_counts = [count_if(age_days <= days) for days in LOOK_BACK_DAYS]
    capped_ages = [
        least(agg_fn(age_days), lit(LOOK_BACK_DAYS[-1])) for agg_fn in (F.min, F.max)
    ]
    return when(count(age_days) > 0, array(*map(log1p, order_counts + capped_ages)))
