"""Customer analytics: RFM scores, cohort retention and identity resolution."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_diff,
    explode,
    expr,
    lit,
    translate,
    trim,
    when,
)

from ordertide.feeds import NULL_LIKE_STRINGS
from ordertide.functions.sums import sum_or_zero
from ordertide.functions.times import month_start
from ordertide.operators.combine import lookup_join
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.operators.graphs import connected_components
from ordertide.operators.ordered import Sorted, sum_before
from ordertide.operators.sales import (
    get_dated_orders,
    get_earliest_orders,
    aggregate_sales_by,
)
from ordertide.session import materialize

# The metric expression behind each score, signed so that higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "total_orders",
    "spending_score": "total_spent",
}


def compute_rfm_scores(
    orders: DataFrame, lines: DataFrame, report_date: date
) -> DataFrame:
    """Score every buyer from 1 to 5 by their recency, frequency and spending quintiles."""
    eligible_orders_df = get_earliest_orders(
        get_dated_orders(orders).filter(col("order_day") <= report_date)
    )
    buyers_df = materialize(
        eligible_orders_df.join(
            aggregate_sales_by(lines, "order_id"), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            date_diff(lit(report_date), F.max("order_time").cast("date")).alias(
                "recency_days"
            ),
            count("*").alias("total_orders"),
            sum_or_zero("revenue").alias("total_spent"),
        )
    )
    scores = dict.fromkeys(_RFM_METRICS, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(buyers_df).collect()
    ):
        scores[name] = when(
            expr(f"{_RFM_METRICS[name]} >= {threshold}"), score
        ).otherwise(scores[name])
    return buyers_df.withColumns(scores)


def _compute_score_thresholds(buyers_df: DataFrame) -> DataFrame:
    """Return the exact minimum metric value for each score, with at most five rows per metric."""
    metrics_df = buyers_df.selectExpr(
        *(f"{metric_sql} AS {name}" for name, metric_sql in _RFM_METRICS.items())
    )
    value_counts_df = deduplicate_with_counts(
        metrics_df.unpivot([], None, "name", "merit"), "name", "merit"
    )
    ranked_df = Sorted.of(value_counts_df, ["merit"], ["name"]).scan(
        worse=sum_before("copies")
    )
    score = expr(f"1 + 5 * worse DIV {max(buyers_df.count(), 1)}")
    return ranked_df.groupBy("name", score).agg(F.min("merit"))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new buyers that orders in each later month."""
    # collect_set is bounded by the number of calendar months, however many orders a customer has.
    active_months_df = (
        get_dated_orders(orders)
        .groupBy("customer_id")
        .agg(collect_set(month_start("order_day")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Link accounts transitively by name and city, using each group's smallest id as `person_id`."""
    match_keys = ["customer_name", "city"]
    normalised_df = (
        customers.select(
            "customer_id",
            *(_normalise_text(column).alias(column) for column in match_keys),
        )
        .filter(col("customer_id") != 0)
        .filter(
            ~col("customer_name").isin(*NULL_LIKE_STRINGS)
            & ~col("city").isin(*NULL_LIKE_STRINGS)
        )
    )
    # Linking to the smallest id per name and city connects all matches without generating every pair.
    min_ids_df = normalised_df.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id")
    )
    edges_df = lookup_join(normalised_df, min_ids_df, match_keys).select(
        "customer_id", "first_id"
    )
    components_df = connected_components(
        customers.select("customer_id").distinct(), edges_df
    )
    return components_df.toDF("customer_id", "person_id", "account_count")


def _normalise_text(column: str) -> Column:
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
