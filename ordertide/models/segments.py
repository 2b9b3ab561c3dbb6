"""Customer segmentation by order count, units purchased and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, greatest, lit, log1p, stddev_pop

from ordertide.functions.sums import sum_or_zero
from ordertide.operators.combine import lookup_join
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.operators.sales import aggregate_sales_by
from ordertide.session import materialize

_FEATURE_COLUMNS = ("total_orders", "total_items", "total_spent")


def segment_customers(
    orders: DataFrame, lines: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster all buyers by k-means on their standardised log totals."""
    customer_orders = orders.select("order_id", "customer_id").distinct()
    customer_totals = materialize(
        lookup_join(
            customer_orders, aggregate_sales_by(lines, "order_id"), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            sum_or_zero("units_sold").alias("total_items"),
            sum_or_zero("revenue").alias("total_spent"),
        )
    )
    if customer_totals.isEmpty():
        return customer_totals.withColumn("segment_id", lit(0))
    features = {"features": array_to_vector(_standardise_log_features(customer_totals))}
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        weightCol="copies",
        predictionCol="segment_id",
    )
    model = kmeans.fit(
        deduplicate_with_counts(customer_totals, *_FEATURE_COLUMNS).withColumns(
            features
        )
    )
    return model.transform(customer_totals.withColumns(features)).drop("features")


def _standardise_log_features(customer_totals: DataFrame) -> Column:
    log_cols = [log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS]
    stats = customer_totals.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    return array(
        *(
            (col - mean) / (stddev or 1.0)
            for col, (mean, stddev) in zip(log_cols, stats)
        )
    )
