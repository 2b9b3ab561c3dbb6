"""Data quality and reconciliation checks on the lake that explain the reported figures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ordertide.feeds import NULL_LIKE_STRINGS, Feed, Field
from ordertide.functions.fences import enable_exchange_reuse
from ordertide.functions.times import date_form
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.operators.sales import select_line_amounts, timed_orders


def audit_order_dates(orders: DataFrame) -> DataFrame:
    """Return every order row with its UTC timestamp and detected date format."""
    parsed_orders = timed_orders(orders).select("order_id", "order_date", "order_time")
    return parsed_orders.withColumn("date_form", date_form())


def find_duplicate_ids(lake: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each table's duplicate ids with their total and distinct row counts."""
    return union_all(
        deduplicate_with_counts(table, *feed.columns)
        .groupBy(F.expr(f"{feed.id_column} AS id_value"))
        .agg(F.expr("sum(copies) AS row_count"), F.expr("count(*) AS variants"))
        .filter("row_count > 1")
        .selectExpr(f"'{feed.name}' AS table_name", "*")
        for feed, table in lake.items()
    )


def find_orphan_references(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the unmatched join keys that inner joins silently drop."""
    order_matches = enable_exchange_reuse(
        _count_key_matches("order_id", select_line_amounts(lines), orders)
    )
    product_matches = _count_key_matches(
        "product_id", select_line_amounts(lines, "product_id"), products
    )
    customer_refs = orders.selectExpr("customer_id", "bigint(NULL) AS revenue")
    checks = {
        "line_without_order": order_matches,
        "line_without_product": product_matches,
        "order_without_customer": _count_key_matches(
            "customer_id", customer_refs, customers
        ),
        "order_without_line": order_matches.selectExpr(
            "id_value", "matches AS row_count", "revenue", "row_count AS matches"
        ),
    }
    return union_all(
        counts.filter("matches = 0").selectExpr(
            f"'{check_name}' AS problem",
            "id_value",
            "row_count",
            "revenue AS line_value",
        )
        for check_name, counts in checks.items()
    )


def revenue_reconciliation(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile total revenue with the customer and category reports.

    The difference is broken down into lines dropped by joins and lines duplicated by join fan-out.
    """
    customer_orders = lookup_join(
        orders, deduplicate_with_counts(customers, "customer_id"), "customer_id"
    )
    order_matches = _count_key_matches(
        "order_id", select_line_amounts(lines), customer_orders, weight="copies"
    )
    product_matches = _count_key_matches(
        "product_id", select_line_amounts(lines, "product_id"), products
    )
    metrics = {
        "base_revenue": "revenue",
        "lost_lines": "IF(matches = 0, row_count, 0)",
        "lost_revenue": "IF(matches = 0, revenue, 0)",
        "multiplied_lines": "IF(matches > 1, row_count, 0)",
        "added_revenue": "IF(matches > 1, revenue * (matches - 1), 0)",
        "reported_revenue": "revenue * matches",
    }
    agg_exprs = [
        f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()
    ]
    reports = {
        "revenue_by_customer": order_matches,
        "revenue_by_category": product_matches,
    }
    return union_all(
        counts.selectExpr(f"'{name}' AS report_name", *agg_exprs)
        for name, counts in reports.items()
    )


def profile_columns(lake: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each column's row, distinct and placeholder counts and min/max (length for strings)."""
    return union_all(_profile_table(table, feed) for feed, table in lake.items())


def delivery_gaps(sent: DataFrame, table: DataFrame, feed: Feed) -> DataFrame:
    """Count accepted messages with no identical row in the lake `table`, per publish day."""
    message_counts = enable_exchange_reuse(
        sent.groupBy(F.expr("date(published_at) AS publish_day"), *feed.columns).agg(
            F.expr("count(*) AS messages"), F.expr("min(msg_offset) AS first_offset")
        )
    )
    # The table is much larger than the topic, so filter it with a semi join before deduplicating.
    delivered = (
        lookup_join(table, message_counts, feed.columns, "semi")
        .distinct()
        .withColumn("held", lit(True))
    )
    return (
        message_counts.join(delivered, feed.columns, "left")
        .groupBy(lit(feed.name).alias("topic"), "publish_day")
        .agg(
            F.expr("sum(messages) AS accepted"),
            F.expr("sum(IF(held, 0, messages)) AS missing"),
            F.expr("min(IF(held, NULL, first_offset)) AS first_missing_offset"),
        )
    )


def _profile_table(table: DataFrame, feed: Feed) -> DataFrame:
    """Profile a table, unpivoting it so that one shuffle counts the values of all columns."""

    def format_stack_entry(position: int, field: Field) -> str:
        number_expr, text_expr = (
            ("NULL", field.name) if field.type == "string" else (field.name, "NULL")
        )
        return f"{position}, bigint({number_expr}), string({text_expr})"

    stack_args = ", ".join(
        format_stack_entry(position, field)
        for position, field in enumerate(feed.fields)
    )
    unpivoted = table.selectExpr(
        f"stack({len(feed.fields)}, {stack_args}) AS (position, number, text)"
    )
    all_positions = table.sparkSession.range(len(feed.fields), numPartitions=1).toDF(
        "position"
    )
    return (
        union_all(
            [deduplicate_with_counts(unpivoted, *unpivoted.columns), all_positions]
        )
        .groupBy("position")
        .agg(
            F.expr(f"'{feed.name}' AS table_name"),
            lit(feed.columns)[F.expr("position")].alias("column_name"),
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            F.expr("count(copies) AS distinct_values"),
            F.expr(
                f"sum(IF(number = 0 OR text IN {NULL_LIKE_STRINGS}, copies, 0)) AS placeholders"
            ),
            F.expr("min(coalesce(number, length(text))) AS smallest"),
            F.expr("max(coalesce(number, length(text))) AS largest"),
        )
        .drop("position")
    )


def _count_key_matches(
    key: str, source_df: DataFrame, target_df: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return the source row count, source revenue and target match count for each `key` value."""
    return (
        union_all([source_df, target_df.selectExpr(key, f"{weight} AS matches")])
        .groupBy(F.expr(f"{key} AS id_value"))
        .agg(
            F.expr("count_if(matches IS NULL) AS row_count"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("coalesce(sum(matches), 0) AS matches"),
        )
    )
