"""Build curated lake tables that can be joined without dropping or double-counting revenue.

Every row gets the first outcome that applies:

    repeat           an exact duplicate; one copy continues to the remaining checks
    lost_id          one of its ids is 0
    unreadable_date  an order whose date cannot be parsed
    id_conflict      shares its id with another order, or a customer or product that sorts higher
    orphan           a foreign key has no clean parent row
    clean            passes all checks
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ordertide.feeds import CUSTOMERS, MASTER_DATA, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from ordertide.functions.money import LINE_TOTAL_SQL
from ordertide.functions.times import order_time
from ordertide.operators.combine import lookup_join, repartition_for_fanout, union_all
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.session import run_concurrently, materialize, scratch_scope
from ordertide.sources.warehouse import Warehouse

# Listed in dependency order: each feed follows the feeds it references.
_PARENT_FEEDS = {
    CUSTOMERS: [],
    PRODUCTS: [],
    ORDERS: [CUSTOMERS],
    ORDER_ITEMS: [ORDERS, PRODUCTS],
}

# Heavily duplicated rows are expanded in chunks of this size to spread the write across tasks.
_COPIES_PER_CHUNK = 10_000


def curate(warehouse: Warehouse, lake: Mapping[Feed, DataFrame]) -> DataFrame:
    """Overwrite the `clean_<feed>` and `quarantined_<feed>` tables and return a summary of them.

    The quarantine table holds every row that is not clean, with its `outcome`. A feed's tables are
    only replaced if their combined row count matches the source.
    """
    validated_by_feed = {}
    with scratch_scope():
        for feed in _PARENT_FEEDS:
            validated_by_feed[feed] = materialize(
                _validate_rows(lake[feed], feed, validated_by_feed)
            )
        summary_dfs = run_concurrently(
            warehouse.spark,
            lambda feed: _write_curated_tables(
                warehouse, feed, lake[feed], validated_by_feed[feed]
            ),
            validated_by_feed,
        )
    return union_all(summary_dfs)


def _validate_rows(
    source_df: DataFrame, feed: Feed, validated_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return distinct rows with their `copies` count and an `outcome` that is null for valid rows."""
    id_cols = [name for name in feed.columns if name.endswith("_id")]
    failure_reason = when(lit(0).isin(*map(col, id_cols)), "lost_id")
    if feed == ORDERS:
        failure_reason = failure_reason.when(order_time().isNull(), "unreadable_date")
    df = deduplicate_with_counts(source_df, *feed.columns).withColumn(
        "outcome", failure_reason
    )
    if feed != ORDER_ITEMS:
        row_struct_sql = f"struct({', '.join(feed.columns)})"
        survivor_sql = (
            f"max({row_struct_sql})"
            if feed in MASTER_DATA
            else f"IF(count(*) = 1, max({row_struct_sql}), NULL)"
        )
        survivors_df = (
            _filter_valid_rows(df)
            .groupBy(feed.id_column)
            .agg(expr(f"{survivor_sql} AS winner"))
        )
        df = lookup_join(df, survivors_df, feed.id_column, "left")
        df = _apply_quality_rule(df, f"winner = {row_struct_sql}", "id_conflict")
    for parent_feed in _PARENT_FEEDS[feed]:
        parent_keys_df = _filter_valid_rows(validated_by_feed[parent_feed]).select(
            parent_feed.id_column, lit(True).alias("known")
        )
        df = _apply_quality_rule(
            df.join(parent_keys_df, parent_feed.id_column, "left"), "known", "orphan"
        ).drop("known")
    return df.select(*feed.columns, "copies", "outcome")


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("outcome IS NULL")


def _apply_quality_rule(
    df: DataFrame, condition: str, failure_reason: str
) -> DataFrame:
    outcome_sql = f"coalesce(outcome, IF({condition}, NULL, '{failure_reason}'))"
    return df.withColumn("outcome", expr(outcome_sql))


def _write_curated_tables(
    warehouse: Warehouse, feed: Feed, source_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    clean_df = _filter_valid_rows(validated_df).select(*feed.columns)
    rejected_df = union_all(
        [validated_df.filter("outcome IS NOT NULL"), _explode_duplicates(validated_df)]
    )

    def check_row_count(quarantined_df: DataFrame) -> None:
        expected = source_df.count()
        actual = clean_df.count() + quarantined_df.count()
        if actual != expected:
            raise RuntimeError(
                f"curation accounts for {actual} of {expected} {feed.name}"
            )

    quarantined_df = warehouse.replace(
        f"quarantined_{feed.name}",
        rejected_df.select(*feed.columns, "outcome"),
        check=check_row_count,
    )
    curated_df = warehouse.replace(f"clean_{feed.name}", clean_df).withColumn(
        "outcome", lit("clean")
    )
    return (
        curated_df.union(quarantined_df)
        .groupBy(lit(feed.name).alias("table_name"), "outcome")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count(DISTINCT {feed.id_column}) AS distinct_ids"),
            expr(
                f"sum({LINE_TOTAL_SQL if feed == ORDER_ITEMS else 'bigint(NULL)'}) AS line_value"
            ),
        )
    )


def _explode_duplicates(validated_df: DataFrame) -> DataFrame:
    """Return one row per duplicate, excluding the first occurrence."""
    chunk_starts = expr(f"explode(sequence(2L, copies, {_COPIES_PER_CHUNK}))")
    chunks_df = validated_df.filter("copies > 1").withColumn("start", chunk_starts)
    copy_index = expr(
        f"explode(sequence(start, least(copies, start + {_COPIES_PER_CHUNK - 1})))"
    )
    return repartition_for_fanout(chunks_df, *chunks_df.columns).withColumns(
        {"copy": copy_index, "outcome": lit("repeat")}
    )
