from pathlib import Path
from unittest.mock import patch

import pytest

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordertide.operators import maintenance
from ordertide.plans import sql
from ordertide.shop import Shop
from ordertide.sources.topics import FolderTopics
from tests.support import assert_matches_sql, to_multiset, make_dataframe

ORDERS_PER_DAY_SQL = """
SELECT order_day, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
    min(order_time) AS first_order_time, max(order_time) AS last_order_time, 1 AS file_count
FROM timed_lake_orders GROUP BY order_day
"""


def test_backfill_is_insert_only_and_idempotent(spark, warehouse, awkward, awkward_dir):
    Shop(spark, awkward_dir, warehouse=warehouse).load_lake([ORDER_ITEMS])
    messages = FolderTopics(spark, awkward_dir).read(ORDER_ITEMS)
    inserted = maintenance.backfill(warehouse, ORDER_ITEMS, messages).drop(
        "first_offset"
    )
    assert maintenance.backfill(warehouse, ORDER_ITEMS, messages).collect() == []
    assert to_multiset(warehouse.table("order_items")) == to_multiset(
        awkward[0][ORDER_ITEMS]
    ) + to_multiset(inserted)


def test_rerunning_deduplication_overwrites_table(spark, warehouse):
    orders = make_dataframe(spark, [(1, 1, "a"), (1, 1, "a"), (1, 2, "a")], ORDERS)
    for _ in range(2):
        maintenance.write_deduplicated(warehouse, "clean", orders)
    assert sorted(warehouse.table("clean").collect()) == [
        (1, 1, "a", 2),
        (1, 2, "a", 1),
    ]


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    spark, warehouse, awkward, awkward_dir
):
    fragmented = Shop(spark, awkward_dir).table(ORDERS).repartition(20)
    compacted = maintenance.compact_by_day(warehouse, "by_day", fragmented)
    assert to_multiset(compacted.select(ORDERS.columns)) == to_multiset(
        awkward[0][ORDERS]
    )
    partition_stats = maintenance.describe_day_partitions(compacted)
    assert_matches_sql(partition_stats, awkward_dir, sql.with_views(ORDERS_PER_DAY_SQL))


def test_compaction_is_not_published_on_row_count_mismatch(spark, warehouse):
    orders = make_dataframe(spark, [(1, 1, "2025-07-01"), (2, 1, "2025-07-01")], ORDERS)
    incomplete_df = maintenance.timed_orders(orders.limit(1))
    with patch.object(maintenance, "timed_orders", return_value=incomplete_df):
        with pytest.raises(RuntimeError, match="wrote 1 of 2"):
            maintenance.compact_by_day(warehouse, "by_day", orders)
    assert warehouse.table_names() == []


def test_file_layout_matches_files_on_disk(spark, shop):
    lake = shop.load_lake()
    for commit_id in "abc":
        lake.append(
            ORDERS.name,
            make_dataframe(spark, [(1, 1, commit_id)] * 2, ORDERS).coalesce(1),
            commit_id,
        )
    files = [
        Path(file.removeprefix("file:")) for file in shop.table(ORDERS).inputFiles()
    ]
    assert maintenance.describe_file_layout(
        shop.lake([ORDERS, CUSTOMERS])
    ).collect() == [
        ("orders", 6, 3, 3, 6, sum(file.stat().st_size for file in files)),
        ("customers", 0, 0, 0, 0, 0),
    ]
