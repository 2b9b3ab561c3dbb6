from unittest.mock import MagicMock, call, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, create_map, lit

from ordertide.feeds import CUSTOMERS, FEEDS
from ordertide.sources.folders import Folder
from ordertide.sources.lake import describe_tables, import_history, set_up_lake
from ordertide.sources.warehouse import IcebergWarehouse, ParquetWarehouse
from tests.support import make_dataframe


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_set_up_lake_creates_missing_tables_and_preserves_existing_ones(
    spark, warehouse
):
    import_history(
        warehouse,
        {CUSTOMERS: make_dataframe(spark, [(1, "Ada", "Oslo")] * 2, CUSTOMERS)},
    )
    for _ in range(2):
        set_up_lake(warehouse)
    assert warehouse.namespace in warehouse.namespaces()
    assert sorted(describe_tables(warehouse).collect()) == sorted(
        (feed.name, position, *field, 2 if feed == CUSTOMERS else 0)
        for feed in FEEDS
        for position, field in enumerate(feed.fields, start=1)
    )


def test_append_is_idempotent_per_commit_name(spark, warehouse):
    warehouse.create_table("numbers", "id bigint")
    for commit_name, df in [
        ("a", spark.range(2)),
        ("a", spark.range(5)),
        ("b", spark.range(1)),
    ]:
        warehouse.append("numbers", df, commit_name)
    assert collect_ids(warehouse.table("numbers")) == [0, 0, 1]


def test_in_progress_and_failed_commits_are_invisible_to_readers(spark, warehouse):
    warehouse.create_table("numbers", "id bigint")
    failing_df = spark.range(50).filter(assert_true(col("id") < 49).isNull())
    with pytest.raises(PySparkException):
        warehouse.append("numbers", failing_df, "a")

    counts_during_write = []
    (warehouse.folder / "numbers" / "a").write_once(
        spark.range(3),
        check=lambda _: counts_during_write.append(warehouse.table("numbers").count()),
    )
    assert counts_during_write == [0]
    assert collect_ids(warehouse.table("numbers")) == [0, 1, 2]


def test_append_rejects_tables_outside_warehouse_or_created_by_replace(
    spark, warehouse, tmp_path
):
    warehouse.create_table("numbers", "id bigint")
    other_warehouse = ParquetWarehouse(spark, str(tmp_path), warehouse.namespace)
    with pytest.raises(ValueError, match="outside this warehouse"):
        other_warehouse.append("numbers", spark.range(1), "a")
    warehouse.replace("result", spark.range(1))
    with pytest.raises(ValueError, match="not a folder of commits"):
        warehouse.append("result", spark.range(1), "a")


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_replace_is_atomic_and_does_not_affect_active_readers(
    spark, warehouse, partition_by
):
    def replace_table(row_count: int, check=None):
        df = spark.range(row_count, numPartitions=1).withColumn("half", col("id") % 2)
        return warehouse.replace("result", df, partition_by, check)

    def fail_validation(_):
        raise ValueError("not good enough")

    first_version_df = replace_table(4)
    _ = replace_table(1)
    with pytest.raises(ValueError):
        replace_table(9, fail_validation)
    assert collect_ids(warehouse.table("result")) == [0]
    assert collect_ids(first_version_df) == [0, 1, 2, 3]


def test_concurrent_replacements_each_return_their_own_rows(spark, warehouse):
    faster_results = []

    def replace_concurrently(_):
        faster_results.append(warehouse.replace("result", spark.range(1)))

    slower_result = warehouse.replace(
        "result", spark.range(2), check=replace_concurrently
    )
    assert (collect_ids(*faster_results), collect_ids(slower_result)) == ([0], [0, 1])
    assert collect_ids(warehouse.table("result")) == [0, 1]


def test_write_once_uses_fallback_folder_on_rename_conflict(spark, warehouse):
    existing_dir = warehouse.folder / "first"
    fallback_dir = warehouse.folder / "second"
    existing_dir.write_once(spark.range(1))
    original_exists = Folder.exists
    with patch.object(
        Folder,
        "exists",
        lambda folder: folder != existing_dir and original_exists(folder),
    ):
        assert (
            existing_dir.write_once(spark.range(2), or_else=[fallback_dir])
            == fallback_dir
        )
        assert existing_dir.write_once(spark.range(3)) is None
    assert [
        collect_ids(folder.read("id bigint")) for folder in (existing_dir, fallback_dir)
    ] == [[0], [0, 1]]


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("result", spark.range(1))
    warehouse.replace("result", spark.range(1).select(lit("a").alias("letter")))
    assert warehouse.table("result").first().asDict() == {"letter": "a"}


def test_recover_tables_registers_existing_tables_in_new_catalog(spark, tmp_path):
    root = str(tmp_path / "it's a lake")
    warehouse = ParquetWarehouse(spark, root, "forgetful")
    warehouse.create_table("appended", "id bigint")
    warehouse.append("appended", spark.range(2), "a")
    for row_count in (5, 2):
        warehouse.replace("replaced", spark.range(row_count))
    warehouse.replace(
        "split", spark.range(2).withColumn("half", col("id") % 2), ["half"]
    )
    spark.sql("DROP NAMESPACE forgetful CASCADE")

    warehouse = ParquetWarehouse(spark, root, "forgetful")
    warehouse.recover_tables()
    for table in ("appended", "replaced", "split"):
        assert collect_ids(warehouse.table(table)) == [0, 1]


def test_iceberg_append_records_commit_name_and_is_idempotent(spark, tmp_path):
    warehouse = IcebergWarehouse(spark, str(tmp_path), "frozen")
    snapshots = make_dataframe(spark, [("done",)], "name string").select(
        create_map(lit(warehouse.COMMIT_PROPERTY), "name").alias("summary")
    )
    mock_df = MagicMock()
    with patch.object(warehouse, "table", return_value=snapshots):
        warehouse.append("orders", mock_df, "done")
        mock_df.writeTo.assert_not_called()
        warehouse.append("orders", mock_df, "new")
    mock_df.writeTo.assert_called_once_with("frozen.orders")
    mock_df.writeTo().option.assert_called_once_with(
        "snapshot-property.ordertide-commit", "new"
    )


def test_iceberg_tables_are_created_unpartitioned_with_required_columns(
    spark, tmp_path
):
    with patch.object(spark, "sql") as mock_sql:
        set_up_lake(IcebergWarehouse(spark, str(tmp_path), "iceberg.db"), [CUSTOMERS])
    assert mock_sql.call_args_list == [
        call("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", ["iceberg.db"]),
        call(
            "CREATE TABLE IF NOT EXISTS iceberg.db.customers (customer_id bigint NOT NULL, "
            "customer_name string NOT NULL, city string NOT NULL) USING iceberg"
        ),
    ]


def test_iceberg_table_is_replaced_only_after_validation_passes(spark, tmp_path):
    warehouse = IcebergWarehouse(spark, str(tmp_path), "frozen")
    mock_df = MagicMock()
    with pytest.raises(ZeroDivisionError):
        warehouse.replace("daily", mock_df, check=lambda _: 1 / 0)
    with patch.object(warehouse, "table"):
        warehouse.replace("daily", mock_df, ["day"])
    expected_call = (
        call.writeTo("frozen.daily")
        .using("iceberg")
        .partitionedBy("day")
        .createOrReplace()
    )
    assert mock_df.mock_calls == expected_call.call_list()
