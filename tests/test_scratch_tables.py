"""Intermediate results are stored in the shared checkpoint directory, not on executors."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from ordertide.plans import all_queries, sql
from ordertide.session import iterate, materialize, scratch_scope, work_folder
from ordertide.sources.folders import Folder
from tests.support import assert_matches_sql


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = work_folder(spark, "probe").parent.absolute().path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(Path(file).is_relative_to(checkpoint_dir) for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    after_df = materialize(spark.range(3))
    assert scoped_files and not any(
        Folder(spark, file).exists() for file in scoped_files
    )
    assert before_df.count() == after_df.count() == 3


def test_iterate_retains_only_latest_iteration(spark):
    iteration_dirs, retained_counts = [], []

    def has_converged(df) -> bool:
        iteration_dirs.append(Folder(spark, df.inputFiles()[0]))
        retained_counts.append(sum(folder.exists() for folder in iteration_dirs))
        return df.first().id == 3

    result = iterate(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), has_converged
    )
    assert retained_counts == [1, 1, 1, 1] and not any(
        folder.exists() for folder in iteration_dirs
    )
    assert result.collect() == [(3,)]


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(mock_spark, "scratch")


def test_work_folder_uses_configured_checkpoint_dir_without_overriding_it():
    mock_spark = MagicMock()
    mock_spark.conf.get.side_effect = {"spark.checkpoint.dir": "hdfs:///shared"}.get
    assert work_folder(mock_spark, "scratch").path.startswith("hdfs:///shared/scratch_")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("name", ["link_customer_accounts", "line_price_mismatches"])
def test_result_survives_loss_of_cached_executor_blocks(spark, awkward_dir, name):
    result = all_queries()[name](spark, awkward_dir)
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_matches_sql(result, awkward_dir, sql.statement(name))
