from unittest.mock import patch

import pytest

from ordertide.session import materialize, work_folder
from ordertide.streaming.live_table import LiveTable, netted, sum_by_key, upsert_by_key
from tests.support import to_multiset, make_dataframe

SCHEMA = "key bigint, amount bigint"


@pytest.fixture
def folder(spark):
    return work_folder(spark, "live")


@pytest.mark.parametrize("initial", [0, 1])
def test_compaction_preserves_snapshots_and_reduces_files_read(spark, folder, initial):
    table = LiveTable(folder, SCHEMA, sum_by_key("key"), fan_in=2)
    if initial:
        table.start_from(make_dataframe(spark, [(1, initial)], SCHEMA))
    amounts = [10 ** (batch_id + 1) for batch_id in range(9)]
    for batch_id, amount in enumerate(amounts):
        table.commit(batch_id, make_dataframe(spark, [(1, amount)], SCHEMA))

    for batch_id in (1, 3, 6):
        prior_changes = table.matching(
            batch_id, make_dataframe(spark, [(1,)], "key bigint")
        )
        assert table.fold(prior_changes).collect() == [
            (1, initial + sum(amounts[:batch_id]))
        ]
    assert table.read().first().amount == initial + sum(amounts)
    input_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert input_dirs - {"start"} == {"0-7", "8-8"}


def test_replayed_batch_returns_originally_committed_rows(spark, folder):
    table = LiveTable(folder, SCHEMA, sum_by_key("key"))
    table.commit(0, make_dataframe(spark, [(1, 5)], SCHEMA))
    assert table.commit(0, make_dataframe(spark, [(1, 6)], SCHEMA)).collect() == [
        (1, 5)
    ]
    assert (
        table.matching(0, make_dataframe(spark, [(1,)], "key bigint")).collect() == []
    )
    assert table.read().collect() == [(1, 5)]


def test_missing_batch_raises_instead_of_returning_partial_results(spark, folder):
    table = LiveTable(folder, SCHEMA)
    table.commit(1, make_dataframe(spark, [(1, 5)], SCHEMA))
    with pytest.raises(FileNotFoundError, match="lost batch 0"):
        table.matching(2, make_dataframe(spark, [(1,)], "key bigint"))


def test_matching_handles_extreme_keys_and_pushes_down_range_filters(
    spark, folder, capsys
):
    keys = [-(2**63), -7, 0, 1000, 1002, 2**63 - 1]
    table = LiveTable(folder, SCHEMA)
    table.commit(
        0, make_dataframe(spark, [(key, 1) for key in [*keys, 3, 1001]], SCHEMA)
    )
    with patch(
        "ordertide.streaming.live_table.materialize", wraps=materialize
    ) as materialize_spy:
        matched_df = table.matching(
            1, make_dataframe(spark, [(key,) for key in keys * 2], "key bigint")
        )
    assert to_multiset(matched_df) == to_multiset((key, 1) for key in keys)
    (lookup_df,) = materialize_spy.call_args.args
    lookup_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out


def test_upserts_keep_latest_row_and_retractions_cancel_inserts(spark):
    changes = make_dataframe(
        spark, [(None, 1, 1), (None, 9, 0), (2, 3, 0)], f"{SCHEMA}, batch_id bigint"
    )
    assert to_multiset(upsert_by_key("key")(changes)) == to_multiset(
        [(None, 1, 1), (2, 3, 0)]
    )
    weighted = make_dataframe(
        spark, [(1, 1), (2, 1), (1, -1)], "key bigint, weight bigint"
    )
    assert netted(weighted).collect() == [(2, 1)]
