import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordertide.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support import to_multiset, make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def skewed_rows(num_hot_rows: int) -> list[tuple]:
    rng = random.Random(num_hot_rows)
    rows = [
        (str(rng.randrange(2500)), int(20 * rng.paretovariate(1.5)))
        for _ in range(3000)
    ]
    return (
        rows
        + [("hot", 60)] * num_hot_rows
        + [(None, None), ("", 0), ("x" * 100_000, 5)]
    )


def optimal_shard_capacity(rows: list[tuple], num_shards: int) -> int:
    """Compute the minimax shard size by dynamic programming over all split points."""
    group_sizes = Counter()
    for group, size in rows:
        group_sizes[sha256((group or "").encode()).hexdigest()] += max(size or 1, 1)
    prefix_sums = np.cumsum([0, *(size for _, size in sorted(group_sizes.items()))])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("rows", "shards"),
    [
        (skewed_rows(0), 16),
        (skewed_rows(1500), 7),
        ([(str(n), 10) for n in range(64)], 16),
        ([("a", 1), ("b", 900), ("c", 1)], 5),
        ([("a", 1), ("b", 2)], 1),
        ([], 4),
    ],
    ids=["skewed", "hot group", "ties", "few groups", "one shard", "empty"],
)
def test_assign_shards_minimizes_max_shard_size(spark, monkeypatch, rows, shards):
    monkeypatch.setattr(sharding, "FAN_OUT", 8)
    input_df = with_conflicting_columns(
        make_dataframe(spark, rows, "key string, size bigint")
    )
    sharded_rows = sharding.assign_shards(
        input_df, col("key"), col("size"), shards
    ).collect()
    assert to_multiset(
        (row.key, row.size, row.row) for row in sharded_rows
    ) == to_multiset((*x, "mine") for x in rows)

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in sharded_rows:
        shard_sizes[row.shard] += max(row.size or 1, 1)
        slots_by_shard[row.shard].append(row.slot)
        shards_by_key[row.key or ""].add(row.shard)
    assert max(shard_sizes.values(), default=0) == optimal_shard_capacity(rows, shards)
    assert sorted(shard_sizes) == list(range(min(shards, len(shards_by_key))))
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_key.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharding.write_shards(
        create_docs_df(spark, EDGE_CASE_TEXTS), str(tmp_path / "shards"), 2
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    assert to_multiset(written_df) == to_multiset(enumerate(EDGE_CASE_TEXTS))


def test_sample_data_is_sharded_evenly_without_python_udfs(spark, data_root, capsys):
    sharded_df = queries.minimax_shards(spark, str(data_root / "sf0.01"))
    sharded_df.explain()
    assert not any(
        name in capsys.readouterr().out for name in ("Python", "Arrow", "Pandas")
    )
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.1 * min(shard_sizes)
