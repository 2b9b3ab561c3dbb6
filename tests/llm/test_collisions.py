import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, xxhash64

from ordertide.llm import bloom, collisions

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_windows_match_first_occurrence_of_key_across_blocks_and_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(collisions, "SLICE_RECORDS", 50)
    rng = random.Random(3)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(150)]
    windows = [
        (
            rng.choice([keys[0], rng.choice(keys)]),
            doc_id,
            start,
            start + 1,
            5 * start,
            5 * start + 9,
        )
        for doc_id in rng.sample(range(-100, 100), 60)
        for start in rng.sample(range(99), 10)
    ]
    field_names = ("key", "doc_id", "first", "last", "start_byte", "end_byte")
    fields = dict(zip(field_names, np.array(windows).T, strict=True))
    blocks = pa.table(
        collisions.pack_records("windows", np.arange(600) // 50, fields)
    ).to_pylist()
    collisions_df = collisions.find_first_collisions(
        spark.createDataFrame(blocks, collisions.packed_record_schema("windows"))
    )
    actual = [
        record
        for batch in collisions_df.toArrow().to_batches()
        for record in collisions.unpack_records("collisions", batch).tolist()
    ]
    first_by_key = {
        window[0]: (window[1], *window[4:]) for window in sorted(windows, reverse=True)
    }
    assert sorted(actual) == sorted(
        (*location, *first_by_key[key])
        for key, *location in windows
        if first_by_key[key][0] < location[0]
    )


def test_bloom_filter_from_arrays_matches_filter_from_exploded_keys(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SLICE_KEYS", 1000)
    keys_sql = "transform(sequence(0, id % 9), x -> xxhash64(x * id))"
    df = spark.range(1000).selectExpr(f"if(id = 7, NULL, {keys_sql}) AS keys")
    expected = bloom.build_bloom_filter(
        df.select(explode("keys").alias("key")), col("key")
    )
    actual = bloom.build_bloom_filter_from_arrays(df, col("keys"))
    assert actual.words.value.tolist() == expected.words.value.tolist()


def test_upper_bound_sketch_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-500, 500).select(xxhash64(col("id") % 100).alias("key"), "id")
    sketch = bloom.build_upper_bound_sketch(df, col("key"), col("id"))
    keys, max_values = np.array(df.groupBy("key").max("id").collect()).T
    assert sketch.exceed(keys.view(np.uint64), max_values - 1).all()
    assert sketch.exceed(keys.view(np.uint64), max_values).mean() < 0.3
