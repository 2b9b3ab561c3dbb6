"""Union helpers and skew-resistant joins."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from ordertide.functions.fences import enable_exchange_reuse

# Target rows per side in each `tiled_join` tile, which yields about a million output rows.
TILE_ROWS = 1024

_PARTITION_COUNT_UPPER_BOUND = 2**24


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to an aggregated `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits each
    skewed partition of `df` across tasks. That requires both sides to come directly from a
    shuffle, but Spark would reuse the partitioning of an aggregate on the join key. A no-op
    coalesce makes the planner discard that partitioning.
    """
    return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join that handles keys skewed on both sides.

    AQE detects skew by input size, but a few megabytes of one key can produce billions of output
    rows. Each side of a hot key is therefore salted into blocks of about `tile_rows`, and each
    pair of left and right blocks is joined as a separate tile. Other keys have a single tile.
    The salt is a hash of the whole row, so it is deterministic across task retries.
    """
    hot_key_blocks_df = union_all(
        df.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {tile_rows}) AS {side}_blocks"))
        .filter(f"{side}_blocks > 1")
        for side, df in (("left", left), ("right", right))
    )
    if hot_key_blocks_df.isEmpty():
        return left.join(right, keys)
    block_count_cols = ["left_blocks", "right_blocks"]
    hot_keys_df = enable_exchange_reuse(
        hot_key_blocks_df.groupBy(*keys)
        .max(*block_count_cols)
        .toDF(*keys, *block_count_cols)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, keys, "left")
            .fillna(1, block_count_cols)
            .withColumn(
                f"{side}_block", pmod(xxhash64(*df.columns), col(f"{side}_blocks"))
            )
            .withColumn(
                f"{other_side}_block",
                expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .drop(*block_count_cols)
        )

    tile_keys = [*keys, "left_block", "right_block"]
    return (
        repartition_for_fanout(assign_tiles(left, "left", "right"), *tile_keys)
        .join(assign_tiles(right, "right", "left").hint("merge"), tile_keys)
        .drop("left_block", "right_block")
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Spread `df` over all shuffle partitions before a fan-out, as AQE would coalesce small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
